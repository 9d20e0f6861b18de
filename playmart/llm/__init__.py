"""Text corpus preparation for language model training.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``; web pages have
``page_id``, ``url`` and ``html``. Unless its docstring says otherwise, every operator handles
edge cases in the same way:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- An empty table produces an empty result with the usual schema.
- Extra columns are never read, regardless of their names. Operators that return input rows pass
  them through, except that an output column replaces an input column of the same name.
- Results do not depend on the order or the partitioning of the input.

Nothing else in the library imports this package.
"""
