"""A music listening warehouse on Apache Spark.

JSON activity logs and song files are staged, loaded into a star schema, audited and analysed.
Transformations are plain functions that take and return DataFrames; I/O is handled by
``playmart.sources`` and ``playmart.storage``.
"""
