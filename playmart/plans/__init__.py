"""Jobs that load and maintain the warehouse, from raw JSON to the star schema.

``staging``, ``dimensions`` and ``facts`` each load one layer, ``etl`` orchestrates them, and
``maintenance`` repairs and republishes existing tables.
"""
