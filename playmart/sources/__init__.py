"""Read stored tables and parse raw JSON input into typed rows.

All raw input is normalized to a DataFrame of *records* with the columns ``file_path``, ``line_no``
and ``raw_text``, so loading and validation are independent of the source.
"""
