"""DuckDB SQL equivalents of the sources, used to build reference queries for tests."""

from __future__ import annotations

from pyspark.sql.types import IntegralType, StructType

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, TEXT

# Staged events with their event timestamp (``instant``), which is null outside years 1 to 9999.
TIMED_EVENTS = """
SELECT *, CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
               THEN make_timestamp(ts * 1000) END AS instant
FROM staging_events
"""

LOG_KEYS = r"""
SELECT ordinal, json_path[4:-3] AS json_key
FROM log_paths
WHERE regexp_full_match(json_path, '\$\[''.*''\]')
"""

_AS_OBJECT = """
CASE WHEN json_valid(raw_text) THEN CASE WHEN json_type(raw_text) = 'OBJECT' THEN raw_text END END
"""

# Non-blank records. ``doc`` is null unless the record is a complete JSON object.
LOG_OBJECTS = rf"""
SELECT *, {_AS_OBJECT} AS doc
FROM (SELECT file_path, line_no, line AS raw_text FROM log_lines)
WHERE regexp_matches(raw_text, '\S')
"""

SONG_OBJECTS = rf"""
SELECT *, {_AS_OBJECT} AS doc
FROM (SELECT file_path, 1::BIGINT AS line_no, content AS raw_text FROM song_files)
WHERE regexp_matches(raw_text, '\S')
"""


def _build_parse_sql(objects_sql: str, schema: StructType, key_exprs: list[str]) -> str:
    select_exprs, error_cases = [], []
    for field, key in zip(schema, key_exprs):
        value_expr = f"json_extract_string(doc, '/' || {key})"
        type_expr = f"json_type(doc, '/' || {key})"
        if field.dataType != TEXT:
            fractional_types = (
                "" if isinstance(field.dataType, IntegralType) else ", 'DOUBLE'"
            )
            value_expr = f"""CASE WHEN {type_expr} IN ('BIGINT', 'UBIGINT'{fractional_types})
                            THEN try_cast({value_expr} AS {field.dataType.simpleString()}) END"""
            error_cases.append(
                f"WHEN {type_expr} <> 'NULL' AND {value_expr} IS NULL THEN '{field.name}'"
            )
        select_exprs.append(f'{value_expr} AS "{field.name}"')
    return f"""
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                   WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
    FROM (SELECT *, {", ".join(select_exprs)}, CASE {" ".join(error_cases)} END AS column_name
          FROM ({objects_sql}))
    """


PARSED_LOG_LINES = _build_parse_sql(
    f"""
    SELECT *, (SELECT list(json_key ORDER BY position)
               FROM range(1, 19) r(position) LEFT JOIN ({LOG_KEYS}) ON ordinal = position) AS keys
    FROM ({LOG_OBJECTS})
    """,
    STAGING_EVENTS.schema,
    [f"keys[{ordinal}]" for ordinal, _ in enumerate(STAGING_EVENTS.columns, start=1)],
)

PARSED_SONG_FILES = _build_parse_sql(
    SONG_OBJECTS, STAGING_SONGS.schema, [f"'{name}'" for name in STAGING_SONGS.columns]
)

STAGED_LOG_LINES = f"""
SELECT {", ".join(STAGING_EVENTS.columns)} FROM ({PARSED_LOG_LINES}) WHERE reason IS NULL
"""

STAGED_SONG_FILES = f"""
SELECT {", ".join(STAGING_SONGS.columns)} FROM ({PARSED_SONG_FILES}) WHERE reason IS NULL
"""
