"""Independent DuckDB SQL implementations of the quality checks, used as references in tests."""

from playmart.plans.sql import STAGED_ARTISTS, STAGED_SONGS, STAGED_USERS
from playmart.schemas import ARTISTS, SONGS, STAGING_EVENTS, STAGING_SONGS, USERS
from playmart.sources.sql import (
    LOG_KEYS,
    LOG_OBJECTS,
    PARSED_LOG_LINES,
    PARSED_SONG_FILES,
    SONG_OBJECTS,
    TIMED_EVENTS,
)

# (dimension table, key column, SQL expression for the reported key value)
_DIMENSION_KEYS = (
    ("dim_users", "user_id", "user_id"),
    ("dim_songs", "song_id", "song_id"),
    ("dim_artists", "artist_id", "artist_id"),
    ("dim_time", "start_time", "epoch_us(start_time)"),
)

DUPLICATE_PRIMARY_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key_expr}::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
    FROM {table} t GROUP BY {key} HAVING count(*) > 1
    """
    for table, key, key_expr in (
        *_DIMENSION_KEYS,
        ("songplays", "songplay_id", "songplay_id"),
    )
)

SIMULTANEOUS_PLAYS = """
SELECT start_time, user_id, count(*) AS row_count, count(DISTINCT song_id) AS distinct_songs,
       min(songplay_id) AS first_songplay_id
FROM songplays
GROUP BY ALL
HAVING count(*) > 1
"""

MISSING_PARENTS = " UNION ALL ".join(f"""
    SELECT songplay_id, '{key}' AS column_name, {key_expr}::VARCHAR AS missing_value
    FROM songplays ANTI JOIN {table} USING ({key})
    """ for table, key, key_expr in _DIMENSION_KEYS)

REQUIRED_VALUE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_rows, null_rows = 0 AS passed
    FROM {table}
    """
    for table, column in (
        ("staging_events", "ts"),
        ("staging_events", "user_id"),
        ("staging_songs", "song_id"),
        ("staging_songs", "artist_id"),
    )
)

TEXT_WIDTH_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_bytes,
           count(*) FILTER (strlen({column}) > {limit}) AS too_wide_rows,
           max(strlen({column}))::INT AS widest_bytes
    FROM {table}
    """
    for table, column, limit in (
        ("staging_events", "user_id", 18),
        ("staging_events", "first_name", 128),
        ("staging_events", "last_name", 128),
        ("staging_events", "gender", 1),
        ("staging_events", "level", 4),
        ("staging_events", "location", 1024),
        ("staging_events", "user_agent", 1024),
        ("staging_songs", "song_id", 18),
        ("staging_songs", "artist_id", 18),
        ("staging_songs", "title", 1024),
        ("staging_songs", "artist_name", 1024),
        ("staging_songs", "artist_location", 1024),
    )
)

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name,
           coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
           coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_rows,
           count(value) AS distinct_values,
           first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows
    FROM (SELECT "{column}"::VARCHAR AS value, count(*) AS n FROM {table.name} GROUP BY ALL)
    """ for table in (STAGING_EVENTS, STAGING_SONGS) for column in table.columns)

ITEM_GAPS = """
WITH items AS (
    SELECT session_id, item_in_session AS item, count(*) AS n,
           row_number() OVER (PARTITION BY session_id ORDER BY item_in_session) - 1 AS expected
    FROM staging_events
    WHERE session_id IS NOT NULL AND item_in_session >= 0
    GROUP BY session_id, item_in_session
)
SELECT session_id, sum(n)::BIGINT AS events, max(item) AS last_item,
       max(item) - count(*) + 1 AS missing_items,
       (min(expected) FILTER (item <> expected))::INT AS first_missing,
       (sum(n) - count(*))::BIGINT AS surplus_rows
FROM items
GROUP BY session_id
HAVING missing_items > 0 OR surplus_rows > 0
"""

DAILY_VOLUMES = f"""
WITH daily AS (
    SELECT instant::DATE AS day, count(*) AS events, count(DISTINCT (user_id, ts)) AS different
    FROM ({TIMED_EVENTS}) WHERE instant IS NOT NULL GROUP BY ALL
), typical AS (
    SELECT median(events) AS events FROM (SELECT events, unnest(range(events)) FROM daily)
), busy AS (
    FROM daily WHERE 4 * events >= (FROM typical)
), regular AS (
    FROM busy b WHERE EXISTS (FROM busy o WHERE o.day <> b.day AND abs(o.day - b.day) <= 7)
), span AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM regular
), expected AS (
    SELECT s.day, true AS inside, max_by(r.events, r.day, 7) AS recent
    FROM span s LEFT JOIN regular r ON r.day < s.day
    GROUP BY s.day
)
SELECT day, coalesce(d.events, 0) AS events, coalesce(different, 0) AS distinct_events,
       if(len(recent) = 7, list_median(recent), NULL) AS usual_events,
       CASE WHEN inside IS NULL THEN 'stray'
            WHEN coalesce(d.events, 0) < usual_events * 0.5 THEN 'low'
            WHEN d.events > usual_events * 1.5 OR d.events > different * 1.5 THEN 'high'
            WHEN usual_events IS NOT NULL THEN 'usual' END AS verdict
FROM expected FULL JOIN daily d USING (day)
"""

EVENT_OUTCOMES = f"""
WITH events AS MATERIALIZED (
    SELECT *, row_number() OVER () AS event FROM ({TIMED_EVENTS})
), plays AS (
    SELECT event, coalesce(
               instant IS NULL OR user_id IS NULL OR strlen(level) > 4
               OR greatest(strlen(user_id), strlen(song_id), strlen(s.artist_id)) > 18
               OR greatest(strlen(e.location), strlen(user_agent)) > 1024, false) AS invalid,
           EXISTS (FROM songplays p
                   WHERE p.start_time = e.instant AND p.user_id = e.user_id
                     AND p.song_id = s.song_id AND p.artist_id = s.artist_id
                     AND (p.level, p.session_id, p.location, p.user_agent) IS NOT DISTINCT FROM
                         (e.level, e.session_id, e.location, e.user_agent)) AS is_stored
    FROM events e JOIN dim_songs s ON s.title = e.song AND s.duration = e.length::DOUBLE
    JOIN dim_artists a ON a.artist_id = s.artist_id AND a.name = e.artist_name
)
SELECT instant::DATE AS day, CASE
    WHEN song IS NULL THEN 'no_song'
    WHEN event IN (SELECT event FROM plays WHERE NOT invalid AND NOT is_stored) THEN 'new_play'
    WHEN event IN (SELECT event FROM plays WHERE NOT invalid) THEN 'stored_play'
    WHEN event IN (SELECT event FROM plays) THEN 'set_aside'
    ELSE 'unmatched' END AS outcome, count(*) AS events
FROM events
GROUP BY day, outcome
"""

UNAPPLIED_CHANGES = " UNION ALL ".join(
    f"""
    SELECT DISTINCT '{table.name}' AS table_name, key_value, '{column}' AS column_name
    FROM (SELECT {table.key} AS key_value, {column} FROM ({staged_sql}) WHERE {column} IS NOT NULL
          EXCEPT SELECT {table.key}, {column} FROM {table.name})
    WHERE key_value IN (SELECT {table.key} FROM {table.name})
    """
    for table, staged_sql in (
        (USERS, STAGED_USERS),
        (SONGS, STAGED_SONGS),
        (ARTISTS, STAGED_ARTISTS),
    )
    for column in table.columns[1:]
)

REJECTED_RECORDS = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_path, line_no, reason, column_name, raw_text
    FROM ({parsed_sql}) WHERE reason IS NOT NULL
    """
    for source, parsed_sql in (("log", PARSED_LOG_LINES), ("song", PARSED_SONG_FILES))
)

JSON_KEY_PROFILE = f"""
WITH objects AS (
    SELECT source, doc, count(*) OVER (PARTITION BY source) AS objects
    FROM (SELECT 'log' AS source, doc FROM ({LOG_OBJECTS})
          UNION ALL SELECT 'song', doc FROM ({SONG_OBJECTS}))
    WHERE doc IS NOT NULL
), entries AS (
    SELECT source, objects, unnest(map_entries(doc::JSON::MAP(VARCHAR, VARCHAR))) AS entry
    FROM objects
), counts AS (
    SELECT source, entry.key AS json_key, count(*) AS records,
           count(*) - count(entry.value) AS null_values, any_value(objects) - count(*) AS absent
    FROM entries
    GROUP BY ALL
)
SELECT *, if(source = 'log', json_key IN (SELECT json_key FROM ({LOG_KEYS})),
             json_key IN {tuple(STAGING_SONGS.columns)}) AS mapped
FROM counts
"""

ARRIVAL_DELAYS = f"""
WITH staging_events AS (FROM ({PARSED_LOG_LINES}) WHERE reason IS NULL), dated AS (
    SELECT instant, split_part(file_path, '/', -1)[:10] AS head,
           CASE WHEN regexp_full_match(head, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') AND head >= '0001'
                THEN try_cast(head AS DATE) END AS file_date
    FROM ({TIMED_EVENTS})
)
SELECT file_date, (file_date - instant::DATE)::INT AS days_late, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY file_date) AS share
FROM dated
GROUP BY file_date, days_late
"""
