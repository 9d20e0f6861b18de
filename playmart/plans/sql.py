"""Independent DuckDB reference queries that compute each load's expected output for tests.

Queries for new plays omit ``songplay_id`` because its values are arbitrary.
"""

from playmart.matching.sql import AMBIGUOUS_SONG_KEYS
from playmart.sources.sql import (
    PARSED_LOG_LINES,
    PARSED_SONG_FILES,
    SONG_OBJECTS,
    TIMED_EVENTS,
)

_PLAY_COLUMNS = (
    "start_time, user_id, level, song_id, artist_id, session_id, location, user_agent"
)

STAGED_USERS = """
SELECT DISTINCT user_id, first_name, last_name, gender, level
FROM staging_events
WHERE ts IS NOT NULL AND user_id IS NOT NULL
QUALIFY ts = max(ts) OVER (PARTITION BY user_id)
"""
_USER_CANDIDATES = f"FROM ({STAGED_USERS}) ANTI JOIN dim_users USING (user_id)"
_USER_IS_VALID = """
(strlen(user_id) > 18 OR strlen(first_name) > 128 OR strlen(last_name) > 128
 OR strlen(gender) > 1 OR strlen(level) > 4) IS NOT TRUE
"""

STAGED_SONGS = """
SELECT DISTINCT song_id, title, artist_id, year, duration::DOUBLE AS duration FROM staging_songs
"""
_SONG_CANDIDATES = f"FROM ({STAGED_SONGS}) ANTI JOIN dim_songs USING (song_id)"
_SONG_IS_VALID = """
(song_id IS NULL OR strlen(song_id) > 18 OR strlen(title) > 1024 OR strlen(artist_id) > 1024)
IS NOT TRUE
"""

STAGED_ARTISTS = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       max(artist_latitude)::DOUBLE AS latitude, max(artist_longitude)::DOUBLE AS longitude
FROM staging_songs
GROUP BY ALL
"""
_ARTIST_CANDIDATES = f"FROM ({STAGED_ARTISTS}) ANTI JOIN dim_artists USING (artist_id)"
_ARTIST_IS_VALID = """
(artist_id IS NULL OR strlen(artist_id) > 18 OR strlen(name) > 1024 OR strlen(location) > 1024)
IS NOT TRUE
"""

_TIME_CANDIDATES = f"""
SELECT instant AS start_time FROM ({TIMED_EVENTS}) EXCEPT SELECT start_time FROM dim_time
"""

_PLAY_CANDIDATES = f"""
SELECT DISTINCT e.instant AS start_time, e.user_id, e.level, s.song_id, s.artist_id, e.session_id,
       e.location, e.user_agent
FROM ({TIMED_EVENTS}) e
JOIN dim_songs s ON s.title = e.song AND s.duration = e.length::DOUBLE
WHERE EXISTS (FROM dim_artists a WHERE a.artist_id = s.artist_id AND a.name = e.artist_name)
"""
_PLAY_IS_VALID = """
(start_time IS NULL OR user_id IS NULL OR strlen(level) > 4
 OR greatest(strlen(user_id), strlen(song_id), strlen(artist_id)) > 18
 OR greatest(strlen(location), strlen(user_agent)) > 1024) IS NOT TRUE
"""

NEW_USERS = f"FROM ({_USER_CANDIDATES}) WHERE {_USER_IS_VALID}"

NEW_SONGS = f"FROM ({_SONG_CANDIDATES}) WHERE {_SONG_IS_VALID}"

NEW_ARTISTS = f"FROM ({_ARTIST_CANDIDATES}) WHERE {_ARTIST_IS_VALID}"

NEW_TIME_ROWS = f"""
SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
       weekofyear(start_time)::INT AS week, month(start_time)::INT AS month,
       year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
FROM ({_TIME_CANDIDATES})
WHERE start_time IS NOT NULL
"""

MATCHED_PLAYS = f"FROM ({_PLAY_CANDIDATES}) WHERE {_PLAY_IS_VALID}"

UNSEEN_PLAYS = f"{MATCHED_PLAYS} EXCEPT SELECT {_PLAY_COLUMNS} FROM songplays"

PLAYS_WITH_EXTENDED_CATALOG = f"""
WITH all_songs AS (FROM dim_songs UNION ALL {NEW_SONGS}),
     all_artists AS (FROM dim_artists UNION ALL {NEW_ARTISTS})
FROM (WITH dim_songs AS (FROM all_songs), dim_artists AS (FROM all_artists) {MATCHED_PLAYS})
"""

RECOVERED_PLAYS = f"""
({PLAYS_WITH_EXTENDED_CATALOG}) EXCEPT ({MATCHED_PLAYS}) EXCEPT SELECT {_PLAY_COLUMNS} FROM songplays
"""

STRICT_INSERT_RESULTS = f"""
WITH candidates AS (
    SELECT 'dim_users' AS table_name, {_USER_IS_VALID} AS valid FROM ({_USER_CANDIDATES})
    UNION ALL
    SELECT 'dim_songs', {_SONG_IS_VALID} FROM ({_SONG_CANDIDATES})
    WHERE song_id IS NOT NULL OR NOT EXISTS (FROM dim_songs)
    UNION ALL
    SELECT 'dim_artists', {_ARTIST_IS_VALID} FROM ({_ARTIST_CANDIDATES})
    WHERE artist_id IS NOT NULL OR NOT EXISTS (FROM dim_artists)
    UNION ALL
    SELECT 'dim_time', start_time IS NOT NULL FROM ({_TIME_CANDIDATES})
    WHERE start_time IS NOT NULL OR NOT EXISTS (FROM dim_time)
    UNION ALL
    SELECT 'songplays', {_PLAY_IS_VALID} FROM ({_PLAY_CANDIDATES})
), stored AS (
    SELECT 'dim_users' AS table_name, count(*) AS rows_before FROM dim_users
    UNION ALL SELECT 'dim_songs', count(*) FROM dim_songs
    UNION ALL SELECT 'dim_artists', count(*) FROM dim_artists
    UNION ALL SELECT 'dim_time', count(*) FROM dim_time
    UNION ALL SELECT 'songplays', count(*) FROM songplays
)
SELECT table_name, count(valid) AS candidate_rows, count(*) FILTER (NOT valid) AS offending_rows,
       offending_rows = 0 AS accepted, rows_before + if(accepted, candidate_rows, 0) AS rows_after
FROM stored LEFT JOIN candidates USING (table_name)
GROUP BY table_name, rows_before
"""

LOG_FILE_LOAD_RESULTS = f"""
SELECT file_path, count(reason) = 0 AS loaded,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       if(loaded, count(line_no), 0) AS rows_staged
FROM (SELECT DISTINCT file_path FROM log_lines) LEFT JOIN ({PARSED_LOG_LINES}) USING (file_path)
GROUP BY file_path
"""

SONG_RELEASES = f"""
SELECT file_path, doc ->> '$.song_id' AS song_id, doc ->> '$.title' AS title,
       doc ->> '$.release.title' AS release_title,
       try_cast(doc ->> '$.release.discs[0]' AS INT) AS first_disc,
       try_cast(doc ->> '$.release.discs[1]' AS INT) AS second_disc
FROM ({SONG_OBJECTS})
WHERE doc IS NOT NULL
"""

MERGED_USERS = f"""
WITH versions AS (
    SELECT user_id, first_name, last_name, gender, level, ts
    FROM staging_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND {_USER_IS_VALID}
    UNION ALL
    SELECT *, NULL FROM dim_users
), merged AS (
    SELECT DISTINCT ON (user_id) * EXCLUDE (ts)
    FROM versions
    ORDER BY user_id, ts DESC NULLS LAST, level DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, gender DESC NULLS LAST
)
SELECT *, 'unchanged' AS action FROM (FROM merged INTERSECT FROM dim_users)
UNION ALL
SELECT *, if(user_id IN (SELECT user_id FROM dim_users), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM dim_users)
"""

LEVEL_HISTORY = f"""
WITH moments AS (
    SELECT user_id, instant, max(level) AS level
    FROM ({TIMED_EVENTS})
    WHERE instant IS NOT NULL AND user_id <> '' AND level IN ('free', 'paid')
    GROUP BY ALL
), changes AS (
    FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY instant)
)
SELECT user_id, instant AS valid_from,
       lead(instant) OVER (PARTITION BY user_id ORDER BY instant) AS valid_to,
       level, valid_to IS NULL AS is_current
FROM changes
"""

DEDUPLICATED_PLAYS = f"""
FROM songplays QUALIFY row_number() OVER (PARTITION BY {_PLAY_COLUMNS} ORDER BY songplay_id) = 1
"""

RESTORED_PARENTS = (
    " UNION ALL ".join(
        f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS rows_added,
           count(coalesce({attributes})) > 0 AS described
    FROM (SELECT {key} FROM songplays WHERE strlen({key}) <= 18 EXCEPT SELECT {key} FROM {table})
    LEFT JOIN ({new_rows_sql}) USING ({key})
    GROUP BY {key}
    """
        for table, key, new_rows_sql, attributes in (
            ("dim_users", "user_id", NEW_USERS, "first_name, last_name, gender, level"),
            (
                "dim_songs",
                "song_id",
                NEW_SONGS,
                "title, artist_id, year::TEXT, duration::TEXT",
            ),
            (
                "dim_artists",
                "artist_id",
                NEW_ARTISTS,
                "name, location, latitude::TEXT, longitude::TEXT",
            ),
        )
    )
    + ("""
    UNION ALL
    SELECT 'dim_time', epoch_us(start_time)::TEXT, 1, true
    FROM (SELECT start_time FROM songplays EXCEPT SELECT start_time FROM dim_time)
    """)
)

DENORMALIZED_PLAYS = """
SELECT p.*, u.first_name, u.last_name, u.gender, s.title, s.year AS release_year, s.duration,
       a.name AS artist_name, a.location AS artist_location,
       t.hour, t.day, t.week, t.month, t.year, t.weekday
FROM songplays p
LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM dim_users ORDER BY ALL) u USING (user_id)
LEFT JOIN (SELECT DISTINCT ON (song_id) * FROM dim_songs ORDER BY ALL) s USING (song_id)
LEFT JOIN (SELECT DISTINCT ON (artist_id) * FROM dim_artists ORDER BY ALL) a
       ON a.artist_id = p.artist_id
LEFT JOIN (SELECT DISTINCT ON (start_time) * FROM dim_time ORDER BY ALL) t USING (start_time)
"""

REPLAYED_REPAIRS = f"""
WITH rejects AS (
    SELECT 'log' AS source, file_path, line_no FROM ({PARSED_LOG_LINES}) WHERE reason IS NOT NULL
    UNION SELECT 'song', file_path, line_no FROM ({PARSED_SONG_FILES}) WHERE reason IS NOT NULL
), good AS (
    WITH log_lines AS (SELECT repair_id AS file_path, line_no, content AS line
                       FROM repaired_records WHERE source = 'log'),
         song_files AS (SELECT repair_id AS file_path, content
                        FROM repaired_records WHERE source = 'song')
    SELECT file_path AS good_id, user_id AS record_id, song AS title, length AS seconds, ts
    FROM ({PARSED_LOG_LINES}) WHERE reason IS NULL
    UNION ALL
    SELECT file_path, song_id, title, duration, NULL FROM ({PARSED_SONG_FILES}) WHERE reason IS NULL
), judged AS (
    SELECT source, file_path, line_no, count(repair_id) AS repairs, min(good_id) AS good_id
    FROM rejects LEFT JOIN repaired_records USING (source, file_path, line_no)
    LEFT JOIN good ON good_id = repair_id
    GROUP BY ALL
)
SELECT source, file_path, line_no, repairs,
       CASE WHEN good_id IS NOT NULL THEN 'staged' WHEN repairs > 0 THEN 'still_bad'
            ELSE 'unrepaired' END AS outcome,
       good_id AS repair_id, record_id, title, seconds, ts
FROM judged LEFT JOIN good USING (good_id)
"""

ERASURE_ROW_COUNTS = """
WITH stored AS (
    SELECT 'staging_events' AS table_name, user_id, session_id FROM staging_events
    UNION ALL SELECT 'songplays', user_id, session_id FROM songplays
    UNION ALL SELECT 'dim_users', user_id, NULL FROM dim_users
), erased AS (
    FROM stored
    WHERE user_id IN (SELECT user_id FROM staging_events WHERE page = 'Cancel' AND user_id <> '')
)
SELECT table_name, user_id, count(*) AS rows_before,
       count(*) FILTER (if(user_id <> '', user_id IN (SELECT user_id FROM erased),
                           session_id IN (SELECT session_id FROM erased)) IS NOT TRUE) AS rows_after
FROM stored
GROUP BY table_name, user_id
"""

PLAYS_OF_MERGED_SONGS = f"""
WITH RECURSIVE links AS (
    SELECT one, unnest(song_ids) AS other
    FROM (SELECT unnest(song_ids) AS one, song_ids FROM ({AMBIGUOUS_SONG_KEYS}))
), reached(song_id, survivor) AS (
    FROM links UNION SELECT song_id, other FROM reached JOIN links ON one = survivor
), merges AS (
    SELECT song_id, min(survivor) AS survivor FROM reached
    GROUP BY ALL HAVING min(survivor) < song_id
), repointed AS (
    SELECT p.* REPLACE (
        coalesce(survivor, p.song_id) AS song_id,
        if(survivor IS NULL, p.artist_id,
           (SELECT min(s.artist_id) FROM dim_songs s WHERE s.song_id = survivor)) AS artist_id)
    FROM songplays p LEFT JOIN merges m ON m.song_id = p.song_id
)
SELECT min(songplay_id) AS songplay_id, {_PLAY_COLUMNS}, count(*) AS merged_rows FROM repointed GROUP BY ALL
"""

REFRESHED_SONG_TOTALS = f"""
WITH added AS MATERIALIZED ({UNSEEN_PLAYS})
SELECT *, if(day IN (SELECT start_time::DATE FROM added), 2, 1) AS refresh_no
FROM (SELECT start_time::DATE AS day, song_id, count(*) AS plays,
             count(*) FILTER (level = 'paid') AS paid_plays,
             count(DISTINCT nullif(user_id, '')) AS listeners
      FROM (SELECT {_PLAY_COLUMNS} FROM songplays UNION ALL FROM added)
      GROUP BY ALL)
"""

# Bucket ids are omitted because they are arbitrary.
PLAYS_PER_EXTENDED_KEY = f"""
WITH all_plays AS MATERIALIZED (
    SELECT {_PLAY_COLUMNS} FROM songplays
    UNION ALL (({PLAYS_WITH_EXTENDED_CATALOG}) EXCEPT SELECT {_PLAY_COLUMNS} FROM songplays)
)""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {key_expr} AS key_value, is_new, row_count,
           (SELECT count(*) FROM all_plays p WHERE p.{key} = k.{key}) AS plays
    FROM (SELECT {key}, bool_and(is_new) AS is_new, count(*) AS row_count
          FROM (SELECT {key}, false AS is_new FROM dim_{name}
                UNION ALL SELECT {key}, true FROM ({new_rows_sql}))
          GROUP BY {key}) k
    """
    for name, key, key_expr, new_rows_sql in (
        ("users", "user_id", "user_id", NEW_USERS),
        ("songs", "song_id", "song_id", NEW_SONGS),
        ("artists", "artist_id", "artist_id", NEW_ARTISTS),
        ("time", "start_time", "epoch_us(start_time)::VARCHAR", NEW_TIME_ROWS),
    )
)
