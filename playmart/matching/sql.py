"""Independent DuckDB reference queries that the tests use to verify matching results."""

from playmart.sources.sql import TIMED_EVENTS

_CATALOG = """
SELECT a.name AS artist_name, s.title, s.duration, s.song_id
FROM dim_songs s JOIN dim_artists a ON a.artist_id = s.artist_id
"""

_ARTIST_RECORDS = """
FROM dim_artists
UNION ALL
SELECT artist_id, artist_name, artist_location, artist_latitude::DOUBLE, artist_longitude::DOUBLE
FROM staging_songs
WHERE artist_id IS NOT NULL
"""

DAILY_MATCH_COUNTS = f"""
WITH catalog AS ({_CATALOG}), events AS (
    SELECT *, (SELECT count(DISTINCT song_id) FROM catalog c
               WHERE c.artist_name = e.artist_name AND c.title = e.song
                 AND c.duration = e.length::DOUBLE) AS songs
    FROM ({TIMED_EVENTS}) e
)
SELECT instant::DATE AS day, count(*) AS events, count(song) AS song_events,
       count(*) FILTER (songs > 0) AS matched_events,
       count(*) FILTER (songs > 1) AS ambiguous_events,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (songs > 0) AS matched_users
FROM events
GROUP BY ALL
"""

UNMATCHED_SONGS = f"""
WITH catalog AS ({_CATALOG}), played AS (
    SELECT artist_name, song, length, count(*) AS events,
           count(DISTINCT nullif(user_id, '')) AS users
    FROM staging_events
    WHERE song IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE
    WHEN artist_name IS NULL OR length IS NULL THEN 'incomplete'
    WHEN NOT EXISTS (FROM dim_artists WHERE name = p.artist_name) THEN 'unknown_artist'
    WHEN NOT EXISTS (FROM catalog c WHERE c.artist_name = p.artist_name AND c.title = p.song)
    THEN 'unknown_title'
    ELSE 'other_duration' END AS reason
FROM played p
WHERE NOT EXISTS (FROM catalog c WHERE c.artist_name = p.artist_name AND c.title = p.song
                                   AND c.duration = p.length::DOUBLE)
"""

AMBIGUOUS_SONG_KEYS = f"""
SELECT *, (SELECT count(*) FROM staging_events e
           WHERE e.artist_name = k.artist_name AND e.song = k.title
             AND e.length::DOUBLE = k.duration) AS events
FROM (
    SELECT artist_name, title, duration, count(DISTINCT song_id) AS song_count,
           list_sort(list(DISTINCT song_id)) AS song_ids
    FROM ({_CATALOG})
    WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
    GROUP BY ALL
    HAVING song_count > 1
) k
"""

TOLERANT_MATCHES = f"""
WITH played AS (
    SELECT artist_name, song, length, count(*) AS events,
           trim(lower(nfc_normalize(artist_name)), ' ') AS name,
           trim(lower(nfc_normalize(song)), ' ') AS x
    FROM staging_events
    GROUP BY artist_name, song, length
), stored AS (
    SELECT song_id, duration, trim(lower(nfc_normalize(artist_name)), ' ') AS name,
           trim(lower(nfc_normalize(title)), ' ') AS y
    FROM ({_CATALOG})
), near AS (
    SELECT *, abs(duration - length::DOUBLE) AS seconds_off,
           list_min([i FOR i IN range(1, greatest(len(x), len(y)) + 1) IF x[i] <> y[i]]) AS differs
    FROM played JOIN stored USING (name)
    WHERE seconds_off <= 2
)
SELECT DISTINCT ON (artist_name, song, length)
       artist_name, song, length, song_id, (x <> y)::INT AS title_edits, seconds_off, events
FROM near
WHERE x = y OR substr(x, differs + 1) IN (substr(y, differs + 1), substr(y, differs))
   OR substr(x, differs) = substr(y, differs + 1)
ORDER BY artist_name, song, length, title_edits, seconds_off, song_id
"""

MERGED_ARTISTS = f"""
WITH pool AS ({_ARTIST_RECORDS}), names AS (
    SELECT DISTINCT ON (artist_id) artist_id, name
    FROM pool WHERE name <> '' GROUP BY artist_id, name ORDER BY artist_id, count(*) DESC, name
), locations AS (
    SELECT DISTINCT ON (artist_id) artist_id, location
    FROM pool
    WHERE location <> ''
    GROUP BY artist_id, location
    ORDER BY artist_id, count(*) DESC, location
), positions AS (
    SELECT DISTINCT ON (artist_id) artist_id, latitude, longitude
    FROM pool
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY artist_id, latitude, longitude
    ORDER BY artist_id, count(*) DESC, latitude DESC, longitude DESC
)
SELECT artist_id, name, location, latitude, longitude, records
FROM (SELECT artist_id, count(*) AS records FROM pool GROUP BY ALL)
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN positions USING (artist_id)
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(trim(lower(name), ' '), '') AS name FROM ({_ARTIST_RECORDS})
), reaches(artist_id, other) AS (
    SELECT artist_id, artist_id FROM named
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reaches r JOIN named a ON a.artist_id = r.other JOIN named b ON b.name = a.name
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reaches GROUP BY ALL
"""
