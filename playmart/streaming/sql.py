"""Independent DuckDB reference queries that tests compare with the streaming jobs' final output.

The streaming fact and time loads produce the same rows as their batch equivalents.
"""

from playmart.sources.sql import TIMED_EVENTS

CURRENT_PROFILES = """
SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender, level, ts AS last_ts
FROM staging_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
ORDER BY user_id, ts DESC, level DESC NULLS LAST, first_name DESC NULLS LAST,
         last_name DESC NULLS LAST, gender DESC NULLS LAST
"""

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', instant) AS hour_start, level, count(*) AS events,
       count(song) AS song_events,
       coalesce(sum(length) FILTER (song IS NOT NULL), 0)::DECIMAL(28, 0) AS song_seconds
FROM (SELECT DISTINCT * FROM ({TIMED_EVENTS}))
WHERE instant IS NOT NULL
GROUP BY ALL
"""

TRENDING_CHARTS = f"""
WITH windowed AS (
    SELECT artist_name, song,
           date_trunc('day', instant)::TIMESTAMP
               + to_hours(6 * (hour(instant) // 6 - unnest([0, 1, 2, 3]))) AS window_start
    FROM ({TIMED_EVENTS})
    WHERE instant IS NOT NULL AND artist_name IS NOT NULL AND song IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_name, song))
           ::INT AS rank,
       artist_name, song, count(*) AS plays
FROM windowed
GROUP BY window_start, artist_name, song
QUALIFY rank <= 5
"""

USER_VISITS = f"""
WITH marked AS (
    SELECT user_id, instant, ts, song,
           (ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800000) IS NOT TRUE AS opens
    FROM ({TIMED_EVENTS})
    WHERE instant IS NOT NULL AND user_id <> ''
)
SELECT user_id, min(instant) AS started, max(instant) AS ended, count(*) AS events,
       count(song) AS song_events
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
GROUP BY user_id, visit
"""

ADVERTS_BEFORE_UPGRADES = f"""
WITH touches AS MATERIALIZED (
    SELECT DISTINCT user_id, session_id, ts, instant, page
    FROM ({TIMED_EVENTS})
    WHERE instant IS NOT NULL AND user_id <> ''
)
SELECT user_id, session_id, u.instant AS upgrade_time, a.instant AS advert_time,
       u.ts - a.ts AS lag_ms
FROM touches u JOIN touches a USING (user_id, session_id)
WHERE u.page = 'Upgrade' AND a.page = 'Advert' AND u.ts - a.ts BETWEEN 0 AND 1800000
"""
