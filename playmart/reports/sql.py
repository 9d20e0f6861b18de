"""Independent DuckDB SQL implementations of the exact reports, used as references in tests."""

from playmart.sources.sql import TIMED_EVENTS

_LISTENER_COUNT = "count(DISTINCT nullif(user_id, ''))"

LOAD_TOTALS = """
SELECT (SELECT count(*) FROM songplays) AS plays,
       (SELECT count(DISTINCT user_id) FROM songplays) AS listening_users,
       count(*) AS staged_events, count(DISTINCT user_id) AS staged_users
FROM staging_events
"""

TOP_LISTENERS = """
SELECT user_id, level, count(*) AS plays
FROM songplays
GROUP BY ALL
ORDER BY plays DESC, user_id, level NULLS FIRST
LIMIT 10
"""

TOP_SONGS = f"""
SELECT song_id, rank, (SELECT min(title) FROM dim_songs s WHERE s.song_id = t.song_id) AS title,
       artist_id,
       (SELECT min(name) FROM dim_artists a WHERE a.artist_id = t.artist_id) AS artist_name,
       plays, listeners
FROM (
    SELECT song_id, min(artist_id) AS artist_id, count(*) AS plays, {_LISTENER_COUNT} AS listeners,
           (row_number() OVER (ORDER BY count(*) DESC, song_id))::INT AS rank
    FROM songplays
    GROUP BY song_id
) t
WHERE rank <= 100
"""

WEEKLY_ARTIST_CHART = """
WITH ranked AS (
    SELECT week_start, artist_id,
           (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist_id))::INT
               AS rank,
           plays
    FROM (SELECT date_trunc('week', start_time)::DATE AS week_start, artist_id, count(*) AS plays
          FROM songplays GROUP BY ALL)
)
SELECT r.*, b.rank AS previous_rank, b.plays AS previous_plays
FROM ranked r LEFT JOIN ranked b ON b.artist_id = r.artist_id AND b.week_start = r.week_start - 7
WHERE r.rank <= 20
"""

TOP_SONGS_BY_LOCATION = """
SELECT location, song_id,
       (row_number() OVER (PARTITION BY location ORDER BY plays DESC, song_id))::INT AS rank, plays,
       plays / sum(plays) OVER (PARTITION BY location) AS local_share,
       sum(plays) OVER (PARTITION BY song_id) / sum(plays) OVER () AS overall_share
FROM (SELECT location, song_id, count(*) AS plays FROM songplays GROUP BY ALL)
QUALIFY rank <= 3
"""

LISTENING_SHARES = """
WITH durations AS (
    SELECT song_id, max(duration) AS duration
    FROM dim_songs WHERE isfinite(duration) AND duration > 0 GROUP BY ALL
), per_artist AS (
    SELECT date_trunc('month', start_time)::DATE AS month, artist_id, count(*) AS plays,
           coalesce(sum(duration), 0) AS seconds
    FROM songplays LEFT JOIN durations USING (song_id)
    GROUP BY ALL
)
SELECT *, seconds / nullif(sum(seconds) OVER (PARTITION BY month), 0) AS share,
       sum(seconds) OVER (PARTITION BY month ORDER BY seconds DESC, artist_id)
           / nullif(sum(seconds) OVER (PARTITION BY month), 0) AS cumulative_share
FROM per_artist
"""

CATALOG_COVERAGE = """
SELECT s.artist_id, count(DISTINCT s.song_id) AS songs, count(DISTINCT p.song_id) AS played_songs,
       songs - played_songs AS unplayed_songs, count(p.song_id) AS plays,
       max(start_time) AS last_played
FROM (SELECT DISTINCT artist_id, song_id FROM dim_songs WHERE artist_id IS NOT NULL) s
LEFT JOIN songplays p ON p.song_id = s.song_id
GROUP BY s.artist_id
"""

PLAYS_BY_ORIGIN = f"""
WITH positions AS (
    SELECT DISTINCT ON (artist_id) artist_id, latitude, longitude
    FROM dim_artists
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    ORDER BY artist_id, latitude DESC, longitude DESC
)
SELECT (floor(latitude / 10) * 10)::INT AS cell_latitude,
       (floor(longitude / 10) * 10)::INT AS cell_longitude,
       count(*) AS plays, count(DISTINCT artist_id) AS artists, {_LISTENER_COUNT} AS listeners
FROM songplays LEFT JOIN positions USING (artist_id)
GROUP BY ALL
"""

PLAYS_BY_WEEKDAY_HOUR = f"""
SELECT (slot // 24)::INT AS weekday, (slot % 24)::INT AS hour, count(songplay_id) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays, {_LISTENER_COUNT} AS listeners
FROM range(168) r(slot)
LEFT JOIN songplays ON slot = dayofweek(start_time) * 24 + hour(start_time)
GROUP BY slot
"""

CALENDAR_ROLLUP = f"""
SELECT CASE grouping(y, m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'all' END AS grain,
       y::INT AS year, m::INT AS month, d::INT AS day,
       count(*) AS plays, {_LISTENER_COUNT} AS listeners, count(DISTINCT song_id) AS songs
FROM (SELECT *, year(start_time) AS y, month(start_time) AS m, day(start_time) AS d FROM songplays)
GROUP BY ROLLUP (y, m, d)
"""

PEAK_CONCURRENCY = f"""
WITH plays AS (
    SELECT DISTINCT * FROM ({TIMED_EVENTS})
    WHERE song IS NOT NULL AND instant IS NOT NULL AND length BETWEEN 1 AND 86400
), levels AS (
    SELECT s.instant, s.started, count(*) AS running
    FROM (SELECT instant, ts, count(*) AS started FROM plays GROUP BY ALL) s
    JOIN (SELECT ts, ts + length::BIGINT * 1000 AS until FROM plays) p
      ON p.ts <= s.ts AND s.ts < p.until
    GROUP BY ALL
)
SELECT instant::DATE AS day, sum(started)::BIGINT AS plays, max(running) AS peak,
       first(instant ORDER BY running DESC, instant) AS peak_time
FROM levels
GROUP BY ALL
"""

PLATFORM_ERROR_RATES = rf"""
SELECT CASE WHEN regexp_matches(user_agent, '\([^;)]*[;)]')
            THEN regexp_extract(user_agent, '\(([^;)]*)[;)]', 1) END AS platform,
       page, count(*) AS events, {_LISTENER_COUNT} AS users,
       count(*) FILTER (regexp_full_match(status, '[45][0-9][0-9]')) AS errors,
       errors / events AS error_rate
FROM staging_events
GROUP BY platform, page
"""

AUDIENCE_CUBE = f"""
WITH described AS (
    SELECT user_id, level,
           (SELECT min(gender) FROM dim_users u WHERE u.user_id = p.user_id) AS gender,
           (SELECT min(year) // 10 * 10 FROM dim_songs s
            WHERE s.song_id = p.song_id AND year > 0) AS decade
    FROM songplays p
)
SELECT grouping(gender, level, decade)::INT AS totalled, gender, level, decade,
       count(*) AS plays, {_LISTENER_COUNT} AS listeners
FROM described
GROUP BY CUBE (gender, level, decade)
HAVING count(*) > 0
"""

LISTENING_PROFILES = """
WITH days AS (
    SELECT DISTINCT user_id, start_time::DATE AS day FROM songplays
), runs AS (
    SELECT user_id, count(*) AS streak
    FROM (SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS run
          FROM days)
    GROUP BY user_id, run
), per_artist AS (
    SELECT user_id, artist_id, count(*) AS n FROM songplays GROUP BY ALL
)
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
       count(DISTINCT artist_id) AS artists,
       min(start_time) AS first_play, max(start_time) AS last_play,
       count(DISTINCT start_time::DATE) AS active_days,
       (SELECT max(streak) FROM runs r WHERE r.user_id = p.user_id) AS longest_streak,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share,
       (SELECT first(artist_id ORDER BY n DESC, artist_id) FROM per_artist a
        WHERE a.user_id = p.user_id) AS top_artist_id
FROM songplays p
WHERE user_id <> ''
GROUP BY user_id
"""

ROLLING_ACTIVE_USERS = f"""
WITH active AS (
    SELECT DISTINCT user_id, instant::DATE AS seen,
           min(instant::DATE) OVER (PARTITION BY user_id) AS first_seen
    FROM ({TIMED_EVENTS})
    WHERE instant IS NOT NULL AND user_id <> ''
)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS active_1d,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (first_seen = day) AS new_users
FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen BETWEEN day - 27 AND day
GROUP BY day
"""

COHORT_RETENTION = """
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', start_time)::DATE AS week
    FROM songplays WHERE user_id <> ''
), members AS (
    SELECT user_id, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_users
"""

UPGRADE_FUNNEL = """
WITH events AS (FROM staging_events WHERE ts IS NOT NULL AND user_id <> ''), played AS (
    SELECT user_id, min(ts) AS reached FROM events
    WHERE page = 'Play' AND level = 'free' GROUP BY ALL
), looked AS (
    SELECT user_id, min(ts) AS reached, min(ts::HUGEINT - b.reached) AS waited
    FROM events JOIN played b USING (user_id) WHERE page = 'Plans' AND ts > b.reached GROUP BY ALL
), upgraded AS (
    SELECT user_id, min(ts) AS reached, min(ts::HUGEINT - b.reached) AS waited
    FROM events JOIN looked b USING (user_id) WHERE page = 'Upgrade' AND ts > b.reached GROUP BY ALL
), paid AS (
    SELECT user_id, min(ts::HUGEINT - b.reached) AS waited
    FROM events JOIN upgraded b USING (user_id)
    WHERE page = 'Play' AND level = 'paid' AND ts > b.reached GROUP BY ALL
), steps AS (
    SELECT 1 AS step, count(*) AS users, NULL::DOUBLE AS mean_seconds FROM played
    UNION ALL SELECT 2, count(*), avg(waited) / 1000 FROM looked
    UNION ALL SELECT 3, count(*), avg(waited) / 1000 FROM upgraded
    UNION ALL SELECT 4, count(*), avg(waited) / 1000 FROM paid
)
SELECT step, users, users / nullif(lag(users) OVER (ORDER BY step), 0) AS conversion, mean_seconds
FROM steps
"""

SESSION_SUMMARY = f"""
SELECT user_id, session_id, min(instant) AS started, max(instant) AS ended,
       max(ts) - min(ts) AS duration_ms, count(*) AS events, count(song) AS song_events,
       first(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS exit_page
FROM (SELECT DISTINCT * FROM ({TIMED_EVENTS}))
WHERE instant IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
GROUP BY ALL
"""

SKIP_RATES = """
WITH plays AS (
    FROM (SELECT DISTINCT user_id, session_id, ts, artist_name, song, length FROM staging_events)
    WHERE COLUMNS(*) IS NOT NULL AND user_id <> ''
), heard AS (
    SELECT *, (SELECT min(n.ts)::HUGEINT FROM plays n
               WHERE n.user_id = p.user_id AND n.session_id = p.session_id AND n.ts > p.ts)
              - ts AS heard_ms
    FROM plays p
)
SELECT artist_name, song, count(*) AS plays, count(heard_ms) AS followed_plays,
       count(*) FILTER (heard_ms < length::HUGEINT * 500) AS skips,
       skips / nullif(followed_plays, 0) AS skip_rate
FROM heard
GROUP BY artist_name, song
"""

SUBSCRIBER_BALANCE = f"""
WITH states AS (
    SELECT user_id, instant::DATE AS day, ts,
           CASE WHEN page = 'Cancel' THEN 3 WHEN level = 'paid' THEN 2 WHEN level = 'free' THEN 1
           END AS state
    FROM ({TIMED_EVENTS}) WHERE user_id <> '' AND instant IS NOT NULL AND state IS NOT NULL
), ends AS (
    SELECT d.day, user_id, (max([ts, state]) FILTER (s.day < d.day))[2] AS was,
           max([ts, state])[2] AS now
    FROM (SELECT DISTINCT day FROM states) d JOIN states s ON s.day <= d.day
    GROUP BY d.day, user_id
)
SELECT day, count(*) FILTER (was = 2) AS opening,
       count(*) FILTER (was IS NULL AND now = 2) AS first_seen,
       count(*) FILTER (was <> 2 AND now = 2) AS upgraded,
       count(*) FILTER (was = 2 AND now = 1) AS downgraded,
       count(*) FILTER (was = 2 AND now = 3) AS cancelled, count(*) FILTER (now = 2) AS closing
FROM ends
GROUP BY day
"""

SONG_FEEDBACK = """
WITH used AS (
    SELECT DISTINCT * FROM staging_events
    WHERE ts IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
), credited AS (
    SELECT page, [artist_name, song] AS played FROM used WHERE page = 'Play'
    UNION ALL
    SELECT page, (SELECT [p.artist_name, p.song] FROM used p
                  WHERE p.page = 'Play' AND p.user_id = v.user_id AND p.session_id = v.session_id
                    AND p.ts < v.ts
                  ORDER BY p.ts DESC, p.item_in_session DESC NULLS LAST,
                           p.artist_name DESC NULLS LAST, p.song DESC NULLS LAST
                  LIMIT 1)
    FROM used v WHERE page IN ('Like', 'Dislike')
)
SELECT played[1] AS artist_name, played[2] AS song, count(*) FILTER (page = 'Play') AS plays,
       count(*) FILTER (page = 'Like') AS likes, count(*) FILTER (page = 'Dislike') AS dislikes,
       likes / nullif(likes + dislikes, 0) AS approval
FROM credited
WHERE played[1] IS NOT NULL AND played[2] IS NOT NULL
GROUP BY played
"""
