"""Brute-force DuckDB SQL versions of the discovery jobs, used as reference queries in tests."""

SONG_TRANSITIONS = """
SELECT song_id, next_song_id, count(*) AS transitions
FROM (
    SELECT song_id,
           lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time, song_id)
               AS next_song_id
    FROM (SELECT DISTINCT user_id, session_id, start_time, song_id FROM songplays)
    WHERE user_id <> '' AND session_id IS NOT NULL
)
WHERE song_id <> next_song_id
GROUP BY ALL
"""

LIKELY_NEXT_SONGS = f"""
SELECT song_id, next_song_id,
       (row_number() OVER (PARTITION BY song_id ORDER BY transitions DESC, next_song_id))::INT
           AS rank,
       transitions, transitions / sum(transitions) OVER (PARTITION BY song_id) AS probability
FROM ({SONG_TRANSITIONS})
QUALIFY rank <= 5
"""

ARTIST_PAIRS = """
WITH heard AS (
    SELECT user_id, session_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist_id FROM songplays)
    WHERE user_id <> '' AND session_id IS NOT NULL
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS sessions_both,
       a.sessions AS sessions_a, b.sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM heard)
           / (a.sessions * b.sessions) AS lift
FROM heard a JOIN heard b USING (user_id, session_id)
WHERE a.artist_id < b.artist_id
GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions
HAVING count(*) >= 3
"""

# Returns every qualifying pair. The approximate hash-based search may miss a few of them.
ALL_SIMILAR_LISTENERS = """
WITH heard AS (
    SELECT user_id, song_id, count(*) OVER (PARTITION BY user_id) AS songs
    FROM (SELECT DISTINCT user_id, song_id FROM songplays WHERE user_id <> '')
    QUALIFY songs >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
       count(*) / (a.songs + b.songs - count(*)) AS jaccard
FROM heard a JOIN heard b ON a.song_id = b.song_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.songs, b.songs
HAVING jaccard >= 0.5
"""
