"""DuckDB reference SQL for the queries in ``charts``."""

from playmart.plans.common_sql import (
    ARTIST_PLAYS_CTE,
    PLAYS_CTE,
    PROFILES_CTE,
    TRACKS_CTE,
    key,
    trimmed,
)

_PERIODS = """
periods(time_period, days) AS (
    VALUES ('overall', NULL), ('7day', 7), ('1month', 30), ('3month', 90), ('6month', 180),
           ('12month', 365)
)"""

_IN_PERIOD = """played_at <= TIMESTAMP '2025-02-01'
    AND (days IS NULL OR played_at > TIMESTAMP '2025-02-01' - to_days(days))"""


def _rank(item_column: str, partition_by: str = "") -> str:
    partition = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"row_number() OVER ({partition} ORDER BY playcount DESC, listeners DESC, {item_column})"


def _build_user_chart_query(ctes: str, plays_table: str, item_column: str) -> str:
    return f"""
WITH {ctes}, {_PERIODS}
SELECT user_id, time_period,
       row_number() OVER (PARTITION BY user_id, time_period ORDER BY count(*) DESC, {item_column})
           AS chart_rank,
       {item_column}, count(*) AS playcount
FROM {plays_table} JOIN periods ON {_IN_PERIOD}
GROUP BY user_id, time_period, {item_column} QUALIFY chart_rank <= 50
"""


TOP_TRACKS = f"""
WITH {PLAYS_CTE}, {TRACKS_CTE}
SELECT {_rank("track_id")} AS chart_rank, track_id, track_name, playcount, listeners
FROM track_stats LEFT JOIN tracks USING (track_id) QUALIFY chart_rank <= 50
"""

TOP_ARTISTS = f"""
WITH {ARTIST_PLAYS_CTE}
SELECT {_rank("artist_key")} AS chart_rank, * FROM artist_stats QUALIFY chart_rank <= 50
"""

ARTIST_TOP_TRACKS = f"""
WITH counted AS (
    SELECT {key("artist_name")} AS artist_key, {key("track_name")} AS track_key,
           count(DISTINCT (user_id, played_at)) AS playcount, count(DISTINCT user_id) AS listeners
    FROM user_history
    WHERE artist_key IS NOT NULL AND track_key IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
)
SELECT artist_key, {_rank("track_key", "artist_key")} AS chart_rank, track_key, playcount, listeners
FROM counted QUALIFY chart_rank <= 10
"""

TAG_TOP_TRACKS = f"""
WITH {PLAYS_CTE}, {TRACKS_CTE},
tags AS (SELECT DISTINCT track_id, {key("genre")} AS tag FROM raw_tracks WHERE tag IS NOT NULL)
SELECT tag, {_rank("track_id", "tag")} AS chart_rank, track_id, track_name, playcount, listeners
FROM track_stats JOIN tags USING (track_id) JOIN tracks USING (track_id) QUALIFY chart_rank <= 50
"""

MARKET_TOP_TRACKS = f"""
WITH {TRACKS_CTE},
counted AS (
    SELECT track_id, count(DISTINCT (user_id, played_at)) AS playcount,
           count(DISTINCT user_id) AS listeners
    FROM user_history WHERE upper({trimmed("market")}) = 'VN' AND played_at IS NOT NULL
    GROUP BY ALL
)
SELECT artist_key, {_rank("track_id", "artist_key")} AS chart_rank, track_id, playcount, listeners
FROM counted JOIN credits USING (track_id) QUALIFY chart_rank <= 10
"""

USER_TOP_TRACKS = _build_user_chart_query(PLAYS_CTE, "plays", "track_id")

USER_TOP_ARTISTS = _build_user_chart_query(
    ARTIST_PLAYS_CTE, "artist_plays", "artist_key"
)

TRENDING_ARTISTS = f"""
WITH {ARTIST_PLAYS_CTE},
weekly AS (
    SELECT CAST(date_trunc('week', played_at) AS DATE) AS week_start, artist_key, count(*) AS n,
           row_number() OVER (PARTITION BY week_start ORDER BY n DESC, artist_key) AS place
    FROM artist_plays GROUP BY week_start, artist_key
),
shifted AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly)
SELECT week_start, artist_key, coalesce(a.n, 0) AS playcount,
       coalesce(b.n, 0) AS previous_playcount, playcount - previous_playcount AS play_change,
       a.place AS chart_rank, b.place AS previous_rank, b.place - a.place AS rank_change
FROM weekly a FULL JOIN shifted b USING (week_start, artist_key)
WHERE week_start <= (SELECT max(week_start) FROM weekly)
"""

PLAY_METRICS = f"""
WITH {PLAYS_CTE}, {TRACKS_CTE},
labelled AS (
    SELECT user_id, strftime(played_at, '%Y-%m-%d') AS d, coalesce({key("genre")}, 'unknown') AS g
    FROM plays LEFT JOIN tracks USING (track_id)
)
SELECT coalesce(d, 'ALL') AS play_day, coalesce(g, 'ALL') AS genre, count(*) AS playcount,
       count(DISTINCT user_id) AS listeners, playcount / listeners AS plays_per_listener
FROM labelled GROUP BY CUBE (d, g) HAVING count(*) > 0
"""

# The exact counts that listener_reach_approx estimates.
EXACT_LISTENER_REACH = f"""
WITH {ARTIST_PLAYS_CTE}, {_PERIODS}
SELECT coalesce(artist_key, 'ALL') AS artist_key, time_period, count(DISTINCT user_id) AS listeners,
       max(played_at) AS last_played_at
FROM artist_plays JOIN periods ON {_IN_PERIOD}
GROUP BY time_period, ROLLUP (artist_plays.artist_key)
"""

CHART_BUNDLE = f"""
WITH {PLAYS_CTE}, {ARTIST_PLAYS_CTE}, {PROFILES_CTE},
leaders AS (
    SELECT {_rank("artist_key")} AS chart_rank, artist_key, playcount FROM artist_stats
    QUALIFY chart_rank <= 100
)
SELECT 'top_tracks' AS dataset, {_rank("track_id")} AS chart_rank, track_id AS item, playcount
FROM track_stats QUALIFY chart_rank <= 100
UNION ALL
SELECT 'top_artists', * FROM leaders
UNION ALL
SELECT 'artist_details', * FROM leaders
WHERE chart_rank <= 10 AND artist_key IN (SELECT artist_key FROM profiles)
UNION ALL
SELECT 'genre_' || tag || '_tracks', chart_rank, track_id, playcount FROM ({TAG_TOP_TRACKS})
WHERE tag IN ('rock', 'pop', 'electronic', 'hip-hop', 'jazz', 'classical')
UNION ALL
SELECT 'user_' || user_id || '_top_tracks', chart_rank, track_id, playcount
FROM ({USER_TOP_TRACKS}) WHERE time_period = '1month'
UNION ALL
SELECT 'user_' || user_id || '_top_artists', chart_rank, artist_key, playcount
FROM ({USER_TOP_ARTISTS}) WHERE time_period = '1month'
UNION ALL
SELECT 'user_' || user_id || '_recent_tracks',
       row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC, track_id) AS place,
       track_id, NULL
FROM plays QUALIFY place <= 100
"""
