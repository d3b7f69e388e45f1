"""DuckDB reference SQL for the queries in ``warehouse``."""

from playmart.plans.common_sql import (
    FEATURES_CTE,
    PLAYS_CTE,
    PROFILES_CTE,
    RECORDS_CTE,
    TRACKS_CTE,
    digits,
    expand_audio_columns,
    key,
    keys,
    parse_partial_date,
    trimmed,
)
from playmart.plans.recommendations_sql import RECOMMEND_HYBRID
from playmart.plans.responses_sql import RESPONSES_TO_PLAYS

_TITLE = f"coalesce({trimmed('track_name')}, 'Unknown Track') AS track_name"
_ALBUM = f"coalesce({trimmed('album')}, 'Unknown Album') AS album"
_GENRE = f"coalesce({key('genre')}, 'unknown') AS genre"

_NAMED_CREDITS = f"""
named_credits AS (
    SELECT track_id, {trimmed("credit")} AS name, min(place) AS place
    FROM (SELECT track_id, unnest(artists) AS credit, generate_subscripts(artists, 1) AS place
          FROM tracks)
    WHERE name IS NOT NULL GROUP BY ALL
)"""

RESPONSES_TO_RECOMMENDATIONS = f"""
WITH polled AS (SELECT user_id, track_id, played_at FROM main.user_history),
collected AS MATERIALIZED (SELECT user_id, track_id, played_at FROM ({RESPONSES_TO_PLAYS})),
user_history AS (FROM polled UNION ALL FROM collected),
added AS (
    SELECT user_id, count(track_id) AS n FROM (FROM collected EXCEPT FROM polled) GROUP BY ALL
)
SELECT lists.*, coalesce(n, 0) AS added_plays
FROM ({RECOMMEND_HYBRID}) lists LEFT JOIN added USING (user_id)
"""

CLEAN_TRACKS = f"""
WITH {TRACKS_CTE}, {_NAMED_CREDITS},
billing AS (
    SELECT track_id, string_agg(name, '|' ORDER BY place) AS names FROM named_credits GROUP BY ALL
)
SELECT track_id, {_TITLE}, coalesce(names, 'Unknown Artist') AS artists, {_ALBUM}, {_GENRE},
       {parse_partial_date("release_date")} AS release_date,
       if(popularity BETWEEN 0 AND 100, popularity, NULL) AS popularity,
       if(duration_ms > 0, duration_ms, NULL) AS duration_ms, is_explicit
FROM tracks LEFT JOIN billing USING (track_id)
"""

DIM_ARTISTS = f"""
WITH {PROFILES_CTE}, {RECORDS_CTE}, {TRACKS_CTE}, {_NAMED_CREDITS},
credited AS (
    SELECT {key("name")} AS artist_key, min(name) AS smallest,
           count(DISTINCT track_id) AS track_count
    FROM named_credits GROUP BY ALL
)
SELECT artist_key, md5(artist_key) AS artist_sk,
       coalesce({trimmed("p.artist_name")}, {trimmed("r.artist_name")}, smallest) AS artist_name,
       {digits("p.stats.listeners")} AS listeners, {digits("p.stats.playcount")} AS playcount,
       r.followers.total AS followers, r.popularity, coalesce(track_count, 0) AS track_count
FROM newest_profiles p FULL JOIN newest_records r USING (artist_key)
FULL JOIN credited USING (artist_key)
"""

DIM_TRACKS = f"""
WITH {TRACKS_CTE}, {RECORDS_CTE},
keyed AS (SELECT *, {keys("artists")} AS credit_keys FROM tracks)
SELECT track_id, {_TITLE}, {_ALBUM}, {_GENRE}, credit_keys[1] AS artist_key, artist_id,
       len(list_distinct(credit_keys)) AS credit_count,
       {expand_audio_columns("if(isfinite({0}), {0}, NULL) AS {0}")}
FROM keyed LEFT JOIN newest_records r ON r.artist_key = credit_keys[1]
"""

FCT_PLAYS = f"""
WITH {TRACKS_CTE},
titles AS (
    SELECT track_id, {keys("artists")}[1] AS artist_key, {key("track_name")} AS track_key
    FROM tracks
    QUALIFY row_number() OVER (PARTITION BY artist_key, track_key
                               ORDER BY popularity DESC NULLS LAST, track_id) = 1
),
keyed AS (
    SELECT *, {key("artist_name")} AS artist_key, {key("track_name")} AS track_key
    FROM user_history WHERE played_at IS NOT NULL
),
resolved AS (
    SELECT h.* REPLACE (coalesce(t.track_id, n.track_id) AS track_id)
    FROM keyed h LEFT JOIN tracks t ON t.track_id = h.track_id
    LEFT JOIN titles n ON n.artist_key = h.artist_key AND n.track_key = h.track_key
)
SELECT history_id AS play_id, user_id, track_id, artist_key, played_at,
       CAST(played_at AS DATE) AS play_date, upper({trimmed("market")}) AS market
FROM resolved
QUALIFY row_number() OVER (
    PARTITION BY user_id, played_at, track_id, if(track_id IS NULL, artist_key, NULL),
                 if(track_id IS NULL, track_key, NULL)
    ORDER BY history_id) = 1
"""

TRACK_FEATURES = f"WITH {TRACKS_CTE}, {FEATURES_CTE} SELECT * FROM features"

USER_PROFILES = f"""
WITH {PLAYS_CTE}, {TRACKS_CTE}, {FEATURES_CTE},
favourites AS (
    SELECT user_id, {key("genre")} AS favourite_genre
    FROM plays JOIN tracks USING (track_id) WHERE favourite_genre IS NOT NULL
    GROUP BY user_id, favourite_genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, favourite_genre) = 1
)
SELECT user_id, count(*) AS playcount, count(DISTINCT track_id) AS track_count,
       count(DISTINCT CAST(played_at AS DATE)) AS active_days, favourite_genre,
       {expand_audio_columns("avg(z_{0}) AS z_{0}")}
FROM plays LEFT JOIN features USING (track_id) LEFT JOIN favourites USING (user_id)
GROUP BY ALL
"""
