"""DuckDB reference SQL for the ``lookups`` queries."""

from playmart.plans.charts_sql import MARKET_TOP_TRACKS
from playmart.plans.common_sql import (
    ARTIST_PLAYS_CTE,
    PLAYS_CTE,
    PROFILES_CTE,
    RECORDS_CTE,
    TRACKS_CTE,
    digits,
    joined,
    key,
    keys,
    parse_partial_date,
    trimmed,
)


def _build_search_query(
    ctes: str, request_kinds: str, table: str, entity: str, limit: int
) -> str:
    return f"""
WITH {ctes},
asked AS (
    SELECT request_id, {key("query_text")} AS wanted FROM user_requests WHERE kind IN ({request_kinds})
),
matches AS (
    SELECT *, CASE WHEN name = wanted THEN 'exact' WHEN starts_with(name, wanted) THEN 'prefix'
                   ELSE 'substring' END AS match_type
    FROM asked JOIN (SELECT *, {key(f"{entity}_name")} AS name FROM {table})
      ON contains(name, wanted)
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY match_type, popularity DESC NULLS LAST, {entity}_id) AS match_rank,
       {entity}_id, {entity}_name, match_type
FROM matches QUALIFY match_rank <= {limit}
"""


_TAG_KEYS = f"list_sort(list_distinct({keys('[t.name FOR t IN p.tags.tag]')}))"

ARTIST_INFO = f"""
WITH {PROFILES_CTE}, {ARTIST_PLAYS_CTE},
asked AS (
    SELECT request_id, {key("query_text")} AS artist_key FROM user_requests
    WHERE kind = 'artist_info'
)
SELECT request_id, artist_key, artist_name, mbid,
       if(profile_id IS NULL, NULL, {joined(_TAG_KEYS)}) AS tags, bio.summary AS bio_summary,
       coalesce(playcount, 0) AS playcount, coalesce(listeners, 0) AS listeners
FROM asked LEFT JOIN newest_profiles p USING (artist_key) LEFT JOIN artist_stats USING (artist_key)
"""

TRACK_INFO = f"""
WITH {TRACKS_CTE}, {PLAYS_CTE},
titles AS (
    SELECT artist_key, {key("track_name")} AS track_key, track_id, track_name, album, popularity,
           coalesce(playcount, 0) AS playcount, coalesce(listeners, 0) AS listeners
    FROM tracks JOIN credits USING (track_id) LEFT JOIN track_stats USING (track_id)
)
SELECT request_id, titles.* EXCLUDE (artist_key, track_key)
FROM user_requests
LEFT JOIN titles ON artist_key = {key("artist_name")} AND track_key = {key("query_text")}
WHERE kind = 'track_info'
QUALIFY row_number() OVER (PARTITION BY request_id
                           ORDER BY popularity DESC NULLS LAST, track_id) = 1
"""

ARTISTS_BY_IDS = f"""
WITH {RECORDS_CTE},
pieces AS (
    SELECT request_id, generate_subscripts(string_split(query_text, ','), 1) AS list_pos,
           {trimmed("unnest(string_split(query_text, ','))")} AS artist_id
    FROM user_requests WHERE kind = 'artist_ids'
)
SELECT pieces.*, record_id IS NOT NULL AS is_found, artist_name, popularity,
       followers.total AS followers
FROM pieces LEFT JOIN current_artists USING (artist_id) WHERE artist_id IS NOT NULL
"""

ARTIST_ALBUMS = f"""
WITH {TRACKS_CTE}
SELECT artist_key, {key("tracks.album")} AS album_key, min({trimmed("tracks.album")}) AS album,
       min({parse_partial_date("tracks.release_date")}) AS release_date, count(*) AS track_count
FROM tracks JOIN credits USING (track_id) WHERE album_key IS NOT NULL GROUP BY ALL
"""

SEARCH_TRACKS = _build_search_query(TRACKS_CTE, "'track_search'", "tracks", "track", 30)

SEARCH_ARTISTS = _build_search_query(
    RECORDS_CTE, "'artist_search'", "current_artists", "artist", 30
)

_ARTIST_REQUEST_KINDS = "'artist_search', 'artist_info', 'artist_recs'"

RESOLVE_ARTIST = f"""
SELECT request_id, best.artist_id, best.artist_name, best.match_type
FROM user_requests
LEFT JOIN ({_build_search_query(RECORDS_CTE, _ARTIST_REQUEST_KINDS, "current_artists", "artist", 1)}) AS best
  USING (request_id)
WHERE kind IN ({_ARTIST_REQUEST_KINDS})
"""

SEARCHED_ARTIST_TRACKS = f"""
SELECT request_id, artist_id, chart_rank, track_id, playcount, listeners
FROM ({SEARCH_ARTISTS}) JOIN ({MARKET_TOP_TRACKS}) ON artist_key = {key("artist_name")}
WHERE match_rank = 1
"""

TOP_ARTIST_DETAILS = f"""
WITH {PROFILES_CTE}
SELECT snapshot_epoch, list_pos, profile_id, p.artist_name,
       {digits("p.stats.listeners")} AS listeners, {digits("p.stats.playcount")} AS playcount
FROM chart_polls c
JOIN profiles p ON artist_key = {key("c.artist_name")} AND epoch(fetched_at) <= snapshot_epoch
WHERE dataset = 'top_artists' AND list_pos BETWEEN 1 AND 10
QUALIFY row_number() OVER (PARTITION BY snapshot_epoch, list_pos
                           ORDER BY fetched_at DESC, profile_id DESC) = 1
"""

USER_RECENT_TRACKS = f"""
WITH {PLAYS_CTE}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY played_at DESC, track_id) AS list_pos,
       user_id, track_id, played_at
FROM user_requests JOIN plays USING (user_id)
WHERE kind = 'recent' AND (coalesce(from_ts, 0) = 0 OR epoch(played_at) >= from_ts)
  AND (coalesce(to_ts, 0) = 0 OR epoch(played_at) < to_ts)
QUALIFY list_pos <= least(coalesce(max_rows, 50), 200)
"""
