"""What the queries of ``responses`` return, in DuckDB's SQL."""

from playmart.plans.common_sql import (
    RESPONSE_RECORDS_CTE,
    RESPONSES_CTE,
    TRACKS_CTE,
    digits,
    joined,
    json_integer,
    json_list,
    json_string,
    key,
    keys,
    trimmed,
)


def _count(path: str) -> str:
    return (
        f"coalesce({json_integer('body', path)}, {digits(json_string('body', path))})"
    )


def _json_field_or_default(field: str, default: str) -> str:
    path = field + '."#text"'
    return f"coalesce({json_string('record', path)}, '{default}')"


def _text(path: str) -> str:
    return json_string("record", path)


def _join_json_strings(path: str, within: str) -> str:
    items = json_list(f"json_extract(record, '$.{path}')")
    return joined(f"""[json_extract_string(item, '{within}') FOR item IN {items}
                       IF json_type(item, '{within}') = 'VARCHAR']""")


CLASSIFY_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, source_name, api_method, outcome,
       if(outcome = 'api_error', {json_string("body", "message")}, NULL) AS error_message
FROM responses
"""

# The text of record_json may differ from the query's in key order and spacing.
ENVELOPE_RECORDS = f"""
WITH {RESPONSES_CTE}, {RESPONSE_RECORDS_CTE}
SELECT response_id, api_method, list_pos, {json_string("record", "name")} AS item_name,
       CAST(record AS VARCHAR) AS record_json
FROM response_records
"""

EXTRACT_JSON_PATHS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, {json_string("body", "artist.name")} AS artist_name,
       {json_string("body", "artist.tags.tag[0].name")} AS first_tag,
       {_count("artist.stats.playcount")} AS playcount,
       {_count("artists.items[0].followers.total")} AS followers,
       {_count("recenttracks.track[0].date.uts")} AS first_uts, {_count("error")} AS error_code
FROM responses
"""

RECENT_TRACKS_EXPORT = f"""
WITH {RESPONSES_CTE}, {RESPONSE_RECORDS_CTE}
SELECT response_id, subject AS user_ref, list_pos,
       {_json_field_or_default("artist", "Unknown Artist")} AS artist_name,
       coalesce({json_string("record", "name")}, 'Unknown Track') AS track_name,
       {_json_field_or_default("album", "Unknown Album")} AS album_name,
       {_json_field_or_default("date", "Unknown Date")} AS played_text
FROM response_records WHERE api_method = 'user.getrecenttracks'
"""

RAW_LAYER_LOAD = f"""
WITH {RESPONSES_CTE}
SELECT CASE WHEN outcome <> 'ok' THEN 'quarantine'
            WHEN api_method = 'user.getrecenttracks' THEN 'history'
            WHEN contains(api_method, 'track') THEN 'tracks' ELSE 'artists' END AS raw_table,
       CAST(fetched_at AS DATE) AS fetch_date, count(*) AS responses,
       CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes,
       max(response_id) AS last_response_id
FROM responses GROUP BY ALL
"""

_ARTIST_TEXT, _ALBUM_TEXT = _text('artist."#text"'), _text('album."#text"')

RESPONSES_TO_PLAYS = f"""
WITH {RESPONSES_CTE}, {RESPONSE_RECORDS_CTE}, {TRACKS_CTE},
heard AS (
    SELECT response_id, list_pos, {digits("subject")} AS user_id, {_text("date.uts")} AS uts,
           {_text("name")} AS track_name, {_ARTIST_TEXT} AS artist_name,
           {_ALBUM_TEXT} AS album_name, fetched_at
    FROM response_records WHERE api_method = 'user.getrecenttracks'
)
SELECT response_id, list_pos, user_id, make_timestamp(CAST(uts AS BIGINT) * 1000000) AS played_at,
       track_id, h.track_name, artist_name, album_name, fetched_at
FROM heard h LEFT JOIN tracks t
  ON {key("t.track_name")} = {key("h.track_name")} AND {keys("artists")}[1] = {key("artist_name")}
WHERE user_id IS NOT NULL AND regexp_full_match(uts, '[0-9]{{1,10}}')
QUALIFY row_number() OVER (
    PARTITION BY user_id, played_at, {key("h.track_name")}, {key("artist_name")}
    ORDER BY response_id, list_pos, popularity DESC NULLS LAST, track_id) = 1
"""

RESPONSES_TO_ARTISTS = f"""
WITH {RESPONSES_CTE}, {RESPONSE_RECORDS_CTE}
SELECT response_id, list_pos, 'artist_profiles' AS target_table, fetched_at,
       {_text("mbid")} AS source_id, {_text("name")} AS artist_name,
       {digits(_text("stats.listeners"))} AS listeners,
       {digits(_text("stats.playcount"))} AS playcount, NULL AS followers, NULL AS popularity,
       {_join_json_strings("tags.tag", "$.name")} AS tags, {_text("bio.summary")} AS bio_summary
FROM response_records WHERE api_method = 'artist.getinfo'
UNION ALL
SELECT response_id, list_pos, 'catalog_artists', fetched_at, {_text("id")}, {_text("name")}, NULL,
       NULL, {json_integer("record", "followers.total")},
       TRY_CAST({json_integer("record", "popularity")} AS INT), {_join_json_strings("genres", "$")}, NULL
FROM response_records WHERE api_method IN ('catalog.search', 'catalog.artists')
"""

RESPONSES_TO_CHARTS = f"""
WITH {RESPONSES_CTE}, {RESPONSE_RECORDS_CTE},
entries AS (
    SELECT *, if(ends_with(api_method, 'tracks'), 'tracks', 'artists') AS kind,
           CASE WHEN api_method LIKE 'chart.%' THEN 'top_' || kind
                WHEN {trimmed("subject")} IS NULL THEN NULL
                WHEN api_method LIKE 'tag.%' THEN 'genre_' || subject || '_tracks'
                WHEN api_method LIKE 'user.gettop%' THEN 'user_' || subject || '_top_' || kind
           END AS dataset,
           CAST(floor(epoch(fetched_at)) AS BIGINT) AS snapshot_epoch
    FROM response_records
)
SELECT dataset, snapshot_epoch, CAST(list_pos AS INT) AS list_pos,
       if(kind = 'tracks', {_text("artist.name")}, {_text("name")}) AS artist_name,
       if(kind = 'tracks', {_text("name")}, NULL) AS track_name,
       {_text("playcount")} AS playcount, {_text("listeners")} AS listeners, response_id
FROM entries WHERE dataset IS NOT NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY dataset, snapshot_epoch)
"""
