"""DuckDB reference SQL for the ``landing`` queries."""

from playmart.plans.common_sql import (
    VALIDATED_FILES_CTE,
    try_parse_json,
    csv_fields,
    csv_records,
    expand_audio_columns,
    json_integer,
    json_list,
    json_string,
    parse_partial_date,
)
from playmart.plans.warehouse_sql import CLEAN_TRACKS


def _parse_iso_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
    return f"TRY_CAST(regexp_extract({expr}, '^{pattern}$') AS TIMESTAMP)"


def _build_data_records_cte(file_name: str) -> str:
    return f"""
data_records AS (
    SELECT file_path, (landed_at, file_path, place) AS turn, {csv_fields("record")} AS v
    FROM (SELECT file_path, landed_at, unnest(found) AS record,
                 generate_subscripts(found, 1) AS place
          FROM (SELECT *, {csv_records("content")}[2:] AS found
                FROM landed_files WHERE ends_with(file_path, '/{file_name}')))
)"""


PAGED_COLLECTION = f"""
WITH RECURSIVE good AS (
    SELECT run_id, page_start, json_extract(body, '$[*]') AS found
    FROM (SELECT *, {try_parse_json("payload")} AS body FROM api_pages)
    WHERE attempt <= 4 AND http_status < 400 AND json_type(body) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY run_id, page_start ORDER BY attempt, page_id) = 1
),
walk AS (
    SELECT *, CAST(0 AS BIGINT) AS held FROM good WHERE page_start = 0
    UNION ALL
    SELECT good.*, walk.held + len(walk.found)
    FROM walk JOIN good ON good.run_id = walk.run_id AND good.page_start = walk.page_start + 10
    WHERE len(walk.found) >= 10 AND walk.held + len(walk.found) < 100
),
kept AS (
    SELECT run_id, held + generate_subscripts(found, 1) AS record_pos, page_start,
           unnest(found) AS record
    FROM walk
    WHERE run_id IN (SELECT run_id FROM walk WHERE len(found) < 10 OR held + len(found) >= 100)
)
SELECT run_id, record_pos, page_start, {json_integer("record", "id")} AS record_id,
       {json_string("record", "title")} AS title
FROM kept WHERE record_pos <= 100
"""

LANDING_JOB = f"""
SELECT 'paged_records' AS dataset, 'json' AS file_format, count(*) AS row_count
FROM ({PAGED_COLLECTION})
UNION ALL
VALUES ('users', 'json', 100), ('transactions', 'csv', 100),
       ('readings', 'json', 100), ('readings', 'csv', 100)
"""

READ_JSON_LANDING = rf"""
WITH lists AS (
    SELECT file_path, {json_list(try_parse_json("content"))} AS found
    FROM landed_files WHERE ends_with(file_path, '/users.json')
),
listed AS (
    SELECT file_path, generate_subscripts(found, 1) AS record_pos, unnest(found) AS r FROM lists
)
SELECT file_path, record_pos, {json_string("r", "user_id")} AS user_id,
       {json_string("r", "name")} AS full_name, {json_string("r", "email")} AS email,
       {json_string("r", "address")} AS address, {json_string("r", "phone")} AS phone,
       TRY_CAST(regexp_extract({json_string("r", "dob")}, '^\d{{4}}-\d\d-\d\d$') AS DATE) AS dob,
       {_parse_iso_timestamp(json_string("r", "created_at"))} AS created_at
FROM listed WHERE json_type(r) = 'OBJECT'
"""

READ_CSV_LANDING = f"""
WITH {_build_data_records_cte("transactions.csv")}
SELECT file_path, v[1] AS transaction_id, v[2] AS user_id,
       TRY_CAST(regexp_extract(v[3], '^[+-]?[0-9.]+$') AS DECIMAL(5, 2)) AS amount,
       v[4] AS currency, {_parse_iso_timestamp("v[5]")} AS paid_at, v[6] AS status
FROM data_records
"""

_QUOTED_NAME_PATTERN = """(?:''[^'']*''|"[^"]*")"""

_ACCEPTED_TRACKS_CTE = rf"""{_build_data_records_cte("tracks.csv")},
typed AS (
    SELECT file_path, turn, v,
           [TRY_CAST(regexp_extract(x, '^[+-]?\d+$') AS BIGINT) FOR x IN v] AS whole,
           [TRY_CAST(regexp_extract(x, '^[-+.eE0-9]+$') AS DOUBLE) FOR x IN v] AS number,
           v[1] AS track_id, v[2] AS track_name,
           CASE WHEN regexp_full_match(v[3], '\[ *({_QUOTED_NAME_PATTERN}( *, *{_QUOTED_NAME_PATTERN})*)? *\]') THEN coalesce(
               array_to_string([n[2:-2] FOR n IN regexp_extract_all(v[3], '{_QUOTED_NAME_PATTERN}')], '|'), '')
           END AS artists,
           v[4] AS album, {parse_partial_date("v[5]", "[0-9]")} AS release_date, v[6] AS genre,
           TRY_CAST(whole[7] AS INT) AS popularity, whole[8] AS duration_ms,
           CASE v[9] WHEN 'True' THEN true WHEN 'False' THEN false END AS is_explicit,
           number[10] AS danceability, number[11] AS energy,
           TRY_CAST(whole[12] AS INT) AS music_key, number[13] AS loudness,
           TRY_CAST(whole[14] AS INT) AS music_mode, number[15] AS speechiness,
           number[16] AS acousticness, number[17] AS instrumentalness, number[18] AS liveness,
           number[19] AS valence, number[20] AS tempo
    FROM data_records WHERE len(v) = 20 AND v[1] IS NOT NULL
),
accepted AS (
    FROM typed WHERE list_count(v) = list_count(list_value(
        UNPACK(CAST(COLUMNS(* EXCLUDE (file_path, turn, v, whole, number)) AS VARCHAR))))
)"""

LOAD_TRACK_CATALOG = f"""
WITH {_ACCEPTED_TRACKS_CTE}
SELECT file_path, track_id, track_name, artists, album, release_date, genre, popularity,
       duration_ms, is_explicit, music_key, music_mode, {expand_audio_columns("{0}")}
FROM accepted
"""

RELEASES_TO_CATALOG = f"""
WITH {_ACCEPTED_TRACKS_CTE},
raw_tracks AS MATERIALIZED (
    FROM main.raw_tracks
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(row_id), 0) FROM main.raw_tracks)
           + row_number() OVER (ORDER BY turn) AS row_id, track_id, track_name,
           [n[2:-2] FOR n IN regexp_extract_all(v[3], '{_QUOTED_NAME_PATTERN}')] AS artists, album,
           CAST(release_date AS VARCHAR) AS release_date, genre, popularity, duration_ms,
           is_explicit, file_path AS source_file
    FROM accepted
)
SELECT cleaned.*, source_file FROM ({CLEAN_TRACKS}) cleaned JOIN raw_tracks USING (track_id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY track_id)
"""

SNAPSHOT_MANIFEST = rf"""
WITH listed AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS name,
           regexp_extract(name, '(?s)^(.+)_\d+\.json$', 1) AS dataset,
           CAST(regexp_extract(name, '(\d+)\.json$', 1) AS BIGINT) AS snapshot_epoch,
           len({json_list(try_parse_json("content"))}) AS record_count
    FROM landed_files WHERE regexp_full_match(name, '(?s).+_\d{{1,18}}\.json')
)
SELECT file_path, dataset, snapshot_epoch, record_count,
       coalesce(record_count > 0, false) AND row_number() OVER (
           PARTITION BY dataset, record_count > 0 ORDER BY snapshot_epoch DESC, file_path DESC
       ) = 1 AS is_latest
FROM listed
"""

CHECK_JSON_FILES = f"""
SELECT file_path,
       CASE WHEN content = '' THEN 'empty_file' WHEN body IS NULL THEN 'invalid_json'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_a_list'
            WHEN json_array_length(body) = 0 THEN 'empty_list' ELSE 'ok' END AS verdict,
       if(json_type(body) = 'ARRAY', CAST(json_array_length(body) AS BIGINT), NULL) AS record_count,
       verdict = 'ok' AS passed
FROM (SELECT *, {try_parse_json("content")} AS body FROM landed_files WHERE ends_with(file_path, '.json'))
"""

CHECK_CSV_FILES = f"""
SELECT file_path, coalesce(widths[1], 0) AS header_fields, len(widths[2:]) AS data_rows,
       len([w FOR w IN widths IF w <> widths[1]]) AS ragged_rows, data_rows > 0 AS passed
FROM (SELECT file_path, [len({csv_fields("r")}) FOR r IN {csv_records("content")}] AS widths
      FROM landed_files WHERE ends_with(file_path, '.csv'))
"""

CHECK_LANDING_FOLDERS = f"""
WITH {VALIDATED_FILES_CTE}
SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder,
       count(*) FILTER (is_json) AS json_files, count(*) FILTER (is_csv) AS csv_files,
       count(*) FILTER (is_json AND is_bad) AS bad_json,
       count(*) FILTER (is_csv AND is_bad) AS bad_csv,
       json_files > 0 AND csv_files > 0 AND bad_json + bad_csv = 0 AS passed
FROM judged_files GROUP BY folder
"""
