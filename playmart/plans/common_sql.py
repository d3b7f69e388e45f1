"""Shared DuckDB SQL fragments for the reference queries: expression builders and CTEs."""

from playmart.operators.payloads import RECORD_PATHS
from playmart.schemas import AUDIO_COLUMNS

SPACE = r"[ \t\n\v\f\r]"


def trimmed(text: str) -> str:
    """Trim leading and trailing whitespace from ``text``, returning null if the result is empty."""
    return f"nullif(regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g'), '')"


def key(name: str) -> str:
    """Normalise a name into a join key: collapse whitespace, trim and lowercase; null if blank."""
    return f"nullif(lower(trim(regexp_replace({name}, '{SPACE}+', ' ', 'g'), ' ')), '')"


def keys(names: str) -> str:
    """Normalise a list of names into keys, dropping nulls and preserving order and duplicates."""
    return f"[{key('n')} FOR n IN coalesce({names}, []) IF {key('n')} IS NOT NULL]"


def joined(values: str) -> str:
    """Join a list into a pipe-delimited string."""
    return f"coalesce(array_to_string({values}, '|'), '')"


def digits(text: str) -> str:
    """Parse a string of up to 18 digits as a BIGINT, returning null for any other value."""
    return f"TRY_CAST(regexp_extract({text}, '^[0-9]{{1,18}}$') AS BIGINT)"


def parse_partial_date(text: str, first_digit: str = "[1-9]") -> str:
    """Parse a yyyy-MM-dd, yyyy-MM or yyyy string as a date, returning null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '{first_digit}[0-9]{{3}}(-[0-9]{{2}}){{0,2}}')
        THEN TRY_CAST(left({text} || '-01-01', 10) AS DATE) END"""


def try_parse_json(text: str) -> str:
    """Parse ``text`` as JSON, returning null if it is invalid."""
    return f"CAST(CASE WHEN json_valid({text}) THEN {text} END AS JSON)"


def json_list(value: str) -> str:
    """Convert a JSON array to a list, or wrap a JSON object in a single-element list."""
    return f"""CASE json_type({value}) WHEN 'ARRAY' THEN json_extract({value}, '$[*]')
        WHEN 'OBJECT' THEN [{value}] END"""


def json_string(value: str, path: str) -> str:
    """Extract the string at a JSON path, returning null for any other value."""
    return f"""CASE WHEN json_type({value}, '$.{path}') = 'VARCHAR'
        THEN json_extract_string({value}, '$.{path}') END"""


def json_integer(value: str, path: str) -> str:
    """Extract the 64-bit integer at a JSON path, returning null for any other value."""
    return f"""CASE WHEN json_type({value}, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string({value}, '$.{path}') AS BIGINT) END"""


def csv_records(text: str) -> str:
    """Split CSV text into records."""
    return rf"""regexp_extract_all({text}, '(?:"[^"]*"|[^"\r\n])+')"""


def csv_fields(record: str) -> str:
    """Parse a CSV record into field values."""
    return f"""[nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""


def expand_audio_columns(template: str) -> str:
    """Format ``template`` with each audio column as ``{0}`` and join the results with commas."""
    return ", ".join(template.format(name) for name in AUDIO_COLUMNS)


def build_neighbour_ctes(plays_table: str) -> str:
    """Build the ``listens``, ``sized`` and ``neighbours`` CTEs over ``plays_table``."""
    return f"""
listens AS (SELECT DISTINCT user_id, track_id FROM {plays_table}),
sized AS (SELECT *, count(*) OVER (PARTITION BY track_id) AS listeners FROM listens),
neighbours AS (
    SELECT a.track_id, b.track_id AS neighbour_id, count(*) AS co_listeners,
           count(*) / sqrt(a.listeners * b.listeners) AS similarity,
           row_number() OVER (PARTITION BY a.track_id
                              ORDER BY round(similarity, 9) DESC, b.track_id) AS sim_rank
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.track_id <> b.track_id
    GROUP BY a.track_id, b.track_id, a.listeners, b.listeners
    HAVING count(*) >= 2 QUALIFY sim_rank <= 20
)"""


PLAYS_CTE = """
plays AS (
    SELECT DISTINCT user_id, track_id, played_at FROM user_history
    WHERE track_id IS NOT NULL AND played_at IS NOT NULL
),
track_stats AS (
    SELECT track_id, count(*) AS playcount, count(DISTINCT user_id) AS listeners
    FROM plays GROUP BY ALL
)"""

ARTIST_PLAYS_CTE = f"""
artist_plays AS (
    SELECT DISTINCT user_id, {key("artist_name")} AS artist_key, played_at FROM user_history
    WHERE artist_key IS NOT NULL AND played_at IS NOT NULL
),
artist_stats AS (
    SELECT artist_key, count(*) AS playcount, count(DISTINCT user_id) AS listeners
    FROM artist_plays GROUP BY ALL
)"""

TRACKS_CTE = f"""
tracks AS (
    SELECT * FROM raw_tracks WHERE track_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY track_id)
),
credits AS (SELECT DISTINCT track_id, unnest({keys("artists")}) AS artist_key FROM tracks)"""

PROFILES_CTE = f"""
profiles AS (
    SELECT *, {key("artist_name")} AS artist_key FROM artist_profiles WHERE artist_key IS NOT NULL
),
newest_profiles AS (
    SELECT * FROM profiles
    QUALIFY row_number() OVER (PARTITION BY artist_key
                               ORDER BY fetched_at DESC, profile_id DESC) = 1
)"""

RECORDS_CTE = f"""
records AS (
    SELECT *, {key("artist_name")} AS artist_key FROM catalog_artists WHERE artist_key IS NOT NULL
),
newest_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY artist_key ORDER BY fetched_at DESC, record_id DESC) = 1
),
current_artists AS (
    SELECT * FROM catalog_artists
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, record_id DESC) = 1
)"""

_Z_SCORE = """coalesce(CASE WHEN min({0}) OVER () < max({0}) OVER ()
    THEN ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END, 0) AS z_{0}"""

# Depends on TRACKS_CTE.
FEATURES_CTE = f"""
audio AS (SELECT track_id, {expand_audio_columns("if(isfinite({0}), {0}, NULL) AS {0}")} FROM tracks),
features AS (SELECT track_id, {expand_audio_columns(_Z_SCORE)} FROM audio),
vectors AS (
    SELECT track_id, [{expand_audio_columns("z_{0}")}] AS v FROM features WHERE list_dot_product(v, v) > 0
)"""

RESPONSES_CTE = f"""
responses AS (
    SELECT DISTINCT *, {try_parse_json("payload")} AS body,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN body IS NULL THEN 'bad_json'
                WHEN list_contains(json_keys(body), 'error') THEN 'api_error'
                ELSE 'ok' END AS outcome
    FROM api_responses
)"""

_RECORD_PATH_VALUES = ", ".join(
    f"('{method}', '$.{path}')" for method, path in RECORD_PATHS.items()
)

# Depends on RESPONSES_CTE.
RESPONSE_RECORDS_CTE = f"""
lists AS (
    SELECT response_id, api_method, subject, fetched_at,
           {json_list("json_extract(body, path)")} AS found
    FROM responses JOIN (VALUES {_RECORD_PATH_VALUES}) AS paths(api_method, path) USING (api_method)
    WHERE outcome = 'ok'
),
response_records AS (
    SELECT * FROM (SELECT response_id, api_method, subject, fetched_at, unnest(found) AS record,
                          generate_subscripts(found, 1) AS list_pos FROM lists)
    WHERE json_type(record) = 'OBJECT'
)"""

VALIDATED_FILES_CTE = f"""
judged_files AS (
    SELECT *, ends_with(file_path, '.json') AS is_json, ends_with(file_path, '.csv') AS is_csv,
           CASE WHEN is_json THEN coalesce(json_array_length({try_parse_json("content")}), 0) = 0
                WHEN is_csv THEN len({csv_records("content")}) < 2 ELSE false END AS is_bad
    FROM landed_files
)"""
