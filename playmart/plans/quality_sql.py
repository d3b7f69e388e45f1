"""DuckDB reference SQL for the ``quality`` queries."""

from playmart.plans.common_sql import RESPONSES_CTE, trimmed


def _union_all(queries: list[str]) -> str:
    return "\nUNION ALL\n".join(queries)


_VIOLATION_RULES = [
    ("raw_tracks", "track_id_present", "track_id IS NULL"),
    ("raw_tracks", "popularity_range", "popularity NOT BETWEEN 0 AND 100"),
    ("raw_tracks", "energy_range", "isnan(energy) OR energy NOT BETWEEN 0 AND 1"),
    ("raw_tracks", "music_mode_values", "music_mode NOT IN (0, 1)"),
    ("user_history", "played_at_present", "played_at IS NULL"),
    (
        "user_history",
        "track_id_known",
        """track_id IS NOT NULL
           AND track_id NOT IN (SELECT track_id FROM raw_tracks WHERE track_id IS NOT NULL)""",
    ),
    ("sensor_readings", "pm25_range", "isnan(pm25) OR pm25 NOT BETWEEN 0 AND 500"),
    (
        "sensor_readings",
        "temperature_range",
        "isnan(temperature) OR temperature NOT BETWEEN -20 AND 50",
    ),
    (
        "sensor_readings",
        "humidity_range",
        "isnan(humidity) OR humidity NOT BETWEEN 0 AND 100",
    ),
    (
        "sensor_readings",
        "quality_flag_values",
        "quality_flag NOT IN ('good', 'moderate', 'unhealthy', 'hazardous')",
    ),
]

CHECK_CONTRACT = _union_all(
    [
        f"""SELECT '{table}' AS table_name, '{rule_name}' AS rule_name, count(*) AS checked_rows,
                   count(*) FILTER (broken) AS violations, violations = 0 AS passed
            FROM (SELECT {violation_condition} AS broken FROM {table})"""
        for table, rule_name, violation_condition in _VIOLATION_RULES
    ]
)

_IS_MISSING = f"""coalesce(CASE typeof(COLUMNS(*))
    WHEN 'VARCHAR' THEN {trimmed("CAST(COLUMNS(*) AS VARCHAR)")} IS NULL
    ELSE CAST(COLUMNS(*) AS VARCHAR) IN ('nan', '-nan', '[]') END, true)"""

CHECK_COMPLETENESS = _union_all(
    [
        f"""SELECT '{table}' AS table_name, column_name,
                   (SELECT count(*) FROM {table}) AS total_rows, missing_rows,
                   missing_rows / nullif((SELECT count(*) FROM {table}), 0) AS missing_share,
                   missing_rows * 20 < (SELECT count(*) FROM {table}) AS passed
            FROM (SELECT count(nullif({_IS_MISSING}, false)) FROM {table})
            UNPIVOT (missing_rows FOR column_name IN (COLUMNS(*)))"""
        for table in ("raw_tracks", "user_history", "sensor_readings")
    ]
)

_UNIQUE_KEYS = [
    ("history_id", "user_history", ["history_id"]),
    ("play", "user_history", ["user_id", "track_id", "played_at"]),
    ("track_id", "raw_tracks", ["track_id"]),
    ("artist_poll", "catalog_artists", ["artist_id", "fetched_at"]),
    ("staging_id", "raw_data", ["id"]),
]

CHECK_UNIQUENESS = _union_all(
    [f"""SELECT '{check_name}' AS check_name, count(*) AS total_rows,
                   count(*) FILTER (NOT whole) AS null_key_rows,
                   count(*) FILTER (whole AND copy_no = 1) AS distinct_keys,
                   count(*) FILTER (whole AND copy_no = 2) AS duplicated_keys,
                   count(*) FILTER (whole AND copy_no > 1) AS surplus_rows,
                   surplus_rows = 0 AS passed
            FROM (SELECT {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)} AS whole,
                         row_number() OVER (PARTITION BY {", ".join(key_columns)}) AS copy_no
                  FROM {table})""" for check_name, table, key_columns in _UNIQUE_KEYS]
)

_IS_SUCCESSFUL_RESPONSE = "http_status < 400 AND source_name = feed"
_FEEDS = [
    ("user_history", "user_history", "fetched_at", "true"),
    ("artist_profiles", "artist_profiles", "fetched_at", "true"),
    ("catalog_artists", "catalog_artists", "loaded_at", "true"),
    ("raw_data", "raw_data", "loaded_at", "true"),
    ("landed_files", "landed_files", "landed_at", "true"),
    ("scrobbler", "api_responses", "fetched_at", _IS_SUCCESSFUL_RESPONSE),
    ("streamer", "api_responses", "fetched_at", _IS_SUCCESSFUL_RESPONSE),
]

CHECK_FRESHNESS = _union_all(
    [
        f"""SELECT '{feed}' AS feed, max({arrival_column}) AS last_arrival,
                   (epoch_us(TIMESTAMP '2025-02-03') - epoch_us(last_arrival)) // 1000000
                       AS age_seconds,
                   coalesce(age_seconds <= 86400, false) AS passed
            FROM {table} WHERE {arrival_column} <= TIMESTAMP '2025-02-03' AND {condition}"""
        for feed, table, arrival_column, condition in _FEEDS
    ]
)

DETECT_ANOMALIES = f"""
WITH landed AS (
    SELECT DISTINCT history_id, CAST(fetched_at AS DATE) AS arrival_date,
           unnest([coalesce(upper({trimmed("market")}), 'unknown'), 'all']) AS series
    FROM user_history
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))
                AS DATE) AS arrival_date
    FROM landed
),
volumes AS (
    SELECT series, arrival_date, count(history_id) AS volume
    FROM (SELECT DISTINCT series FROM landed) CROSS JOIN calendar
    LEFT JOIN landed USING (series, arrival_date) GROUP BY ALL
)
SELECT *, if(count(*) OVER week = 7, avg(volume) OVER week, NULL) AS trailing_mean,
       if(count(*) OVER week = 7, stddev_samp(volume) OVER week, NULL) AS trailing_stddev,
       coalesce(abs(volume - trailing_mean) > 3 * trailing_stddev + 1e-9, false) AS is_anomaly
FROM volumes
WINDOW week AS (PARTITION BY series ORDER BY arrival_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

API_HEALTH = f"""
WITH {RESPONSES_CTE}
SELECT source_name, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS responses,
       count(*) FILTER (outcome <> 'ok') AS failures, failures / count(*) AS error_rate,
       error_rate < 0.01 AS passed, min(fetched_at) AS first_arrival,
       max(fetched_at) AS last_arrival, quantile_disc(duration_ms, 0.5) AS p50_ms,
       quantile_disc(duration_ms, 0.95) AS p95_ms
FROM responses GROUP BY source_name, fetch_date
"""

# The durations whose percentiles api_latency_approx estimates.
SORTED_DURATIONS = """
SELECT source_name, api_method, list(duration_ms ORDER BY duration_ms) AS durations
FROM (SELECT DISTINCT * FROM api_responses) WHERE duration_ms IS NOT NULL GROUP BY ALL
"""

CALL_RETRY_OUTCOMES = f"""
WITH {RESPONSES_CTE},
calls AS (
    SELECT call_id, list(r ORDER BY attempt, response_id) AS tries,
           list_position([t.outcome FOR t IN tries], 'ok') AS accepted
    FROM responses r WHERE attempt <= 3 GROUP BY call_id
)
SELECT call_id, tries[1].api_method AS api_method, tries[1].subject AS subject,
       coalesce(accepted, len(tries)) AS attempts,
       CASE WHEN accepted = 1 THEN 'first_try' WHEN accepted > 1 THEN 'recovered'
            ELSE 'failed' END AS outcome,
       tries[accepted].response_id AS accepted_response_id
FROM calls
"""
