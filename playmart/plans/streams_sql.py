"""DuckDB reference SQL for the output of the ``streams`` jobs after all input is processed."""

from playmart.plans.common_sql import (
    ARTIST_PLAYS_CTE,
    PLAYS_CTE,
    RECORDS_CTE,
    RESPONSE_RECORDS_CTE,
    RESPONSES_CTE,
    build_neighbour_ctes,
)


def _windowed_chart_sql(
    ctes: str, plays_table: str, key_col: str, offset_minutes: list[int]
) -> str:
    return f"""
WITH {ctes},
windowed AS (
    SELECT {key_col}, time_bucket(INTERVAL 5 MINUTE, played_at) - to_minutes(unnest({offset_minutes}))
                   AS window_start
    FROM {plays_table}
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, {key_col}) AS chart_rank,
       {key_col}, count(*) AS playcount
FROM windowed GROUP BY window_start, {key_col} QUALIFY chart_rank <= 50
"""


STREAM_INGEST = f"""
WITH {RESPONSES_CTE}, {RESPONSE_RECORDS_CTE}
SELECT response_id, r.api_method, r.fetched_at, outcome, count(list_pos) AS record_count,
       strlen(payload) AS payload_bytes
FROM responses r LEFT JOIN response_records USING (response_id) GROUP BY ALL
"""

# Expected output of stream_dedup. Lists every history id per play, as the job may keep any one.
PLAYS_WITH_HISTORY_IDS = """
SELECT user_id, track_id, played_at, CAST(played_at AS DATE) AS play_date,
       list(history_id) AS history_ids
FROM user_history WHERE track_id IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
"""

STREAM_CHARTS = _windowed_chart_sql(PLAYS_CTE, "plays", "track_id", [0])

STREAM_ARTIST_CHARTS = _windowed_chart_sql(
    ARTIST_PLAYS_CTE, "artist_plays", "artist_key", [0, 5, 10]
)

STREAM_UPSERT = f"""
WITH {RECORDS_CTE}
SELECT artist_id, record_id, fetched_at, artist_name, popularity, followers.total AS followers,
       first_seen_at
FROM current_artists
JOIN (SELECT artist_id, min(fetched_at) AS first_seen_at FROM catalog_artists GROUP BY ALL)
  USING (artist_id)
"""

STREAM_RECOMMEND = f"""
WITH {PLAYS_CTE},
training AS (SELECT * FROM plays WHERE played_at < '2025-01-01'),
{build_neighbour_ctes("training")},
lists AS (
    SELECT track_id, string_agg(neighbour_id, '|' ORDER BY sim_rank) AS ids, count(*) AS n
    FROM neighbours WHERE sim_rank <= 10 GROUP BY ALL
)
SELECT plays.*, coalesce(ids, '') AS suggestions, coalesce(n, 0) AS suggestion_count
FROM plays LEFT JOIN lists USING (track_id) WHERE played_at >= '2025-01-01'
"""


def _model_recommendations_sql(model_date: str, next_model_date: str) -> str:
    return f"""(
WITH known AS (FROM arrivals WHERE arrival < '{model_date}'), {build_neighbour_ctes("known")}
SELECT user_id, a.track_id, played_at, DATE '{model_date}' AS model_date,
       coalesce(string_agg(neighbour_id, '|' ORDER BY sim_rank), '') AS suggestions,
       count(neighbour_id) AS suggestion_count
FROM arrivals a LEFT JOIN neighbours n ON n.track_id = a.track_id AND sim_rank <= 10
WHERE arrival >= '{model_date}' AND arrival < '{next_model_date}'
GROUP BY user_id, a.track_id, played_at)"""


STREAM_MODEL_REFRESH = f"""
WITH arrivals AS (
    SELECT user_id, track_id, played_at, min(fetched_at) AS arrival FROM user_history
    WHERE track_id IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
)
FROM {_model_recommendations_sql("2025-02-01", "2025-02-02")}
UNION ALL FROM {_model_recommendations_sql("2025-02-02", "infinity")}
"""
