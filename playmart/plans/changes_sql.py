"""DuckDB reference SQL for the queries in ``changes``."""

from playmart.plans.common_sql import key, build_neighbour_ctes

INCREMENTAL_MERGE = """
WITH batched AS (
    SELECT *, CASE WHEN loaded_at < '2025-01-01' THEN 1
                   WHEN loaded_at < '2025-01-15' THEN 2 ELSE 3 END AS batch
    FROM catalog_artists
)
SELECT artist_id, record_id, fetched_at, artist_name, popularity, followers.total AS followers,
       min(batch) OVER (PARTITION BY artist_id) AS inserted_batch, batch AS written_batch
FROM batched
QUALIFY row_number() OVER (PARTITION BY artist_id
                           ORDER BY fetched_at DESC, batch, record_id DESC) = 1
"""

INCREMENTAL_PLAY_LOAD = """
WITH offers AS (
    SELECT DISTINCT user_id, track_id, played_at,
           CASE WHEN fetched_at < '2025-01-31' THEN 1 WHEN fetched_at < '2025-02-01' THEN 2
                WHEN fetched_at < '2025-02-02' THEN 3 ELSE 4 END AS batch_no
    FROM user_history WHERE track_id IS NOT NULL AND played_at IS NOT NULL
),
counted AS (
    SELECT batch_no, CAST(played_at AS DATE) AS play_date, count(*) AS offered,
           count(*) FILTER (batch_no = first_batch) AS inserted
    FROM (SELECT *, min(batch_no) OVER (PARTITION BY user_id, track_id, played_at) AS first_batch
          FROM offers)
    GROUP BY ALL
)
SELECT *, CAST(sum(inserted) OVER (PARTITION BY play_date ORDER BY batch_no) AS BIGINT)
          AS stored_after
FROM counted
"""


def _model_after_batch(batch_no: int, fetched_before: str) -> str:
    return f"""(
WITH plays AS (
    SELECT DISTINCT user_id, track_id, played_at FROM user_history
    WHERE track_id IS NOT NULL AND played_at IS NOT NULL AND fetched_at < '{fetched_before}'
), {build_neighbour_ctes("plays")}
SELECT {batch_no} AS batch_no, track_id, count(*) AS playcount,
       count(DISTINCT user_id) AS listeners, coalesce(ids, '') AS neighbours, top_similarity
FROM plays LEFT JOIN (
    SELECT track_id, string_agg(neighbour_id, '|' ORDER BY sim_rank) AS ids,
           arg_min(similarity, sim_rank) AS top_similarity
    FROM neighbours GROUP BY ALL) USING (track_id)
GROUP BY track_id, ids, top_similarity)"""


INCREMENTAL_MODEL_UPDATE = f"""
SELECT * FROM ({_model_after_batch(1, "2025-02-01")} UNION ALL {_model_after_batch(2, "2025-02-02")}
               UNION ALL {_model_after_batch(3, "infinity")})
QUALIFY (playcount, listeners, neighbours) IS DISTINCT FROM
        lag((playcount, listeners, neighbours)) OVER (PARTITION BY track_id ORDER BY batch_no)
"""

SNAPSHOT_DIFF = f"""
WITH items AS (
    SELECT *, coalesce({key("artist_name")}, '') AS artist_key,
           coalesce({key("track_name")}, '') AS track_key
    FROM chart_polls
    QUALIFY row_number() OVER (PARTITION BY dataset, snapshot_epoch, artist_key, track_key
                               ORDER BY list_pos) = 1
),
pairs AS (
    SELECT dataset, snapshot_epoch AS later_epoch,
           lag(snapshot_epoch) OVER (PARTITION BY dataset ORDER BY snapshot_epoch) AS previous_epoch
    FROM (SELECT DISTINCT dataset, snapshot_epoch FROM chart_polls)
    QUALIFY previous_epoch IS NOT NULL
),
earlier AS (SELECT * FROM pairs JOIN items USING (dataset) WHERE snapshot_epoch = previous_epoch),
later AS (SELECT * FROM pairs JOIN items USING (dataset) WHERE snapshot_epoch = later_epoch)
SELECT dataset, later_epoch AS snapshot_epoch, previous_epoch, artist_key, track_key,
       CASE WHEN a.list_pos IS NULL THEN 'added' WHEN b.list_pos IS NULL THEN 'removed'
            WHEN a.list_pos <> b.list_pos OR a.playcount IS DISTINCT FROM b.playcount
              OR a.listeners IS DISTINCT FROM b.listeners THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       a.list_pos AS old_pos, b.list_pos AS new_pos
FROM earlier a
FULL JOIN later b USING (dataset, later_epoch, previous_epoch, artist_key, track_key)
"""

_ARTISTS_AS_OF = """(
    SELECT artist_id, artist_name, popularity, followers.total AS followers
    FROM catalog_artists WHERE fetched_at <= '{}'
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, record_id DESC) = 1
)"""

ARTIST_CHANGES = f"""
SELECT artist_id,
       CASE WHEN a.artist_id IS NULL THEN 'added' WHEN a IS DISTINCT FROM b THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       a.artist_name AS old_artist_name, b.artist_name AS new_artist_name,
       a.popularity AS old_popularity, b.popularity AS new_popularity,
       a.followers AS old_followers, b.followers AS new_followers
FROM {_ARTISTS_AS_OF.format("2025-01-01")} a
RIGHT JOIN {_ARTISTS_AS_OF.format("2025-02-01")} b USING (artist_id)
"""

SNAPSHOT_AS_OF = """
SELECT DISTINCT CAST(as_of_epoch AS BIGINT) AS as_of_epoch, dataset, list_pos, snapshot_epoch,
       artist_name, track_name, playcount, listeners
FROM chart_polls
JOIN (VALUES (1735689600), (1736899200), (1738368000)) AS moments(as_of_epoch)
  ON snapshot_epoch <= as_of_epoch
QUALIFY snapshot_epoch = max(snapshot_epoch) OVER (PARTITION BY as_of_epoch, dataset)
"""
