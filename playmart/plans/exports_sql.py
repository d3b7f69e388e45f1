"""DuckDB reference SQL for the queries in ``exports``."""

WRITE_SNAPSHOTS = """
SELECT CAST(snapshot_epoch AS BIGINT) AS snapshot_epoch, artist_id, record_id, artist_name,
       followers.total AS followers, len(genres) AS genre_count
FROM catalog_artists
JOIN (VALUES (1730419200), (1735689600), (1738368000)) AS saved(snapshot_epoch)
  ON epoch(fetched_at) <= snapshot_epoch
QUALIFY row_number() OVER (PARTITION BY snapshot_epoch, artist_id
                           ORDER BY fetched_at DESC, record_id DESC) = 1
"""

EXPORT_JSON = "SELECT * FROM user_history"

EXPORT_CSV = """
SELECT id, nullif(data_content, '') AS data_content, nullif(file_name, '') AS file_name, loaded_at
FROM raw_data
"""

LATEST_READINGS = """
SELECT location_id, sensor_id, * EXCLUDE (location_id, sensor_id)
FROM sensor_readings WHERE measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id
                           ORDER BY measured_at DESC, reading_id DESC) = 1
"""
