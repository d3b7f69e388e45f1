"""DuckDB reference SQL for the queries in ``staging``."""

from playmart.plans.common_sql import VALIDATED_FILES_CTE

_MAX_ID = "(SELECT coalesce(max(id), 0) FROM raw_data)"

STAGING_APPEND = f"""
SELECT change_id, {_MAX_ID} + row_number() OVER (ORDER BY change_id) AS id, data_content,
       file_name, TIMESTAMP '2025-02-03' AS loaded_at
FROM (SELECT DISTINCT * FROM staging_changes)
WHERE change_type = 'insert' AND coalesce(length(file_name), 0) <= 255
"""

STAGING_APPLY_CHANGES = """
WITH updates AS (
    SELECT * FROM staging_changes WHERE change_type = 'update'
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY change_id DESC) = 1
)
SELECT r.id, if(u.target_id IS NULL, r.data_content, u.data_content) AS data_content,
       r.file_name, r.loaded_at, u.target_id IS NOT NULL AS was_updated
FROM raw_data r LEFT JOIN updates u ON u.target_id = r.id
WHERE NOT EXISTS (
    SELECT 1 FROM staging_changes d WHERE d.change_type = 'delete' AND d.target_id = r.id)
"""

STAGING_CONTENT_DIFF = f"""
WITH sides AS (
    SELECT data_content, file_name, false AS is_new FROM raw_data
    UNION ALL SELECT data_content, file_name, true FROM ({STAGING_APPLY_CHANGES})
    UNION ALL SELECT data_content, file_name, true FROM ({STAGING_APPEND})
),
counted AS (
    SELECT data_content, file_name, count(*) FILTER (NOT is_new) AS old_count,
           count(*) FILTER (is_new) AS new_count
    FROM sides GROUP BY ALL
)
SELECT data_content, file_name, if(new_count > old_count, 'added', 'removed') AS change_type,
       abs(new_count - old_count) AS copies, old_count, new_count
FROM counted WHERE old_count <> new_count
"""

STAGING_SCAN = """
SELECT id, file_name, loaded_at, left(data_content, 30) || '...' AS preview FROM raw_data
"""

STAGE_LANDED_FILES = f"""
WITH {VALIDATED_FILES_CTE},
outcomes AS (
    SELECT *, CASE WHEN file_path IN (SELECT file_name FROM raw_data) THEN 'already_staged'
                   WHEN length(file_path) > 255 THEN 'long_name'
                   WHEN is_bad THEN 'invalid' ELSE 'staged' END AS outcome
    FROM judged_files
)
SELECT file_path, outcome,
       if(outcome = 'staged',
          {_MAX_ID} + row_number() OVER (PARTITION BY outcome ORDER BY landed_at, file_path),
          NULL) AS staged_id,
       if(outcome = 'staged', strlen(content), NULL) AS staged_bytes
FROM outcomes
"""

COPY_STAGING_TO_RAW = """
SELECT coalesce(strftime(loaded_at, '%Y-%m-%d'), 'unknown') AS load_day, count(*) AS source_rows,
       count(*) AS target_rows, count(*) - count(data_content) AS null_contents,
       CAST(coalesce(sum(strlen(data_content)), 0) AS BIGINT) AS content_bytes, true AS is_matched
FROM raw_data GROUP BY load_day
"""

LANDING_TO_RAW = f"""
WITH {VALIDATED_FILES_CTE},
inserted AS ({STAGING_APPEND}),
changed AS (
    SELECT * EXCLUDE (was_updated) FROM ({STAGING_APPLY_CHANGES})
    UNION ALL SELECT * EXCLUDE (change_id) FROM inserted
)
SELECT * FROM changed
UNION ALL
SELECT {_MAX_ID} + (SELECT count(*) FROM inserted)
       + row_number() OVER (ORDER BY landed_at, file_path), content, file_path,
       TIMESTAMP '2025-02-03'
FROM judged_files ANTI JOIN changed ON file_name = file_path
WHERE length(file_path) <= 255 AND NOT is_bad
"""
