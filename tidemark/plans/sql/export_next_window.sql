-- The next 5-minute window after each key's current checkpoint.
-- Reference SQL (DuckDB) over the export_checkpoint_log view(s), used to test the Spark job.
WITH state AS (
SELECT
    job_name,
    source_table,
    target_table,
    arg_max(last_success_start, log_seq) AS last_success_start,
    arg_max(last_success_end, log_seq) AS last_success_end,
    arg_max(status, log_seq) AS status,
    arg_max(row_count, log_seq) AS row_count,
    arg_max(updated_at, log_seq) AS updated_at
FROM export_checkpoint_log
WHERE status = 'SUCCESS'
GROUP BY job_name, source_table, target_table
)
SELECT job_name, source_table, target_table,
       last_success_end AS window_start,
       last_success_end + INTERVAL 5 MINUTE AS window_end
FROM state
WHERE last_success_end IS NOT NULL
