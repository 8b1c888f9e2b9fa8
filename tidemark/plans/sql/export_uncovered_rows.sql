-- Bronze rows no successful window of the export key covers.
-- Reference SQL (DuckDB) over the raw_shop_events and export_checkpoint_log view(s), used to test the Spark job.
WITH bronze AS (
    SELECT
        event_id,
        lower(event_type) AS event_type,
        event_time,
        user_id,
        session_id,
        nullif(order_id, '') AS order_id,
        nullif(product_id, '') AS product_id,
        quantity,
        price,
        upper(currency) AS currency,
        lower(status) AS status,
        lower(payment_method) AS payment_method,
        lower(device) AS device,
        lower(source) AS source,
        ingested_at,
        raw_payload
    FROM raw_shop_events
),
windows AS (
    SELECT last_success_start AS w_start, last_success_end AS w_end
    FROM export_checkpoint_log
    WHERE job_name = 'lakehouse_export' AND source_table = 'dwh.bronze_events' AND target_table = 'lakehouse.raw_events' AND status = 'SUCCESS'
      AND last_success_start IS NOT NULL AND last_success_end IS NOT NULL
      AND last_success_start < last_success_end
),
bounds AS (SELECT min(w_start) AS first_start, max(w_end) AS last_end FROM windows)
SELECT
    b.event_id,
    b.event_type,
    b.ingested_at,
    CASE
        WHEN bounds.first_start IS NULL OR b.ingested_at < bounds.first_start THEN 'before_first_window'
        WHEN b.ingested_at >= bounds.last_end THEN 'after_last_window'
        ELSE 'gap'
    END AS reason
FROM bronze b, bounds
WHERE NOT EXISTS (
    SELECT 1 FROM windows w WHERE b.ingested_at >= w.w_start AND b.ingested_at < w.w_end
)
