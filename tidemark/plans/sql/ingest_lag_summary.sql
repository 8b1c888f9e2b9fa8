-- Late and early event times per ingest minute.
-- Reference SQL (DuckDB) over the raw_shop_events view, used to test the Spark job.
SELECT
    date_trunc('minute', ingested_at) AS ingest_minute,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE date_diff('second', event_time, ingested_at) > 60) AS BIGINT) AS late_rows,
    CAST(count(*) FILTER (WHERE date_diff('second', event_time, ingested_at) < 0) AS BIGINT) AS ahead_rows,
    CAST(max(date_diff('second', event_time, ingested_at)) AS BIGINT) AS max_lag_seconds
FROM raw_shop_events
WHERE ingested_at IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1
