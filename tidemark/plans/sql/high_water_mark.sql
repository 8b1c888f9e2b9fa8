-- Newest ingest time, the first export window end and rows at that time.
-- Reference SQL (DuckDB) over the raw_shop_events view, used to test the Spark job.
SELECT
    max(ingested_at) AS max_ingested_at,
    date_trunc('minute', max(ingested_at)) + INTERVAL 1 MINUTE AS window_end,
    CAST(count(*) FILTER (WHERE ingested_at = (SELECT max(ingested_at) FROM raw_shop_events)) AS BIGINT) AS rows_at_max
FROM raw_shop_events
