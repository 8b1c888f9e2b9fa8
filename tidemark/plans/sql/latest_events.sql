-- The ten newest raw events, ties broken by id and type.
-- Reference SQL (DuckDB) over the raw_shop_events view, used to test the Spark job.
SELECT event_id, event_type, ingested_at
FROM raw_shop_events
ORDER BY ingested_at DESC NULLS LAST, event_id ASC NULLS LAST, event_type ASC NULLS LAST
LIMIT 10
