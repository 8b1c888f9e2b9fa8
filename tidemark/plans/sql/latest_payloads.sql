-- Payloads of the three newest raw events, ties broken by id and payload.
-- Reference SQL (DuckDB) over the raw_shop_events view, used to test the Spark job.
SELECT event_id, ingested_at, raw_payload
FROM raw_shop_events
ORDER BY ingested_at DESC NULLS LAST, event_id ASC NULLS LAST, raw_payload ASC NULLS LAST
LIMIT 3
