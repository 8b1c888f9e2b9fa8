-- Top-level payload keys with row counts and first ingest time.
-- Reference SQL (DuckDB) over the raw_shop_events view, used to test the Spark job.
SELECT
    key_name,
    CAST(count(*) AS BIGINT) AS row_count,
    min(ingested_at) AS first_ingested_at
FROM (
    SELECT ingested_at, unnest(list_distinct(json_keys(raw_payload))) AS key_name
    FROM raw_shop_events
    WHERE json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT'
)
GROUP BY key_name
