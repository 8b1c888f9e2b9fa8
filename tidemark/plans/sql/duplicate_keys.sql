-- Raw event ids with more than one row and their distinct versions.
-- Reference SQL (DuckDB) over the raw_shop_events view, used to test the Spark job.
SELECT
    event_id,
    CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(DISTINCT {'t': event_type, 'e': event_time, 'i': ingested_at, 'p': raw_payload}) AS BIGINT) AS distinct_versions
FROM raw_shop_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
