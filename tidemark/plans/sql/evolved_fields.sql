-- Schema stamps and evolved fields read from each raw payload.
-- Reference SQL (DuckDB) over the raw_shop_events view, used to test the Spark job.
SELECT
    event_id,
    ingested_at,
    CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' AND json_type(raw_payload, '$.schema_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(raw_payload, '$.schema_id') AS INTEGER) END AS schema_id,
    CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' AND json_type(raw_payload, '$.schema_version') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(raw_payload, '$.schema_version') AS INTEGER) END AS schema_version,
    CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' AND json_type(raw_payload, '$.campaign_id') = 'VARCHAR'
         THEN json_extract_string(raw_payload, '$.campaign_id') END AS campaign_id,
    CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' AND json_type(raw_payload, '$.voucher_code') = 'VARCHAR'
         THEN json_extract_string(raw_payload, '$.voucher_code') END AS voucher_code,
    CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' AND json_type(raw_payload, '$.shipping_city') = 'VARCHAR'
         THEN json_extract_string(raw_payload, '$.shipping_city') END AS shipping_city
FROM raw_shop_events
