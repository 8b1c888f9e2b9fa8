-- Messages breaking the 21-field event contract.
-- Reference SQL (DuckDB) over the topic_messages view, used to test the Spark job.
WITH parsed AS (
    SELECT
        *,
        CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS is_object
    FROM topic_messages
),
checked AS (
    SELECT
        topic_partition,
        msg_offset,
        msg_key,
        CASE WHEN NOT is_object THEN ['malformed']
             ELSE list_sort(list_distinct(list_filter([
                 CASE WHEN coalesce(json_type(obj, '$.schema_id'), 'NULL') = 'NULL' THEN 'missing:schema_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.schema_id'), 'NULL') <> 'NULL' AND json_type(obj, '$.schema_id') NOT IN ('BIGINT', 'UBIGINT') THEN 'type:schema_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.schema_version'), 'NULL') = 'NULL' THEN 'missing:schema_version' END,
                 CASE WHEN coalesce(json_type(obj, '$.schema_version'), 'NULL') <> 'NULL' AND json_type(obj, '$.schema_version') NOT IN ('BIGINT', 'UBIGINT') THEN 'type:schema_version' END,
                 CASE WHEN coalesce(json_type(obj, '$.event_id'), 'NULL') = 'NULL' THEN 'missing:event_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.event_id'), 'NULL') <> 'NULL' AND json_type(obj, '$.event_id') NOT IN ('VARCHAR') THEN 'type:event_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.event_type'), 'NULL') = 'NULL' THEN 'missing:event_type' END,
                 CASE WHEN coalesce(json_type(obj, '$.event_type'), 'NULL') <> 'NULL' AND json_type(obj, '$.event_type') NOT IN ('VARCHAR') THEN 'type:event_type' END,
                 CASE WHEN coalesce(json_type(obj, '$.event_time'), 'NULL') = 'NULL' THEN 'missing:event_time' END,
                 CASE WHEN coalesce(json_type(obj, '$.event_time'), 'NULL') <> 'NULL' AND json_type(obj, '$.event_time') NOT IN ('VARCHAR') THEN 'type:event_time' END,
                 CASE WHEN coalesce(json_type(obj, '$.user_id'), 'NULL') = 'NULL' THEN 'missing:user_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.user_id'), 'NULL') <> 'NULL' AND json_type(obj, '$.user_id') NOT IN ('VARCHAR') THEN 'type:user_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.session_id'), 'NULL') = 'NULL' THEN 'missing:session_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.session_id'), 'NULL') <> 'NULL' AND json_type(obj, '$.session_id') NOT IN ('VARCHAR') THEN 'type:session_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.currency'), 'NULL') = 'NULL' THEN 'missing:currency' END,
                 CASE WHEN coalesce(json_type(obj, '$.currency'), 'NULL') <> 'NULL' AND json_type(obj, '$.currency') NOT IN ('VARCHAR') THEN 'type:currency' END,
                 CASE WHEN coalesce(json_type(obj, '$.status'), 'NULL') = 'NULL' THEN 'missing:status' END,
                 CASE WHEN coalesce(json_type(obj, '$.status'), 'NULL') <> 'NULL' AND json_type(obj, '$.status') NOT IN ('VARCHAR') THEN 'type:status' END,
                 CASE WHEN coalesce(json_type(obj, '$.payment_method'), 'NULL') = 'NULL' THEN 'missing:payment_method' END,
                 CASE WHEN coalesce(json_type(obj, '$.payment_method'), 'NULL') <> 'NULL' AND json_type(obj, '$.payment_method') NOT IN ('VARCHAR') THEN 'type:payment_method' END,
                 CASE WHEN coalesce(json_type(obj, '$.device'), 'NULL') = 'NULL' THEN 'missing:device' END,
                 CASE WHEN coalesce(json_type(obj, '$.device'), 'NULL') <> 'NULL' AND json_type(obj, '$.device') NOT IN ('VARCHAR') THEN 'type:device' END,
                 CASE WHEN coalesce(json_type(obj, '$.source'), 'NULL') = 'NULL' THEN 'missing:source' END,
                 CASE WHEN coalesce(json_type(obj, '$.source'), 'NULL') <> 'NULL' AND json_type(obj, '$.source') NOT IN ('VARCHAR') THEN 'type:source' END,
                 CASE WHEN coalesce(json_type(obj, '$.ingested_at'), 'NULL') = 'NULL' THEN 'missing:ingested_at' END,
                 CASE WHEN coalesce(json_type(obj, '$.ingested_at'), 'NULL') <> 'NULL' AND json_type(obj, '$.ingested_at') NOT IN ('VARCHAR') THEN 'type:ingested_at' END,
                 CASE WHEN coalesce(json_type(obj, '$.raw_payload'), 'NULL') = 'NULL' THEN 'missing:raw_payload' END,
                 CASE WHEN coalesce(json_type(obj, '$.raw_payload'), 'NULL') <> 'NULL' AND json_type(obj, '$.raw_payload') NOT IN ('VARCHAR') THEN 'type:raw_payload' END,
                 CASE WHEN coalesce(json_type(obj, '$.order_id'), 'NULL') <> 'NULL' AND json_type(obj, '$.order_id') NOT IN ('VARCHAR') THEN 'type:order_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.product_id'), 'NULL') <> 'NULL' AND json_type(obj, '$.product_id') NOT IN ('VARCHAR') THEN 'type:product_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.campaign_id'), 'NULL') <> 'NULL' AND json_type(obj, '$.campaign_id') NOT IN ('VARCHAR') THEN 'type:campaign_id' END,
                 CASE WHEN coalesce(json_type(obj, '$.voucher_code'), 'NULL') <> 'NULL' AND json_type(obj, '$.voucher_code') NOT IN ('VARCHAR') THEN 'type:voucher_code' END,
                 CASE WHEN coalesce(json_type(obj, '$.shipping_city'), 'NULL') <> 'NULL' AND json_type(obj, '$.shipping_city') NOT IN ('VARCHAR') THEN 'type:shipping_city' END,
                 CASE WHEN coalesce(json_type(obj, '$.quantity'), 'NULL') <> 'NULL' AND json_type(obj, '$.quantity') NOT IN ('BIGINT', 'UBIGINT') THEN 'type:quantity' END,
                 CASE WHEN coalesce(json_type(obj, '$.price'), 'NULL') <> 'NULL' AND json_type(obj, '$.price') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:price' END,
                 CASE WHEN json_type(obj, '$.event_type') = 'VARCHAR' AND json_extract_string(obj, '$.event_type') NOT IN ('page_view', 'add_to_cart', 'checkout_started', 'order_created', 'order_paid', 'order_cancelled') THEN 'enum:event_type' END,
                 CASE WHEN json_type(obj, '$.status') = 'VARCHAR' AND json_extract_string(obj, '$.status') NOT IN ('viewed', 'carted', 'checkout_started', 'created', 'paid', 'cancelled') THEN 'enum:status' END
             ], lambda x: x IS NOT NULL)))
        END AS violations
    FROM (SELECT *, CASE WHEN is_object THEN msg_value END AS obj FROM parsed)
)
SELECT * FROM checked WHERE len(violations) > 0
