-- Sixteen landing fields of each message as text.
-- Reference SQL (DuckDB) over the topic_messages view, used to test the Spark job.
WITH parsed AS (
    SELECT
        *,
        CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS is_object
    FROM topic_messages
)
SELECT
    topic_partition,
    msg_offset,
    is_object,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.event_id') END AS event_id,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.event_type') END AS event_type,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.event_time') END AS event_time,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.user_id') END AS user_id,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.session_id') END AS session_id,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.order_id') END AS order_id,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.product_id') END AS product_id,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.quantity') END AS quantity,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.price') END AS price,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.currency') END AS currency,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.status') END AS status,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.payment_method') END AS payment_method,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.device') END AS device,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.source') END AS source,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.ingested_at') END AS ingested_at,
    CASE WHEN is_object THEN json_extract_string(msg_value, '$.raw_payload') END AS raw_payload
FROM parsed
