-- Bronze: raw rows with normalized casing and empty ids as NULL.
-- Reference SQL (DuckDB) over the raw_shop_events view, used to test the Spark job.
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
)
SELECT * FROM bronze
