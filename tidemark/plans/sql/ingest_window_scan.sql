-- Bronze rows ingested in [12:00, 12:05) on 2026-05-04, in export order.
-- Reference SQL (DuckDB) over the raw_shop_events view(s), used to test the Spark job.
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
SELECT event_id, event_type, event_time, user_id, session_id, order_id, product_id, quantity, CAST(price AS DOUBLE) AS price, currency, status, payment_method, device, source, ingested_at, raw_payload
FROM bronze
WHERE ingested_at >= TIMESTAMP '2026-05-04 12:00:00' AND ingested_at < TIMESTAMP '2026-05-04 12:05:00'
ORDER BY ingested_at, event_id
