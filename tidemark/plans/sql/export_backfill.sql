-- All bronze rows with the 5-minute window, counted from the earliest ingest minute, that exported them.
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
),
origin AS (SELECT date_trunc('minute', min(ingested_at)) AS o FROM bronze)
SELECT
    event_id, event_type, event_time, user_id, session_id, order_id, product_id, quantity, CAST(price AS DOUBLE) AS price, currency, status, payment_method, device, source, ingested_at, raw_payload,
    o + to_seconds(CAST(floor(epoch(ingested_at - o) / 300) AS BIGINT) * 300) AS window_start
FROM bronze, origin
WHERE ingested_at IS NOT NULL
