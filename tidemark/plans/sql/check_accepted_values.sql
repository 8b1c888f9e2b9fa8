-- Bronze type and status values outside the accepted lists.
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
),
offending AS (
    SELECT 'event_type' AS column_name, event_type AS value, CAST(count(*) AS BIGINT) AS row_count
    FROM bronze
    WHERE event_type IS NOT NULL
      AND event_type NOT IN ('page_view', 'add_to_cart', 'checkout_started', 'order_created', 'order_paid', 'order_cancelled')
    GROUP BY event_type
    UNION ALL
    SELECT 'status', status, CAST(count(*) AS BIGINT)
    FROM bronze
    WHERE status IS NOT NULL
      AND status NOT IN ('viewed', 'carted', 'checkout_started', 'created', 'paid', 'cancelled')
    GROUP BY status
)
SELECT * FROM offending
