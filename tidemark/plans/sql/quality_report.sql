-- Pass or fail of the six declared column checks.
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
ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY event_id
            ORDER BY ingested_at DESC NULLS LAST, event_time DESC NULLS LAST,
                     raw_payload DESC NULLS LAST, event_type DESC NULLS LAST,
                     user_id DESC NULLS LAST, session_id DESC NULLS LAST,
                     order_id DESC NULLS LAST, product_id DESC NULLS LAST,
                     quantity DESC NULLS LAST, price DESC NULLS LAST,
                     currency DESC NULLS LAST, status DESC NULLS LAST,
                     payment_method DESC NULLS LAST, device DESC NULLS LAST,
                     source DESC NULLS LAST
        ) AS rn
    FROM bronze
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL
),
silver AS (
    SELECT event_id, event_type, event_time, user_id, session_id, order_id, product_id, quantity, price, currency, status, payment_method, device, source, ingested_at, raw_payload
    FROM ranked
    WHERE rn = 1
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
),
checks AS (
    SELECT 'not_null_bronze_events_event_id' AS check_name, 'bronze_events' AS model, 'event_id' AS column_name,
           CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS failures
    FROM bronze
    UNION ALL
    SELECT 'not_null_bronze_events_event_time', 'bronze_events', 'event_time',
           CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT)
    FROM bronze
    UNION ALL
    SELECT 'not_null_silver_events_event_id', 'silver_events', 'event_id',
           CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT)
    FROM silver
    UNION ALL
    SELECT 'unique_silver_events_event_id', 'silver_events', 'event_id', CAST(count(*) AS BIGINT)
    FROM (SELECT event_id FROM silver WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values_bronze_events_event_type', 'bronze_events', 'event_type', CAST(count(*) AS BIGINT)
    FROM offending WHERE column_name = 'event_type'
    UNION ALL
    SELECT 'accepted_values_bronze_events_status', 'bronze_events', 'status', CAST(count(*) AS BIGINT)
    FROM offending WHERE column_name = 'status'
)
SELECT check_name, model, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
