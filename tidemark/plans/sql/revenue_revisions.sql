-- Every value of each revenue minute, from a full table for each minute of arrival.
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
moments AS (
    SELECT DISTINCT date_trunc('minute', ingested_at) + INTERVAL 1 MINUTE AS as_of
    FROM bronze
    WHERE ingested_at IS NOT NULL
),
ranked AS (
    SELECT
        as_of,
        event_type,
        event_time,
        quantity,
        price,
        row_number() OVER (
            PARTITION BY as_of, event_id
            ORDER BY ingested_at DESC NULLS LAST, event_time DESC NULLS LAST,
                     raw_payload DESC NULLS LAST, event_type DESC NULLS LAST,
                     user_id DESC NULLS LAST, session_id DESC NULLS LAST,
                     order_id DESC NULLS LAST, product_id DESC NULLS LAST,
                     quantity DESC NULLS LAST, price DESC NULLS LAST,
                     currency DESC NULLS LAST, status DESC NULLS LAST,
                     payment_method DESC NULLS LAST, device DESC NULLS LAST,
                     source DESC NULLS LAST
        ) AS rn
    FROM moments
    JOIN bronze ON ingested_at < as_of
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL
),
gold AS (
    SELECT
        as_of,
        date_trunc('minute', event_time) AS metric_minute,
        count(*) AS paid_event_count,
        sum(coalesce(price, 0) * coalesce(quantity, 1)) AS gross_revenue
    FROM ranked
    WHERE rn = 1 AND event_type = 'order_paid'
    GROUP BY ALL
),
figures AS (
    SELECT
        metric_minute,
        as_of,
        paid_event_count,
        gross_revenue,
        lag(paid_event_count) OVER by_time AS count_before,
        lag(gross_revenue) OVER by_time AS revenue_before
    FROM (SELECT DISTINCT metric_minute FROM gold)
    CROSS JOIN moments
    LEFT JOIN gold USING (metric_minute, as_of)
    WINDOW by_time AS (PARTITION BY metric_minute ORDER BY as_of)
)
SELECT
    metric_minute,
    as_of,
    CAST(row_number() OVER (PARTITION BY metric_minute ORDER BY as_of) AS BIGINT) AS revision,
    CAST(paid_event_count AS BIGINT) AS paid_event_count,
    CAST(gross_revenue AS DECIMAL(38, 2)) AS gross_revenue
FROM figures
WHERE paid_event_count IS DISTINCT FROM count_before OR gross_revenue IS DISTINCT FROM revenue_before
