-- Revenue minutes changed by the rows landed at or after 2026-05-04 12:00:00.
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
early AS (SELECT * FROM bronze WHERE ingested_at < TIMESTAMP '2026-05-04 12:00:00'),
ranked_after AS (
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
ranked_before AS (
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
    FROM early
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL
),
rev_after AS (
    SELECT date_trunc('minute', event_time) AS metric_minute, CAST(count(*) AS BIGINT) AS n,
           CAST(sum(coalesce(price, 0) * coalesce(quantity, 1)) AS DECIMAL(38, 2)) AS r
    FROM ranked_after WHERE rn = 1 AND event_type = 'order_paid' GROUP BY 1
),
rev_before AS (
    SELECT date_trunc('minute', event_time) AS metric_minute, CAST(count(*) AS BIGINT) AS n,
           CAST(sum(coalesce(price, 0) * coalesce(quantity, 1)) AS DECIMAL(38, 2)) AS r
    FROM ranked_before WHERE rn = 1 AND event_type = 'order_paid' GROUP BY 1
)
SELECT
    coalesce(b.metric_minute, a.metric_minute) AS metric_minute,
    b.n AS before_paid_event_count,
    b.r AS before_gross_revenue,
    a.n AS after_paid_event_count,
    a.r AS after_gross_revenue,
    CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM rev_before b FULL OUTER JOIN rev_after a ON b.metric_minute = a.metric_minute
WHERE b.n IS NULL OR a.n IS NULL OR b.n <> a.n OR b.r <> a.r
