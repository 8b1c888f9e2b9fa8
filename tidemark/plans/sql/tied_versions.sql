-- Event ids whose newest rows differ only beyond ingest and event time.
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
valid AS (SELECT * FROM bronze WHERE event_id IS NOT NULL AND event_time IS NOT NULL),
top_ingest AS (SELECT event_id, max(ingested_at) AS mi FROM valid GROUP BY event_id),
top_pair AS (
    SELECT v.event_id, t.mi, max(v.event_time) AS me
    FROM valid v JOIN top_ingest t ON v.event_id = t.event_id AND v.ingested_at IS NOT DISTINCT FROM t.mi
    GROUP BY v.event_id, t.mi
),
top_rows AS (
    SELECT v.*
    FROM valid v JOIN top_pair t
      ON v.event_id = t.event_id AND v.ingested_at IS NOT DISTINCT FROM t.mi AND v.event_time = t.me
)
SELECT
    event_id,
    any_value(ingested_at) AS ingested_at,
    any_value(event_time) AS event_time,
    CAST(count(*) AS BIGINT) AS tied_rows,
    CAST(count(DISTINCT {'a': event_type, 'b': user_id, 'c': session_id, 'd': order_id, 'e': product_id,
                         'f': quantity, 'g': price, 'h': currency, 'i': status, 'j': payment_method,
                         'k': device, 'l': source, 'm': raw_payload}) AS BIGINT) AS distinct_rows
FROM top_rows
GROUP BY event_id
HAVING distinct_rows > 1
