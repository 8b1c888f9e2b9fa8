-- Outgoing events that may not be published.
-- Reference SQL (DuckDB) over the outgoing_events view, used to test the Spark job.
WITH checked AS (
    SELECT
        event_id,
        session_id,
        event_type,
        list_sort(list_distinct(list_filter([
            CASE WHEN event_id IS NULL THEN 'missing:event_id' END,
            CASE WHEN event_type IS NULL THEN 'missing:event_type' END,
            CASE WHEN event_time IS NULL THEN 'missing:event_time' END,
            CASE WHEN user_id IS NULL THEN 'missing:user_id' END,
            CASE WHEN session_id IS NULL THEN 'missing:session_id' END,
            CASE WHEN currency IS NULL THEN 'missing:currency' END,
            CASE WHEN payment_method IS NULL THEN 'missing:payment_method' END,
            CASE WHEN device IS NULL THEN 'missing:device' END,
            CASE WHEN source IS NULL THEN 'missing:source' END,
            CASE WHEN ingested_at IS NULL THEN 'missing:ingested_at' END,
            CASE WHEN event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'checkout_started', 'order_created', 'order_paid', 'order_cancelled') THEN 'enum:event_type' END,
            CASE WHEN length(event_id) > 64 THEN 'length:event_id' END,
            CASE WHEN length(user_id) > 64 THEN 'length:user_id' END,
            CASE WHEN length(session_id) > 64 THEN 'length:session_id' END,
            CASE WHEN length(order_id) > 64 THEN 'length:order_id' END,
            CASE WHEN length(product_id) > 64 THEN 'length:product_id' END,
            CASE WHEN length(event_type) > 32 THEN 'length:event_type' END,
            CASE WHEN length(payment_method) > 32 THEN 'length:payment_method' END,
            CASE WHEN length(device) > 32 THEN 'length:device' END,
            CASE WHEN length(source) > 32 THEN 'length:source' END,
            CASE WHEN length(currency) > 8 THEN 'length:currency' END
        ], lambda x: x IS NOT NULL))) AS violations
    FROM outgoing_events
)
SELECT * FROM checked WHERE len(violations) > 0
