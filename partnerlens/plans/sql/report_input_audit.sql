WITH found AS (
    SELECT 'delivery_orders' AS table_name, 'unknown_store' AS check_name,
           NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = t.store_id) AS failed FROM delivery_orders t
    UNION ALL SELECT 'delivery_orders', 'no_date', order_date IS NULL FROM delivery_orders
    UNION ALL SELECT 'delivery_orders', 'no_state', state IS NULL FROM delivery_orders
    UNION ALL SELECT 'store_metrics', 'unknown_store',
           NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = t.store_id) FROM store_metrics t
    UNION ALL SELECT 'store_metrics', 'off_monday',
           metric_ts IS NULL OR isodow(metric_ts) <> 1 OR metric_ts <> metric_ts::DATE FROM store_metrics
    UNION ALL SELECT 'store_metrics', 'repeated', row_number() OVER (PARTITION BY t) > 1 FROM store_metrics t
    UNION ALL SELECT 'store_metrics', 'restated', store_id IS NOT NULL AND metric_ts IS NOT NULL
           AND min(t::VARCHAR) OVER same <> max(t::VARCHAR) OVER same
           FROM store_metrics t WINDOW same AS (PARTITION BY store_id, metric_ts)
    UNION ALL SELECT 'reviews', 'unknown_store',
           NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = t.store_id) FROM reviews t
    UNION ALL SELECT 'reviews', 'unknown_order',
           NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.order_id = t.order_id) FROM reviews t
    UNION ALL SELECT 'reviews', 'no_date', created_date IS NULL FROM reviews
    UNION ALL SELECT 'reviews', 'repeated', row_number() OVER (PARTITION BY t) > 1 FROM reviews t
    UNION ALL SELECT 'order_resolutions', 'unknown_order',
           NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.order_id = t.order_id) FROM order_resolutions t
    UNION ALL SELECT 'order_resolutions', 'repeated', row_number() OVER (PARTITION BY t) > 1 FROM order_resolutions t
    UNION ALL SELECT 'stores', 'partner_spelling',
           coalesce(regexp_matches(partner, '[a-z]') OR partner LIKE ' %' OR partner LIKE '% ', false) FROM stores
)
SELECT table_name, check_name, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows FROM found GROUP BY ALL
