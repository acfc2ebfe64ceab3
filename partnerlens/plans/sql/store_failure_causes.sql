WITH failed AS (
    SELECT order_id, store_id, menu_price FROM delivery_orders
    WHERE state <> 'delivered' AND store_id IS NOT NULL AND order_date BETWEEN DATE '2025-09-01' AND DATE '2026-01-31'
),
totals AS (SELECT store_id, count(*) AS failed_orders FROM failed GROUP BY ALL),
named AS (SELECT DISTINCT order_id, reason FROM order_resolutions WHERE reason IS NOT NULL)
SELECT store_id, reason, failed_orders, count(*) AS reason_orders, count(*) / failed_orders * 100 AS share_pct,
       sum(menu_price)::DOUBLE AS lost_menu_value
FROM failed JOIN totals USING (store_id) JOIN named USING (order_id)
GROUP BY store_id, reason, failed_orders HAVING 100 * count(*) >= 25 * failed_orders
