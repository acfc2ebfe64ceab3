WITH customers AS (
    SELECT s.country, s.partner, o.user_id, min(order_date) FILTER (is_first_order) AS start, max(order_date) AS last
    FROM delivery_orders o JOIN stores s USING (store_id)
    WHERE s.country IS NOT NULL AND s.partner IS NOT NULL AND o.state = 'delivered' AND o.user_id IS NOT NULL
      AND o.order_date BETWEEN DATE '2025-09-01' AND DATE '2026-01-31'
    GROUP BY ALL HAVING start IS NOT NULL
),
stops AS (
    SELECT country, partner, last - start AS days, count(*) AS stopped
    FROM customers WHERE DATE '2026-01-31' - last >= 56 GROUP BY ALL
),
risk AS (
    SELECT t.country, t.partner, t.days, t.stopped,
           (SELECT count(*) FROM customers c WHERE c.country = t.country AND c.partner = t.partner AND c.last - c.start >= t.days) AS at_risk
    FROM stops t
)
SELECT country, partner, days::INT AS days, at_risk, stopped,
       100 * product(1 - stopped / at_risk) OVER (PARTITION BY country, partner ORDER BY days) AS remaining_pct
FROM risk
