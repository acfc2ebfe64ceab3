WITH customers AS (
    SELECT DISTINCT s.country, s.partner, o.user_id
    FROM delivery_orders o JOIN stores s USING (store_id)
    WHERE s.country IS NOT NULL AND s.partner IS NOT NULL AND o.state = 'delivered' AND o.user_id IS NOT NULL
      AND o.order_date BETWEEN DATE '2025-09-01' AND DATE '2026-01-31'
),
sizes AS (SELECT country, partner, count(*) AS customers FROM customers GROUP BY ALL)
SELECT a.country, a.partner, b.partner AS other_partner, z.customers, count(*) AS shared_customers,
       count(*) / z.customers * 100 AS shared_pct
FROM customers a JOIN customers b ON a.country = b.country AND a.user_id = b.user_id AND a.partner <> b.partner
JOIN sizes z ON z.country = a.country AND z.partner = a.partner
GROUP BY a.country, a.partner, b.partner, z.customers
