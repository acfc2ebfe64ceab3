WITH bought AS (
    SELECT DISTINCT s.country, s.partner, o.user_id, date_trunc('week', o.order_date)::DATE AS week
    FROM delivery_orders o JOIN stores s USING (store_id)
    WHERE s.country IS NOT NULL AND s.partner IS NOT NULL AND o.state = 'delivered' AND o.user_id IS NOT NULL
      AND o.order_date BETWEEN DATE '2025-09-01' AND DATE '2026-02-08'
),
weeks AS (SELECT unnest(generate_series(DATE '2025-09-01', DATE '2026-02-02', INTERVAL 7 DAY))::DATE AS week)
SELECT b.country, b.partner, strftime(f.week, '%Y-%m-%d') AS first_week, strftime(l.week, '%Y-%m-%d') AS last_week,
       count(DISTINCT b.user_id) AS customers
FROM weeks f JOIN weeks l ON l.week >= f.week JOIN bought b ON b.week BETWEEN f.week AND l.week
GROUP BY ALL
