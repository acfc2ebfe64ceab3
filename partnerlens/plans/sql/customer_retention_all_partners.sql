WITH purchases AS (
    SELECT DISTINCT s.country, s.partner, o.user_id, strftime(o.order_date, '%Y-%m') AS period,
           bool_or(coalesce(o.is_first_order, false)) OVER
               (PARTITION BY s.country, s.partner, o.user_id, strftime(o.order_date, '%Y-%m')) AS won
    FROM delivery_orders o JOIN stores s ON s.store_id = o.store_id
    WHERE s.country IS NOT NULL AND s.partner IS NOT NULL AND o.state = 'delivered' AND o.user_id IS NOT NULL
      AND o.order_date BETWEEN DATE '2025-09-01' AND DATE '2026-01-31'
),
cohorts AS (
    SELECT country, partner, user_id, min(period) AS cohort FROM purchases WHERE won GROUP BY ALL
),
sizes AS (SELECT country, partner, cohort, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT country, partner, cohort, p.period, any_value(z.cohort_users) AS cohort_users, count(*) AS active_users,
       count(*) * 100.0::DOUBLE / any_value(z.cohort_users) AS retention_pct
FROM purchases p JOIN cohorts USING (country, partner, user_id) JOIN sizes z USING (country, partner, cohort)
WHERE p.period >= cohort
GROUP BY ALL
