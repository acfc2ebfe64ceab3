WITH sold AS (
    SELECT s.country, s.partner, o.store_id, date_trunc('week', o.order_date)::DATE AS week, count(*) AS n,
           coalesce(bool_or(o.incentive_local > 0), false) AS campaign
    FROM delivery_orders o JOIN stores s USING (store_id)
    WHERE s.country IS NOT NULL AND o.state = 'delivered' AND o.order_date BETWEEN DATE '2025-09-01' AND DATE '2026-02-08'
    GROUP BY ALL
),
weeks AS (
    SELECT a.*, coalesce(b.n, 0) AS before, coalesce(c.n, 0) AS after
    FROM sold a LEFT JOIN sold b ON b.store_id = a.store_id AND b.week = a.week - 7
    LEFT JOIN sold c ON c.store_id = a.store_id AND c.week = a.week + 7
    WHERE a.week BETWEEN DATE '2025-09-08' AND DATE '2026-01-26'
),
matched AS (
    SELECT x.country, x.partner, x.store_id, x.week, x.after, avg(t.after) AS twin_after
    FROM weeks x LEFT JOIN weeks t ON NOT t.campaign AND t.country = x.country AND t.week = x.week AND t.n = x.n AND t.before = x.before
    WHERE x.campaign AND x.partner IS NOT NULL
    GROUP BY ALL
)
SELECT country, partner, count(*) AS campaign_weeks, count(twin_after) AS matched_weeks,
       avg(after) FILTER (twin_after IS NOT NULL) AS next_orders, avg(twin_after) AS twin_next_orders,
       avg(after) FILTER (twin_after IS NOT NULL) / nullif(avg(twin_after), 0) AS lift
FROM matched GROUP BY ALL
