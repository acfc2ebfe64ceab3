WITH days AS (SELECT DISTINCT store_id, order_date FROM delivery_orders WHERE store_id IS NOT NULL AND order_date IS NOT NULL),
names AS (
    SELECT store_id, order_date, arg_max(store_name, order_id) AS store_name FROM delivery_orders
    WHERE store_name IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
cities AS (
    SELECT store_id, order_date, arg_max(city, order_id) AS city FROM delivery_orders
    WHERE city IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT d.store_id, d.order_date,
           coalesce((SELECT arg_max(n.store_name, n.order_date) FROM names n WHERE n.store_id = d.store_id AND n.order_date <= d.order_date),
                    (SELECT arg_min(n.store_name, n.order_date) FROM names n WHERE n.store_id = d.store_id AND n.order_date > d.order_date)) AS store_name,
           coalesce((SELECT arg_max(c.city, c.order_date) FROM cities c WHERE c.store_id = d.store_id AND c.order_date <= d.order_date),
                    (SELECT arg_min(c.city, c.order_date) FROM cities c WHERE c.store_id = d.store_id AND c.order_date > d.order_date)) AS city
    FROM days d
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY order_date)
              - row_number() OVER (PARTITION BY store_id, store_name, city ORDER BY order_date) AS run
    FROM filled
),
runs AS (SELECT store_id, store_name, city, run, min(order_date) AS valid_from FROM numbered GROUP BY ALL)
SELECT store_id, store_name, city, valid_from,
       (lead(valid_from) OVER (PARTITION BY store_id ORDER BY valid_from) - INTERVAL 1 DAY)::DATE AS valid_to
FROM runs
