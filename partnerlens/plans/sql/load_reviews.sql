-- Every stored row of reviews, in its declared columns.
SELECT store_id, order_id, created_date, created_ts, rating, comment, is_ignored FROM reviews
