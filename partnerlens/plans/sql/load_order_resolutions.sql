-- Every stored row of order_resolutions, in its declared columns.
SELECT order_id, reason, actor_type FROM order_resolutions
