-- Every stored row of store_metrics, in its declared columns.
SELECT store_id, metric_ts, acceptance_value, acceptance_weight, availability_value, availability_weight, rating_value, rating_weight FROM store_metrics
