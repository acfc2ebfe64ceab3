-- The store_metrics table with ISO timestamp text and decimals as doubles.
SELECT store_id,
       CASE WHEN microsecond(metric_ts) % 1000000 = 0 THEN strftime(metric_ts, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(metric_ts, '%Y-%m-%dT%H:%M:%S.%f') END AS metric_ts,
       acceptance_value::DOUBLE AS acceptance_value, acceptance_weight,
       availability_value::DOUBLE AS availability_value, availability_weight,
       rating_value::DOUBLE AS rating_value, rating_weight
FROM store_metrics
