-- Every report request with its completed-month end and its four complete Monday-Sunday weeks.
SELECT request_id, country, partner, partner_display, data_start, as_of, requested_at,
       CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE) AS data_end,
       as_of - CAST(isodow(as_of) AS INTEGER) - 27 AS weekly_start,
       as_of - CAST(isodow(as_of) AS INTEGER) AS weekly_end
FROM report_requests
