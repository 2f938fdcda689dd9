WITH applications AS (
    SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS entry_date
    FROM loan_orders
    WHERE business = 'phone' AND create_time IS NOT NULL
),
entered AS (SELECT * FROM applications WHERE entry_date <= DATE '2020-01-07'),
calendar AS (
    SELECT terms,
           unnest(generate_series((SELECT min(entry_date) FROM entered), DATE '2020-01-07', INTERVAL 1 DAY))::DATE
               AS day
    FROM (SELECT DISTINCT terms FROM entered)
)
SELECT day AS date_entry, calendar.terms, count(order_id) AS order_cnt, count(DISTINCT borrower_id) AS applicants,
       coalesce(sum(loan_amount) FILTER (order_status = 81), 0)::BIGINT AS funded_amount
FROM calendar LEFT JOIN entered ON entry_date = day AND entered.terms IS NOT DISTINCT FROM calendar.terms
GROUP BY ALL
