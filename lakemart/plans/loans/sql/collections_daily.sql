WITH arrears AS (
    SELECT coalesce(due_capital_amount, 0) AS due, repayment_time + 1 AS entered,
           if(status = 3, real_repayment_time, DATE 'infinity') AS recovered
    FROM loan_repayments
    WHERE status = 2 OR (status = 3 AND real_repayment_time > repayment_time)
),
days AS (SELECT entered AS day FROM arrears UNION SELECT recovered FROM arrears)
SELECT day AS report_date,
       count(*) FILTER (entered = day) AS entered_cnt, sum(if(entered = day, due, 0))::BIGINT AS entered_principal,
       count(*) FILTER (recovered = day) AS recovered_cnt,
       sum(if(recovered = day, due, 0))::BIGINT AS recovered_principal,
       count(*) FILTER (recovered > day) AS open_cnt, sum(if(recovered > day, due, 0))::BIGINT AS open_principal
FROM days JOIN arrears ON entered <= day
WHERE day <= DATE '2020-01-07'
GROUP BY day
