WITH days AS (SELECT DATE '2019-12-25' + range::INTEGER AS day FROM range(14)),
terms AS (
    SELECT *, day - phone_start + 1 AS number,
           floor((phone_price * 100)::BIGINT / nullif(phone_days, 0))::BIGINT * 0.01 AS share
    FROM days JOIN driver_tariffs ON valid_from <= day
    QUALIFY row_number() OVER (PARTITION BY day, driver_id ORDER BY valid_from DESC, id DESC) = 1
),
paid AS (
    SELECT driver_id, pay_date AS day, sum(amount) AS amount FROM (SELECT DISTINCT * FROM driver_repayments) GROUP BY ALL
),
accounts AS (
    SELECT day, driver_id, coalesce(daily_fee, 0) AS fee, coalesce(amount, 0) AS repaid,
           coalesce(CASE WHEN number BETWEEN 1 AND phone_days
                         THEN if(number = phone_days, phone_price - share * (phone_days - 1), share) END, 0) AS phone
    FROM terms LEFT JOIN paid USING (driver_id, day)
),
balances AS (SELECT *, sum(fee + phone - repaid) OVER (PARTITION BY driver_id ORDER BY day) AS closing FROM accounts)
SELECT day::VARCHAR AS dt, driver_id, (closing - fee - phone + repaid)::DECIMAL(28, 2) AS opening_balance,
       fee::DECIMAL(28, 2) AS fee_due, phone::DECIMAL(28, 2) AS phone_due, repaid::DECIMAL(28, 2) AS repaid,
       closing::DECIMAL(28, 2) AS balance
FROM balances
