WITH activity AS (
    SELECT try_strptime(create_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ']) AS moment,
           user_id AS account, 'pays' AS kind
    FROM wallet_orders
    UNION ALL
    SELECT create_time, borrower_id, 'applies' FROM loan_orders
)
SELECT (moment + INTERVAL 1 HOUR)::DATE AS active_date,
       count(DISTINCT account) FILTER (kind = 'pays') AS paying_accounts,
       count(DISTINCT account) FILTER (kind = 'applies') AS applying_accounts,
       count(DISTINCT account) AS active_accounts
FROM activity
WHERE moment IS NOT NULL AND account IS NOT NULL
GROUP BY ALL
