WITH rides AS (
    SELECT passenger_id, date_trunc('week', make_timestamp((create_time + 3600) * 1000000)::DATE)::DATE AS week
    FROM ride_orders
    WHERE status IN (4, 5) AND city_id <> 999001 AND driver_id <> 1 AND passenger_id IS NOT NULL
),
members AS (SELECT passenger_id, min(week) AS cohort_week FROM rides GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT passenger_id) AS active_users,
       cohort_users, count(DISTINCT passenger_id) / cohort_users AS retention
FROM rides JOIN members USING (passenger_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
