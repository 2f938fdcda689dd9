WITH dated AS (
    SELECT *, make_timestamp((create_time + 3600) * 1000000)::DATE AS day, status IN (4, 5) AS completed
    FROM ride_orders
),
passengers AS (
    SELECT DISTINCT dt::DATE AS day, passenger_id, country_code,
           make_timestamp(register_time * 1000000)::DATE = dt::DATE AS registered,
           make_timestamp(login_time * 1000000)::DATE = dt::DATE AS logged_in
    FROM passenger_snapshots
),
orders AS (
    SELECT *,
           EXISTS (FROM dated h WHERE h.passenger_id = o.passenger_id AND h.completed AND h.day < o.day) AS rode_before,
           EXISTS (FROM passengers p WHERE p.passenger_id = o.passenger_id AND p.day = o.day AND registered) AS is_new
    FROM dated o
    WHERE day BETWEEN DATE '2019-12-25' AND DATE '2020-01-07'
      AND city_id <> 999001 AND driver_id <> 1 AND country_code IS NOT NULL
),
cells AS (
    SELECT day, country_code, grouping(o.city_id, o.product_id, o.driver_serv_type) = 7 AS is_top,
           if(grouping(o.city_id) = 1, -10000, o.city_id) AS city_id,
           if(grouping(o.product_id) = 1, -10000, o.product_id) AS product_id,
           if(grouping(o.driver_serv_type) = 1, -10000, o.driver_serv_type) AS driver_serv_type,
           count(DISTINCT passenger_id) AS ord_users,
           count(DISTINCT passenger_id) FILTER (completed) AS finished_users,
           count(DISTINCT passenger_id) FILTER (completed AND NOT rode_before) AS first_finished_users,
           count(DISTINCT passenger_id) FILTER (completed AND rode_before) AS old_finished_users,
           count(*) FILTER (is_new) AS new_user_ord_cnt,
           count(*) FILTER (is_new AND completed) AS new_user_finished_cnt,
           coalesce(sum(price) FILTER (is_new AND completed), 0)::DECIMAL(28, 2) AS new_user_gmv,
           count(DISTINCT passenger_id) FILTER (pay_status = 1) AS paid_users,
           count(DISTINCT passenger_id) FILTER (pay_status = 1 AND pay_mode IN (2, 3)) AS online_paid_users
    FROM orders o
    GROUP BY day, country_code, CUBE (o.city_id, o.product_id, o.driver_serv_type)
),
totals AS (
    SELECT day, country_code, true AS is_top, count(*) FILTER (registered) AS registrations,
           count(*) FILTER (logged_in) AS logins
    FROM passengers
    GROUP BY day, country_code
)
SELECT day::VARCHAR AS dt, country_code, city_id, product_id, driver_serv_type,
       coalesce(registrations, 0) AS new_users, coalesce(logins, 0) AS act_users, ord_users, finished_users,
       first_finished_users, old_finished_users, new_user_ord_cnt, new_user_finished_cnt, new_user_gmv, paid_users,
       online_paid_users, 0::BIGINT AS fraud_user_cnt
FROM cells LEFT JOIN totals USING (day, country_code, is_top)
