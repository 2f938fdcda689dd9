WITH counts AS (
    SELECT order_id, dt,
           nullif(count(*) FILTER (event_name = 'push'), 0) AS push_cnt,
           nullif(count(*) FILTER (event_name = 'show'), 0) AS show_cnt,
           nullif(count(*) FILTER (event_name = 'click'), 0) AS click_cnt,
           (sum(distance) FILTER (event_name = 'push'))::BIGINT AS push_distance
    FROM ride_events
    GROUP BY order_id, dt
),
marks AS (
    SELECT order_id, dt, score, 1 AS is_marked
    FROM ride_events
    WHERE event_name = 'mark' AND (event_time + INTERVAL 1 HOUR)::DATE::VARCHAR = dt
    QUALIFY row_number() OVER (PARTITION BY order_id, dt ORDER BY event_time DESC, score DESC NULLS LAST) = 1
)
SELECT order_id, city_id, product_id, driver_id, passenger_id, status, price, push_cnt, show_cnt, click_cnt,
       push_distance, coalesce(is_marked, 0) AS is_marked, score, coalesce(country_code, 'nal') AS country_code, dt
FROM ride_orders
LEFT JOIN counts USING (order_id, dt)
LEFT JOIN marks USING (order_id, dt)
WHERE dt <> 'his'
