WITH pushes AS (SELECT * FROM ride_events WHERE event_name = 'push'),
clicks AS (SELECT * FROM ride_events WHERE event_name = 'click')
SELECT order_id, city_id, driver_id,
       if(hour(make_timestamp((create_time + 3600) * 1000000)) IN (7, 8, 17, 18), 1, 0) AS is_peak,
       (SELECT count(DISTINCT p.driver_id) FROM pushes p WHERE p.order_id = o.order_id) AS offered_drivers,
       (SELECT count(DISTINCT c.driver_id) FROM clicks c WHERE c.order_id = o.order_id) AS answering_drivers,
       (SELECT first(p.distance ORDER BY event_time DESC NULLS LAST, p.distance DESC NULLS LAST)
        FROM pushes p WHERE p.order_id = o.order_id AND p.driver_id = o.driver_id) AS accept_distance,
       if(wait_time <> 0, 1, 0) AS is_at_pickup,
       if(status IN (6, 13), nullif(cancel_time, 0) - nullif(take_time, 0), NULL) AS cancel_pick_dur,
       coalesce(cancel_pick_dur, nullif(arrive_time, 0) - nullif(take_time, 0)) AS order_service_dur,
       nullif(finish_time, 0) - nullif(take_time, 0) AS finished_order_dur,
       coalesce(country_code, 'nal') AS country_code, dt
FROM ride_orders o
WHERE dt <> 'his'
