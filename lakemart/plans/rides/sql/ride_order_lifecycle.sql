WITH orders AS (
    SELECT *, coalesce(take_time, 0) <> 0 AS accepted, status IN (6, 13) AS cancelled FROM ride_orders
)
SELECT order_id,
       if(accepted, 1, 0) AS is_request,
       if(status IN (4, 5), 1, 0) AS is_finish,
       if(status = 5, 1, 0) AS is_finished_pay,
       if(pay_status = 1, 1, 0) AS is_succ_pay,
       if(cancelled AND accepted, 1, 0) AS is_after_cancel,
       if(cancelled AND cancel_role = 3, 1, 0) AS is_sys_cancel,
       if(cancelled AND cancel_role = 1 AND NOT accepted, 1, 0) AS is_passenger_before_cancel,
       if(cancelled AND cancel_role = 1 AND accepted, 1, 0) AS is_passenger_after_cancel,
       if(cancelled AND cancel_role = 2 AND accepted, 1, 0) AS is_driver_after_cancel,
       nullif(take_time, 0) - nullif(create_time, 0) AS take_order_dur,
       nullif(wait_time, 0) - nullif(take_time, 0) AS pick_up_order_dur,
       nullif(pickup_time, 0) - nullif(wait_time, 0) AS wait_order_dur,
       nullif(arrive_time, 0) - nullif(pickup_time, 0) AS billing_order_dur,
       nullif(finish_time, 0) - nullif(arrive_time, 0) AS pay_order_dur,
       nullif(arrive_time, 0) - nullif(create_time, 0) AS ord_to_arrive_dur,
       nullif(cancel_time, 0) - nullif(create_time, 0) AS ord_to_cancel_dur
FROM orders
