SELECT DISTINCT id, __file, __pos, take_order, avg_score, balance, city_id, login_time, __ts_ms, __deleted,
       strftime(make_timestamp(__ts_ms * 1000), '%Y-%m-%d') AS dt,
       strftime(make_timestamp(__ts_ms * 1000), '%H') AS hour
FROM passenger_changes
