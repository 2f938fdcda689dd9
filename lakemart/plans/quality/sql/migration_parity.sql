WITH batch AS (
    SELECT DISTINCT dt, passenger_id AS id, (take_order, balance, city_id, language) AS batch_row
    FROM passenger_snapshots
),
states AS (
    SELECT days.dt, id, (take_order, balance, city_id, language) AS log_row, __deleted
    FROM (SELECT DISTINCT dt FROM batch) days JOIN passenger_changes log ON log.dt || log.hour <= days.dt || '22'
    QUALIFY row_number() OVER (PARTITION BY days.dt, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT dt, count(batch_row) AS old_rows, count(log_row) AS new_rows, count(*) - count(log_row) AS only_old,
       count(*) - count(batch_row) AS only_new,
       count(*) FILTER (batch.id = live.id AND batch_row IS DISTINCT FROM log_row) AS differing,
       count(*) FILTER (batch_row IS NOT DISTINCT FROM log_row) AS matching
FROM batch FULL JOIN (SELECT * FROM states WHERE __deleted = 'false') live USING (dt, id)
GROUP BY dt
