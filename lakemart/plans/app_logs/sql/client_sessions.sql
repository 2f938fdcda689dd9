WITH envelopes AS (SELECT *, try_cast(message AS JSON) AS envelope FROM client_logs),
uploads AS (
    SELECT * EXCLUDE (message, envelope), try_cast(envelope ->> 'msg' AS JSON) AS payload
    FROM envelopes
    WHERE (envelope ->> 'type') = 'wallet'
),
listed AS (
    SELECT *, unnest(json_extract(payload, '$.events[*]')) AS item,
           unnest(range(json_array_length(payload, '$.events')::BIGINT))::INTEGER AS event_index
    FROM uploads
),
app_events AS (
    SELECT *, item ->> 'event_name' AS event_name, item ->> 'event_value' AS event_value,
           try_cast(regexp_extract(item ->> 'event_time', '^[0-9]{1,18}$') AS BIGINT) AS event_time
    FROM listed
),
once AS (
    SELECT DISTINCT payload ->> '$.common.device_id' AS device_id, event_time, event_name, event_value FROM app_events
),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS pause
    FROM once
    WHERE device_id <> '' AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(pause > 1800000, 1, 0)) OVER (PARTITION BY device_id ORDER BY event_time) AS visit FROM gaps
)
SELECT device_id, min(event_time) AS start_ms, max(event_time) AS end_ms, count(*) AS event_cnt,
       max(if(event_name = 'checkout_open', 1, 0)) AS opened_checkout,
       max(if(event_name = 'checkout_done', 1, 0)) AS finished_checkout
FROM numbered
GROUP BY device_id, visit
