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
timed AS (
    SELECT (dt::DATE + (hour = '23')::INTEGER)::VARCHAR AS day, is_total, event_name, event_time,
           if(is_total = 0, payload ->> '$.common.app_version', NULL) AS app_version,
           payload ->> '$.common.device_id' AS device_id
    FROM (SELECT *, unnest([0, 1]) AS is_total FROM app_events)
    WHERE event_time IS NOT NULL AND (payload ->> '$.common.device_id') != ''
),
times AS (
    SELECT day, app_version, is_total, list(event_time) FILTER (event_name = 'service_tap') AS taps,
           list(event_time) FILTER (event_name = 'checkout_open') AS opens,
           list(event_time) FILTER (event_name = 'checkout_confirm') AS confirms,
           list(event_time) FILTER (event_name = 'checkout_done') AS dones
    FROM timed GROUP BY day, app_version, is_total, device_id
),
opened AS (SELECT *, list_min([t FOR t IN opens IF t >= list_min(taps)]) AS opened_at FROM times),
confirmed AS (SELECT *, list_min([t FOR t IN confirms IF t >= opened_at]) AS confirmed_at FROM opened)
SELECT day AS dt, app_version, is_total, count(*) AS device_cnt, count(taps) AS tapped_cnt,
       count(opened_at) AS opened_cnt, count(confirmed_at) AS confirmed_cnt,
       count(*) FILTER (list_max(dones) >= confirmed_at) AS done_cnt
FROM confirmed GROUP BY day, app_version, is_total
