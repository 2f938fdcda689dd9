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
)
SELECT log_time, event_index, event_name, event_time, event_value,
       payload ->> '$.common.user_id' AS user_id,
       payload ->> '$.common.user_number' AS user_number,
       payload ->> '$.common.client_timestamp' AS client_timestamp,
       payload ->> '$.common.platform' AS platform,
       payload ->> '$.common.os_version' AS os_version,
       payload ->> '$.common.app_name' AS app_name,
       payload ->> '$.common.app_version' AS app_version,
       payload ->> '$.common.locale' AS locale,
       payload ->> '$.common.device_id' AS device_id,
       payload ->> '$.common.device_screen' AS device_screen,
       payload ->> '$.common.device_model' AS device_model,
       payload ->> '$.common.device_manufacturer' AS device_manufacturer,
       payload ->> '$.common.is_root' AS is_root,
       payload ->> '$.common.channel' AS channel,
       payload ->> '$.common.subchannel' AS subchannel,
       payload ->> '$.common.gaid' AS gaid,
       payload ->> '$.common.appsflyer_id' AS appsflyer_id,
       payload ->> '$.common.city_code' AS city_code,
       'nal' AS country_code, (dt::DATE + if(hour = '23', 1, 0))::VARCHAR AS dt
FROM app_events
