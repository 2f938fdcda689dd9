WITH envelopes AS (SELECT dt, try_cast(message AS JSON) AS envelope FROM client_logs),
payloads AS (
    SELECT *, if(json_type(envelope, '$.msg') = 'VARCHAR', try_cast(envelope ->> 'msg' AS JSON), NULL) AS payload
    FROM envelopes
),
counted AS (
    SELECT *, json_array_length(payload, '$.events') AS event_cnt,
           len([item FOR item IN json_extract(payload, '$.events[*].event_value')
                IF json_type(item) = 'VARCHAR' AND json_type(try_cast(item ->> '$' AS JSON)) = 'OBJECT']) AS sound_cnt
    FROM payloads
)
SELECT dt,
       CASE WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
            WHEN (envelope ->> 'type') IS DISTINCT FROM 'wallet' THEN 'other_type'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
            WHEN coalesce(event_cnt, 0) = 0 THEN 'no_events'
            WHEN sound_cnt < event_cnt THEN 'bad_event_value'
            ELSE 'ok' END AS outcome,
       count(*) AS message_cnt
FROM counted
GROUP BY ALL
