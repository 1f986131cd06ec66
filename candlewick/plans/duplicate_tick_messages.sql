-- Tick values delivered more than once, with copies and first and last broker time.
SELECT decode(value) AS value, count(*) AS copies, min(timestamp) AS first_broker_ts,
       max(timestamp) AS last_broker_ts
FROM tick_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) > 1
