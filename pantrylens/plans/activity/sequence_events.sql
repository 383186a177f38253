SELECT session_id, step AS event_order, event_id, event_timestamp, event,
       date_diff('second', lag(tick) OVER (PARTITION BY session_id ORDER BY step), tick) AS seconds_since_previous
FROM (SELECT *, date_trunc('second', event_timestamp) AS tick FROM numbered_rows)
