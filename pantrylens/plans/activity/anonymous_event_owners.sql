SELECT a.event_id, a.session_id, s.customer_id,
       date_diff('second', date_trunc('second', a.event_timestamp), date_trunc('second', s.event_timestamp))
           AS seconds_to_sign_in
FROM (FROM session_events WHERE customer_id IS NULL) a
ASOF JOIN (FROM session_events WHERE customer_id IS NOT NULL) s ON a.session_id = s.session_id AND a.step < s.step
WHERE s.event_timestamp <= a.event_timestamp + INTERVAL 30 MINUTE
