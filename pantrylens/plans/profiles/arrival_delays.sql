SELECT event_id, event_date, received_at::DATE AS received_date,
       date_diff('second', date_trunc('second', event_timestamp), date_trunc('second', received_at)) AS delay_seconds
FROM log_rows
