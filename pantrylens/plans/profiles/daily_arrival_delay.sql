SELECT received_date, sum(delay)::BIGINT AS total_delay_seconds, avg(delay) AS avg_delay_seconds,
       max(received_date - event_date) AS days_revised
FROM (
    SELECT event_date, received_at::DATE AS received_date,
           date_diff('second', date_trunc('second', event_timestamp), date_trunc('second', received_at)) AS delay
    FROM log_rows
)
GROUP BY ALL
