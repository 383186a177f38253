SELECT tag_id, count(*) AS answers, count(*) FILTER (is_active) AS active_answers
FROM customer_survey
GROUP BY ALL
