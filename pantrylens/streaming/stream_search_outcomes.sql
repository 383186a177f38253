SELECT DISTINCT ON (s.event_id)
       s.event_id AS search_event_id, s.session_id, v.event_id AS view_event_id, v.recipe_id,
       v.event_id IS NULL AS abandoned
FROM (FROM session_events WHERE event = 'search') s
LEFT JOIN (FROM session_events WHERE event = 'view_recipe') v
       ON v.session_id = s.session_id AND v.step > s.step
      AND v.event_timestamp <= s.event_timestamp + INTERVAL 10 MINUTE
ORDER BY s.event_id, v.step
