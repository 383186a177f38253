SELECT v.event_id, v.session_id, v.recipe_id, s.event_id AS search_event_id, s.terms,
       date_diff('second', date_trunc('second', s.event_timestamp), date_trunc('second', v.event_timestamp))
           AS seconds_after_search
FROM (FROM session_events WHERE event = 'view_recipe') v
ASOF LEFT JOIN (FROM session_events WHERE event = 'search') s ON v.session_id = s.session_id AND v.step > s.step
