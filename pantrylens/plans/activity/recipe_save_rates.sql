SELECT v.recipe_id, count(DISTINCT v.session_id) AS viewing_sessions, count(DISTINCT s.session_id) AS saving_sessions,
       saving_sessions / viewing_sessions AS save_rate
FROM (FROM session_events WHERE event = 'view_recipe' AND recipe_id IS NOT NULL) v
LEFT JOIN (FROM session_events WHERE event = 'save_recipe') s
       ON s.session_id = v.session_id AND s.recipe_id = v.recipe_id AND s.step > v.step
GROUP BY v.recipe_id
