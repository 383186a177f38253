SELECT recipe_id,
       row_number() OVER (PARTITION BY recipe_id ORDER BY count(DISTINCT session_id) DESC, next_recipe_id) AS next_rank,
       next_recipe_id, count(DISTINCT session_id) AS sessions, count(*) AS moves
FROM view_successions
WHERE recipe_id <> next_recipe_id
GROUP BY recipe_id, next_recipe_id
QUALIFY next_rank <= 5
