SELECT * FROM (SELECT DISTINCT unnest(tag_list) AS tag, recipe_id, len(ingredients) AS lines FROM recipe)
WHERE tag IS NOT NULL
QUALIFY lines = max(lines) OVER (PARTITION BY tag)
