SELECT DISTINCT ON (tag)
       tag, count(*) OVER (PARTITION BY tag) AS recipes, recipe_name AS suggested_recipe, recipe_id
FROM (SELECT DISTINCT recipe_id, recipe_name, unnest(tag_list) AS tag FROM recipe)
WHERE tag IS NOT NULL
ORDER BY tag, recipe_name NULLS LAST, recipe_id
