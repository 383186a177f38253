SELECT DISTINCT ON (tag) * FROM (SELECT unnest(tag_list) AS tag, recipe_name FROM recipe)
ORDER BY tag, recipe_name NULLS LAST
