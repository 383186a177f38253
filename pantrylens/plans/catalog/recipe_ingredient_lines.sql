SELECT recipe_id, line_index, ingredient, min(id) AS first_record, max(calories) AS calories
FROM ingredient_lines LEFT JOIN foods ON ingredient = nullif(head, '')
GROUP BY ALL
