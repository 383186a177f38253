SELECT *, EXISTS (FROM foods WHERE head = ingredient AND NOT contains(ingredient_name, ',')) AS has_plain_name
FROM (
    SELECT ingredient, count(*) AS mentions, count(DISTINCT recipe_id) AS recipes,
           min(recipe_id) AS example_recipe_id
    FROM ingredient_lines ANTI JOIN foods ON ingredient = qualified_head
    WHERE ingredient <> ''
    GROUP BY ALL
)
