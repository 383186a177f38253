WITH RECURSIVE baskets AS (SELECT count(DISTINCT recipe_id) AS n FROM held_ingredients),
contained AS (
    SELECT recipe_id, [ingredient] AS ingredient_set FROM held_ingredients
    UNION ALL
    SELECT recipe_id, grown FROM (
        SELECT recipe_id, list_append(ingredient_set, ingredient) AS grown
        FROM contained JOIN held_ingredients USING (recipe_id)
        WHERE ingredient > ingredient_set[-1]
    )
    QUALIFY 100 * count(*) OVER (PARTITION BY grown) >= (SELECT greatest(n, 1000) FROM baskets)
)
SELECT ingredient_set, len(ingredient_set) AS set_size, count(*) AS recipes, count(*) / min(n) AS support
FROM contained, baskets
WHERE set_size > 1
GROUP BY ALL
