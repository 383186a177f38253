SELECT recipe_id, r.recipe_name, count(ingredient) AS ingredient_count, count(head) AS matched_count,
       sum(calories)::BIGINT AS total_calories, sum(fat) AS total_fat_grams
FROM recipe r
LEFT JOIN (FROM ingredient_lines WHERE ingredient <> '') USING (recipe_id)
LEFT JOIN (SELECT head, max(calories) AS calories, max(fat) AS fat FROM foods GROUP BY ALL) ON ingredient = head
GROUP BY ALL
