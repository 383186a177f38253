SELECT recipe_id_a, recipe_id_b, shared AS shared_ingredients, shared / combined AS similarity
FROM recipe_overlaps
WHERE recipe_id_a < recipe_id_b AND 5 * shared >= 4 * combined
