WITH listed AS (
    SELECT customer_id, list(tag_property ORDER BY tag_property NULLS LAST) AS answers
    FROM address_matches JOIN customer_survey USING (customer_id) JOIN recipe_tags USING (tag_id)
    GROUP BY ALL
)
SELECT customer_id, first_name, email,
       answers[1] AS preference_1, answers[2] AS preference_2, answers[3] AS preference_3,
       (SELECT min(recipe_name) FROM recipe WHERE list_contains(tag_list, answers[1])) AS suggested_recipe
FROM listed JOIN customer_data USING (customer_id)
