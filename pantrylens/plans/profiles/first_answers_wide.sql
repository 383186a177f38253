SELECT customer_id, answers[1] AS answer_1, answers[2] AS answer_2, answers[3] AS answer_3
FROM (
    SELECT customer_id, list(tag_property ORDER BY tag_property NULLS LAST) AS answers
    FROM customer_survey JOIN recipe_tags USING (tag_id)
    GROUP BY ALL
)
