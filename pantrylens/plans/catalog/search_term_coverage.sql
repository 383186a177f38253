WITH asked AS (
    SELECT upper(trim(terms, ' ')) AS term, count(DISTINCT event_id) AS searches,
           regexp_extract_all(term, '[\p{L}\p{Nd}]+') AS wanted
    FROM log_rows WHERE event = 'search' GROUP BY term
),
offers AS (
    SELECT recipe_id, recipe_name,
           regexp_extract_all(upper(coalesce(recipe_name, '')), '[\p{L}\p{Nd}]+') AS in_name,
           regexp_extract_all(upper(concat_ws(' ', recipe_name, array_to_string(tag_list, ' '),
                                              array_to_string(ingredients, ' '))), '[\p{L}\p{Nd}]+') AS offered
    FROM recipe
)
SELECT term, searches, count(recipe_id) AS matching_recipes,
       count(*) FILTER (list_has_all(in_name, wanted)) AS name_matches,
       first(recipe_id ORDER BY list_has_all(in_name, wanted) DESC, recipe_name NULLS LAST, recipe_id) AS recipe_id
FROM asked LEFT JOIN offers ON list_has_all(offered, wanted)
WHERE len(wanted) > 0
GROUP BY term, searches
