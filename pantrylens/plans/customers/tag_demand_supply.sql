SELECT *, customers / nullif(recipes, 0) AS customers_per_recipe
FROM (
    SELECT tag,
           (SELECT count(*) FROM likes l WHERE l.tag = t.tag) AS customers,
           (SELECT count(*) FROM carried_tags c WHERE c.tag = t.tag) AS recipes
    FROM (SELECT tag FROM carried_tags UNION SELECT upper(trim(tag_property, ' ')) FROM recipe_tags) t
    WHERE tag <> ''
)
