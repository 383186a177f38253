SELECT DISTINCT ON (ingredient) ingredient, recipes, head AS suggestion,
       levenshtein(translate(ingredient, wide, spare), translate(head, wide, spare)) AS edits
FROM (SELECT ingredient, count(*) AS recipes FROM held_ingredients ANTI JOIN foods ON ingredient = head GROUP BY ALL),
     (SELECT DISTINCT head FROM foods WHERE head <> ''), alphabet
WHERE edits <= 2
ORDER BY ingredient, edits, head
