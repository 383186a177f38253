SELECT head AS ingredient, count(*) AS varieties, min(id) AS first_record, max(calories) AS calories,
       max(fat) AS fat_grams, count(total_fat) FILTER (fat IS NULL) AS unreadable_fat
FROM foods
WHERE head <> ''
GROUP BY ALL
