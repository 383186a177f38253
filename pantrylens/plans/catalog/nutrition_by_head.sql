SELECT qualified_head AS head, min(id) AS first_record, max(COLUMNS(['calories', 'total_fat']))
FROM foods
GROUP BY qualified_head
