SELECT recipe_id, unnest(tag_list) AS tag FROM recipe
