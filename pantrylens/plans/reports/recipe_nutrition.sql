SELECT * FROM named_totals SEMI JOIN cookie_recipes USING (recipe_name)
