SELECT * FROM cookie_recipes
