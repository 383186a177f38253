SELECT * FROM recipe WHERE len(ingredients) > 12
