"""Recipe catalogue queries: nutrition, tags and recipe variations."""

from pantrylens.plans.catalog.coverage import search_term_coverage
from pantrylens.plans.catalog.ingredients import (
    catalog_nutrition,
    frequent_ingredient_sets,
    ingredient_spelling_repair,
    nutrition_by_head,
    nutrition_by_recipe_name,
    nutrition_lookup,
    recipe_ingredient_lines,
    unmatched_ingredients,
)
from pantrylens.plans.catalog.lineage import home_recipe_lineage
from pantrylens.plans.catalog.tags import (
    first_recipe_by_tag,
    recipe_per_tag,
    tag_calorie_profile,
)
from pantrylens.plans.catalog.variations import (
    approx_similar_recipes,
    near_duplicate_recipes,
    recipe_families,
)

__all__ = [
    "approx_similar_recipes",
    "catalog_nutrition",
    "first_recipe_by_tag",
    "frequent_ingredient_sets",
    "home_recipe_lineage",
    "ingredient_spelling_repair",
    "near_duplicate_recipes",
    "nutrition_by_head",
    "nutrition_by_recipe_name",
    "nutrition_lookup",
    "recipe_families",
    "recipe_ingredient_lines",
    "recipe_per_tag",
    "search_term_coverage",
    "tag_calorie_profile",
    "unmatched_ingredients",
]
