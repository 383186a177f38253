"""Machine learning models for recommendation, prediction, clustering and forecasting."""

from pantrylens.models.clustering import customer_taste_segments, delivery_territories
from pantrylens.models.conversion import session_view_prediction
from pantrylens.models.forecast import state_traffic_forecast
from pantrylens.models.recommender import learned_recipe_recommendations
from pantrylens.models.substitutes import ingredient_substitutes
from pantrylens.models.tagging import recipe_tag_prediction

__all__ = [
    "customer_taste_segments",
    "delivery_territories",
    "ingredient_substitutes",
    "learned_recipe_recommendations",
    "recipe_tag_prediction",
    "session_view_prediction",
    "state_traffic_forecast",
]
