"""Customer accounts and their food preferences."""

from pantrylens.plans.customers.accounts import (
    customer_eligibility,
    duplicate_customers,
    weekly_retention,
)
from pantrylens.plans.customers.preferences import (
    active_preferences_wide,
    best_matching_recipe,
    preference_view_match,
    tag_affinity,
    tag_demand_supply,
)

__all__ = [
    "active_preferences_wide",
    "best_matching_recipe",
    "customer_eligibility",
    "duplicate_customers",
    "preference_view_match",
    "tag_affinity",
    "tag_demand_supply",
    "weekly_retention",
]
