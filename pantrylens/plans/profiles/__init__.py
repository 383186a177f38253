"""Diagnostic views of the source tables, for tracing an unexpected report row to its inputs.

Each view exposes one step of the standard reports, such as a cleaning rule, a join or a count.
"""

from pantrylens.plans.profiles.events import (
    activity_log,
    arrival_delays,
    customer_activity_spans,
    daily_arrival_delay,
    daily_events_by_kind,
    favourite_recipes,
    long_sessions,
    payload_fields,
    session_step_pairs,
    suspicious_events,
)
from pantrylens.plans.profiles.foods import (
    chosen_recipes,
    ingredient_readings,
    long_recipes,
    longest_recipes_per_tag,
    recipe_tag_lines,
)
from pantrylens.plans.profiles.people import (
    accounts_with_addresses,
    accounts_with_answer_counts,
    active_answers,
    answers_per_tag,
    answers_with_tags,
    customer_directory,
    first_answers_wide,
)
from pantrylens.plans.profiles.places import (
    address_cleaning_steps,
    address_entry_matches,
    addresses_in_regions,
    addresses_per_place,
    delivery_options,
    largest_places_per_state,
    miles_from_hub,
    supplier_export,
    supplier_transfer_options,
    suppliers_with_entries,
    untidy_supplier_places,
)

__all__ = [
    "accounts_with_addresses",
    "accounts_with_answer_counts",
    "active_answers",
    "activity_log",
    "address_cleaning_steps",
    "address_entry_matches",
    "addresses_in_regions",
    "addresses_per_place",
    "answers_per_tag",
    "answers_with_tags",
    "arrival_delays",
    "chosen_recipes",
    "customer_activity_spans",
    "customer_directory",
    "daily_arrival_delay",
    "daily_events_by_kind",
    "delivery_options",
    "favourite_recipes",
    "first_answers_wide",
    "ingredient_readings",
    "largest_places_per_state",
    "long_recipes",
    "long_sessions",
    "longest_recipes_per_tag",
    "miles_from_hub",
    "payload_fields",
    "recipe_tag_lines",
    "session_step_pairs",
    "supplier_export",
    "supplier_transfer_options",
    "suppliers_with_entries",
    "suspicious_events",
    "untidy_supplier_places",
]
