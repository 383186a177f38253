"""Clickstream analytics: sessions, searches, recipe popularity and approximate metrics."""

from pantrylens.plans.activity.alerts import daily_log_alerts
from pantrylens.plans.activity.estimates import (
    approx_popular_recipes,
    approx_rolling_reach,
    approx_session_length_quantiles,
    approx_tag_audience,
    session_sample,
)
from pantrylens.plans.activity.popularity import (
    daily_leading_recipe,
    daily_top_recipes,
    next_viewed_recipes,
    recipe_browse_rank,
    recipe_save_rates,
    trending_recipes,
)
from pantrylens.plans.activity.searches import (
    daily_search_funnel,
    daily_search_steps,
    search_term_success,
    searches_before_view,
    view_attribution,
)
from pantrylens.plans.activity.sessions import (
    anonymous_event_owners,
    daily_session_counts,
    daily_session_lengths,
    event_transitions,
    human_session_report,
    peak_concurrent_sessions,
    robot_sessions,
    sequence_events,
    session_summary,
    session_times,
    visits_by_inactivity,
)

__all__ = [
    "anonymous_event_owners",
    "approx_popular_recipes",
    "approx_rolling_reach",
    "approx_session_length_quantiles",
    "approx_tag_audience",
    "daily_leading_recipe",
    "daily_log_alerts",
    "daily_search_funnel",
    "daily_search_steps",
    "daily_session_counts",
    "daily_session_lengths",
    "daily_top_recipes",
    "event_transitions",
    "human_session_report",
    "next_viewed_recipes",
    "peak_concurrent_sessions",
    "recipe_browse_rank",
    "recipe_save_rates",
    "robot_sessions",
    "search_term_success",
    "searches_before_view",
    "sequence_events",
    "session_sample",
    "session_summary",
    "session_times",
    "trending_recipes",
    "view_attribution",
    "visits_by_inactivity",
]
