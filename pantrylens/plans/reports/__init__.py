"""The six standard reports."""

from pantrylens.plans.reports.affected import affected_customers
from pantrylens.plans.reports.assignment import nearest_supplier
from pantrylens.plans.reports.backups import backup_supplier
from pantrylens.plans.reports.nutrition import recipe_nutrition
from pantrylens.plans.reports.recommendation import preference_recommendation
from pantrylens.plans.reports.traffic import daily_session_report

__all__ = [
    "nearest_supplier",
    "preference_recommendation",
    "affected_customers",
    "recipe_nutrition",
    "backup_supplier",
    "daily_session_report",
]
