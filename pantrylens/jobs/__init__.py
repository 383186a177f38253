"""Batch jobs that validate source tables or maintain output tables.

Jobs that write data take a ``target`` directory, are safe to interrupt and rerun, and return the
stored result. Without a target, they write to a new directory under ``spark.checkpoint.dir``.
"""

from pantrylens.jobs.auditing import audit_files
from pantrylens.jobs.cleaning import clean_and_compare_reports
from pantrylens.jobs.closures import reassign_closed_suppliers
from pantrylens.jobs.erasure import erase_customers
from pantrylens.jobs.importing import import_tables
from pantrylens.jobs.loading import load_activity
from pantrylens.jobs.publishing import publish_reports
from pantrylens.jobs.refreshing import refresh_daily_report
from pantrylens.jobs.validation import validate_sources

__all__ = [
    "audit_files",
    "clean_and_compare_reports",
    "erase_customers",
    "import_tables",
    "load_activity",
    "publish_reports",
    "reassign_closed_suppliers",
    "refresh_daily_report",
    "validate_sources",
]
