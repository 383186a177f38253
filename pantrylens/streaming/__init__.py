"""Structured Streaming jobs that incrementally update tables as files arrive in the event log.

Results never depend on micro-batch boundaries or arrival order, so no job uses a watermark. Each
job processes all new files, then returns its output table; rerun it with the same ``target`` to
resume from the checkpoint. Pass ``pace=MicroBatchConfig(every="1 minute")`` to keep it running.
Without a target, a job writes to a new directory under ``spark.checkpoint.dir``.
"""

from pantrylens.streaming.ingest import stream_activity_ingest
from pantrylens.streaming.outcomes import stream_search_outcomes
from pantrylens.streaming.sessions import (
    stream_daily_session_report,
    stream_session_upsert,
)
from pantrylens.streaming.views import stream_supplier_views, stream_top_recipes
from pantrylens.streaming.visits import stream_customer_visits

__all__ = [
    "stream_activity_ingest",
    "stream_customer_visits",
    "stream_daily_session_report",
    "stream_search_outcomes",
    "stream_session_upsert",
    "stream_supplier_views",
    "stream_top_recipes",
]
