"""Tests for the streaming jobs with out-of-order events, crashes and replayed batches."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pantrylens import streaming
from pantrylens.sources.files import HadoopPath
from pantrylens.streaming.runner import MicroBatchConfig
from pantrylens.streaming.views import LATE_VIEWS_TABLE
from tests.support import append_file, assert_same_rows, make_event_row, write_source

ONE_FILE_PER_BATCH = MicroBatchConfig(files_per_batch=1)


def simulate_crash_before_commit(target) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the batch was written."""
    for commits_dir in target.glob("_streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_batch_that_fails_before_commit_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    events = [
        make_event_row(1, "a", "2024-01-01 10:00", customer=1),
        make_event_row(2, "b", "2024-01-01 11:00", customer=1),
    ]
    source = write_source(tmp_path / "source", website_activity=events)
    target = tmp_path / "target"
    assert streaming.stream_customer_visits(spark, source, target).count() == 2

    def raise_disk_full(*args):
        raise OSError("disk full")

    append_file(
        source,
        "website_activity",
        [make_event_row(3, "a", "2024-01-01 10:30", customer=1), events[0]],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(HadoopPath, "create_text", raise_disk_full)
        streaming.stream_customer_visits(spark, source, target)
    merged_visit = (1, events[0][3], events[1][3], 3, 2)
    assert_same_rows(
        streaming.stream_customer_visits(spark, source, target), [merged_visit]
    )


def test_late_view_after_midnight_updates_search_outcome(spark, tmp_path):
    events = [make_event_row(1, "a", "2024-01-01 23:55", "search")]
    source = write_source(tmp_path / "source", website_activity=events)
    target = tmp_path / "target"
    arrivals = [
        (2, "2024-01-02 00:05:00.000001", (1, "a", None, None, True)),
        (3, "2024-01-02 00:05", (1, "a", 3, "r3", False)),
        (4, "2024-01-01 23:55", (1, "a", 4, "r4", False)),
    ]
    for event_id, event_time, expected in arrivals:
        view = make_event_row(
            event_id, "a", event_time, "view_recipe", recipe_id=f"r{event_id}"
        )
        append_file(source, "website_activity", [view])
        assert_same_rows(
            streaming.stream_search_outcomes(spark, source, target), [expected]
        )


def test_late_and_null_timestamp_views_are_quarantined(spark, tmp_path):
    hour = timedelta(hours=1)
    noon = "2024-01-01 12:00"
    events = [
        make_event_row(1, "a", noon, "view_recipe", recipe_id="on time", delay=hour),
        make_event_row(
            2,
            "a",
            noon,
            "view_recipe",
            recipe_id="late",
            delay=hour + timedelta.resolution,
        ),
        make_event_row(3, "a", None, "view_recipe", recipe_id="undated"),
    ]
    source = write_source(tmp_path / "source", website_activity=events)
    ranking_df = streaming.stream_top_recipes(spark, source, tmp_path / "target")
    assert_same_rows(ranking_df.select("recipe_id"), [("on time",)] * 2)
    late_views_df = spark.read.parquet(f"{tmp_path}/target/{LATE_VIEWS_TABLE}")
    assert_same_rows(
        late_views_df.select("event_id", "recipe_id"), [(2, "late"), (3, "undated")]
    )
