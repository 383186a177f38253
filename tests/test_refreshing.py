"""Test that the incremental daily report refresh avoids unnecessary shuffles and reads."""

from datetime import date, timedelta

from pantrylens.jobs import refreshing
from pantrylens.sources.store import TableStore
from pantrylens.sources.tables import read_table
from tests.support import (
    append_file,
    assert_same_rows,
    make_event_row,
    sum_shuffle_writes,
    capture_task_metrics,
    write_source,
)


def test_staging_shuffles_new_rows_once(spark, tmp_path):
    events = [
        make_event_row(event_id, f"s{event_id % 9}", "2024-01-03", "search")
        for event_id in range(500)
    ]
    source = write_source(tmp_path / "source", website_activity=events + events[:20])
    store = TableStore(spark, tmp_path / "target")
    with capture_task_metrics(spark, tmp_path / "log") as task_metrics:
        refreshing._stage_new_rows(read_table(spark, source, "website_activity"), store)
    staged_counts_df = (
        store.read(refreshing._EVENTS_TABLE).groupBy("event").sum("copies")
    )
    assert_same_rows(staged_counts_df, [("search", 520)])
    assert 0 < sum_shuffle_writes(task_metrics, "Records") < 1.5 * len(events)


def test_incremental_load_reads_new_events_three_times_and_existing_events_once(
    spark, tmp_path
):
    def make_session_events(
        first_id: int, start_time: str, days_late: int
    ) -> list[tuple]:
        steps = [
            (start_time, "search"),
            *[("12:00", "pageview")] * 998,
            ("13:00", "view_recipe"),
        ]
        return [
            make_event_row(
                event_id,
                "s",
                f"2024-01-03 {event_time}",
                name,
                delay=timedelta(days_late),
                recipe_id="r",
            )
            for event_id, (event_time, name) in enumerate(steps, first_id)
        ]

    source = write_source(
        tmp_path / "source", website_activity=make_session_events(0, "11:00", 0)
    )
    target = tmp_path / "target"
    refreshing.refresh_daily_report(spark, source, target)
    append_file(source, "website_activity", make_session_events(1000, "10:00", 7))
    with capture_task_metrics(spark, tmp_path / "log") as task_metrics:
        report_df = refreshing.refresh_daily_report(spark, source, target)
    assert_same_rows(report_df, [(date(2024, 1, 3), 1, 10_800.0, 1998.0, "r")])
    staging_reads = 2 * 2000
    merge_reads = 3 * 1000 + 1000
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
        < staging_reads + merge_reads + 100
    )


def test_merges_nulls_duplicates_and_shared_event_ids_across_loads(spark, tmp_path):
    delay = timedelta(7)
    events = [
        make_event_row(1, "tie", "2024-01-03 08:00", "search"),
        make_event_row(
            1, "tie", "2024-01-03 08:00", "view_recipe", delay=delay, recipe_id="r1"
        ),
        make_event_row(2, None, "2024-01-03 08:00", "search"),
        make_event_row(3, None, "2024-01-03 08:01", "view_recipe", delay=delay),
        make_event_row(4, "turned", None, "search"),
        make_event_row(5, "turned", "2024-01-03 08:02", "view_recipe", recipe_id="r2"),
        *[make_event_row(6, "turned", "2024-01-03 08:00", "search", delay=delay)] * 2,
        make_event_row(7, "undated", None, "view_recipe", delay=delay, recipe_id="r2"),
        make_event_row(8, "quiet", "2024-01-02 08:00", "view_recipe", recipe_id="r3"),
        make_event_row(9, "quiet", "2024-01-02 08:00", delay=delay),
    ]
    report_df = refreshing.refresh_daily_report(
        spark, write_source(tmp_path, website_activity=events)
    )
    expected_days = [
        (date(2024, 1, 2), 1, 0.0, None, "r3"),
        (date(2024, 1, 3), 3, 60.0, 2.0, "r1"),
    ]
    assert_same_rows(report_df, [*expected_days, (None, 1, None, None, None)])
