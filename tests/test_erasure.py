"""Tests for erasing customers from stored tables, including interrupted runs and reruns."""

import pyarrow.parquet as pq
import pytest

from pantrylens import jobs
from pantrylens.jobs import erasure
from pantrylens.sources.schemas import COLUMNS
from pantrylens.sources.store import TableStore
from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    create_dataframe,
    read_rows,
    write_source,
)

ERASED_CUSTOMER_IDS = (7, 12, 999)


@pytest.fixture
def accounts(spark):
    return create_dataframe(
        spark,
        [(cust_id,) for cust_id in (*ERASED_CUSTOMER_IDS, 7, None)],
        "customer_id long",
    )


def assert_erased(store: TableStore, source: str, expected_dir) -> None:
    expected = {table: read_rows(source, table) for table in COLUMNS}
    for table in ("customer_data", "customer_address", "customer_survey"):
        expected[table] = [
            row for row in expected[table] if row[0] not in ERASED_CUSTOMER_IDS
        ]
    expected["website_activity"] = [
        (*row[:2], None if row[2] in ERASED_CUSTOMER_IDS else row[2], *row[3:])
        for row in expected[erasure.ACTIVITY_TABLE]
    ]
    for table in erasure.CUSTOMER_TABLES:
        assert_same_rows(store.read(table), expected[table])
    expected_source = write_source(expected_dir, **expected)
    for report in erasure.CUSTOMER_REPORTS:
        assert_matches_specification(store.read(report), report, expected_source)


def read_stored_customer_ids(target, outside: tuple[str, ...] = ()) -> set:
    paths = [
        path for path in target.rglob("*.parquet") if not str(path).startswith(outside)
    ]
    parquet_files = map(pq.ParquetFile, paths)
    return {
        row.get("customer_id")
        for file in parquet_files
        for row in file.read().to_pylist()
    }


def test_erasure_removes_customers_from_all_files_and_is_idempotent(
    spark, messy, accounts, tmp_path
):
    target = tmp_path / "target"
    jobs.erase_customers(spark, messy, target, accounts=accounts)
    assert_erased(TableStore(spark, target), messy, tmp_path / "remaining")
    assert read_stored_customer_ids(target).isdisjoint(ERASED_CUSTOMER_IDS)

    files_before_rerun = set(target.rglob("*"))
    rerun_df = jobs.erase_customers(spark, messy, target, accounts=accounts)
    assert set(target.rglob("*")) == files_before_rerun
    assert_same_rows(
        rerun_df.selectExpr("rows_erased", "rows_before = rows_after"), [(0, True)] * 7
    )


def test_retry_after_interruption_applies_erasure_but_raises_while_old_versions_remain(
    spark, messy, accounts, tmp_path, monkeypatch
):
    target = tmp_path / "target"
    original_erase = erasure._erase

    def fail_on_activity_table(table_name, *args):
        if table_name == erasure.ACTIVITY_TABLE:
            raise InterruptedError
        return original_erase(table_name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "_erase", fail_on_activity_table)
        jobs.erase_customers(spark, messy, target, accounts=accounts)
    unchanged_df = TableStore(spark, target).read("customer_data")
    assert_same_rows(unchanged_df, read_rows(messy, "customer_data"))

    with pytest.raises(
        erasure.IncompleteErasureError, match="customer_data/commit="
    ) as exc_info:
        jobs.erase_customers(spark, messy, target, accounts=accounts)
    assert_erased(TableStore(spark, target), messy, tmp_path / "remaining")
    assert read_stored_customer_ids(
        target, outside=tuple(exc_info.value.folders)
    ).isdisjoint(ERASED_CUSTOMER_IDS)
