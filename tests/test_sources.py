from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from pantrylens.jobs.state import upsert_rows
from pantrylens.sources.schemas import SchemaError
from pantrylens.sources.scratch import Snapshots, create_scratch_folder
from pantrylens.sources.store import TableStore
from pantrylens.sources.tables import read_table, stream_table
from tests.support import assert_same_rows, create_dataframe


def create_key_value_df(spark, *rows):
    return create_dataframe(spark, rows, "key string, value long")


def test_read_table_conforms_to_declared_schema(spark, tmp_path):
    raw_df = spark.sql("SELECT 'x' AS note, 'raw' AS tag_property, int(1) AS tag_id")
    raw_df.write.parquet(f"{tmp_path}/recipe_tags.parquet")
    for source in (tmp_path, {"recipe_tags": raw_df}):
        tags_df = read_table(spark, source, "recipe_tags")
        assert tags_df.dtypes == [("tag_id", "bigint"), ("tag_property", "string")]
        assert_same_rows(tags_df, [(1, "raw")])


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    spark.sql("SELECT '1' AS tag_id").write.parquet(f"{tmp_path}/recipe_tags.parquet")
    expected_error = "recipe_tags: column tag_id is string, not bigint; column tag_property is missing"
    with pytest.raises(SchemaError, match=expected_error):
        read_table(spark, tmp_path, "recipe_tags")
    with pytest.raises(SchemaError, match=expected_error):
        stream_table(spark, tmp_path, "recipe_tags", files_per_batch=1)


def test_snapshot_is_written_to_checkpoint_dir_and_replaces_previous(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_folder(spark, "any").startswith(f"{checkpoint_dir}/any-")
    snapshots = Snapshots("counting")
    first_df = snapshots.save(spark.range(4))
    second_df, total = snapshots.save_and_measure(
        first_df.filter("id > 1"), F.sum("id")
    )
    assert total == 5
    assert_same_rows(second_df, [(2,), (3,)])
    assert len(list(Path(checkpoint_dir).glob("counting-*"))) == 1


def test_aborted_transaction_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.transaction("step", 1) as transaction:
        transaction.replace("old", create_key_value_df(spark, ("a", 1)))
    with pytest.raises(InterruptedError), store.transaction("step", 2) as transaction:
        transaction.replace("old", create_key_value_df(spark, ("b", 2)))
        transaction.append("new", create_key_value_df(spark, ("c", 3)))
        raise InterruptedError

    reopened_store = TableStore(spark, tmp_path)
    assert reopened_store.progress("step") == 1 and "new" not in reopened_store
    assert_same_rows(reopened_store.read("old"), [("a", 1)])
    (orphaned_folder,) = reopened_store.unused_folders()
    assert_same_rows(spark.read.parquet(orphaned_folder), [("b", 2)])


def test_upsert_replaces_and_deletes_keys_and_rewrites_affected_partitions(
    spark, tmp_path
):
    def create_df_with_partition_column(rows):
        return create_key_value_df(spark, *rows).withColumn(
            "shelf", substring("key", 1, 1)
        )

    store = TableStore(spark, tmp_path)
    unchanged_row = ("a2", 9)
    b_row = ("b", 4)
    initial_rows = [("a", 1), ("a", 2), ("b", 1), (None, 1)]
    steps = [
        ([unchanged_row, *initial_rows], [], initial_rows),
        ([("a", 3), (None, 2)], [("a", 0), ("b", 0)], [("a", 3), (None, 2)]),
        ([], [(None, 0)], [("a", 3)]),
        ([b_row], [], [("a", 3), b_row]),
        ([], [("a", 0)], [b_row]),
        ([("c", 5)], [], [b_row, ("c", 5)]),
    ]
    for upserts, deletes, expected in steps:
        folders_before = store.folders("table")
        upserts = create_df_with_partition_column(upserts)
        deletes = create_df_with_partition_column(deletes)
        with store.transaction("step") as transaction:
            upsert_rows(store, transaction, "table", upserts, ["key"], "shelf", deletes)
        assert_same_rows(store.read("table").drop("shelf"), [unchanged_row, *expected])

    folders = [tmp_path / "table" / folder for folder in store.folders("table")]
    parquet_rows = [
        row for folder in folders for row in pq.read_table(folder).to_pylist()
    ]
    assert_same_rows(
        [(row["key"], row["value"]) for row in parquet_rows], [unchanged_row, *expected]
    )
    assert store.folders("table")[:-1] == folders_before
    unused_files = {
        file
        for folder in store.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert unused_files == {
        file for file in tmp_path.rglob("*.parquet") if file.parent not in folders
    }


def test_appended_rows_can_be_read_by_partition(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    rows = [("a", 1), (None, 2)]
    for _ in range(3):
        with store.transaction("step") as transaction:
            assert_same_rows(
                transaction.append("table", create_key_value_df(spark, *rows), ["key"]),
                rows,
            )
    assert_same_rows(store.read("table"), rows * 3)
    assert_same_rows(store.read("table", partitions={None, "absent"}), rows[1:] * 3)


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    with first_writer.transaction("step"):
        pass
    with pytest.raises(FileExistsError), second_writer.transaction("step"):
        pass
