"""Transactional Parquet result tables that stay consistent if a job is interrupted.

Each write goes to a new directory, ``<root>/<table>/commit=<name>``, and becomes visible only once
a commit record in ``<root>/_commits`` lists it. The same record stores the job's progress, so tables
and progress are updated atomically. Nothing is overwritten, and data from earlier runs is never
deleted. A store supports one writing job at a time and any number of readers.
"""

import copy
import json
import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from os import fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pantrylens.sources.files import HadoopPath, ManagedFolder
from pantrylens.sources.scratch import Workspace, create_scratch_folder
from pantrylens.sources.tables import Folder

# The value Spark uses in the directory name of a null partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A job's progress marker, stored as JSON.
Mark = str | int | list | dict

# Values of a table's innermost partition column, as strings.
Partitions = Collection[str | None]


class TableStore:
    """A store of tables under ``root``. Without a root, tables are deleted on application exit."""

    def __init__(self, spark: SparkSession, root: Folder | None = None):
        self.spark = spark
        self.root = fspath(root) if root else create_scratch_folder(spark, "tables")
        self._lock = threading.Lock()
        self._state = {"version": 0, "progress": {}, "tables": {}}
        commit_files = [
            name
            for name in HadoopPath(spark, self._log).names()
            if name.endswith(".json")
        ]
        if commit_files:
            self._state = json.loads(
                HadoopPath(spark, f"{self._log}/{max(commit_files)}").read_text()
            )
        if any("keys" in entry for entry in self._state["tables"].values()):
            raise ValueError(
                f"{self.root} holds tables in an earlier layout; use a new target"
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def read(
        self,
        table: str,
        like: DataFrame | None = None,
        partitions: Partitions | None = None,
    ) -> DataFrame:
        """Read the table's committed rows, optionally restricted to the given partitions.

        If the table does not exist yet, return an empty DataFrame with the schema of ``like``.
        """
        if table not in self and like is None:
            raise KeyError(f"No table {table} has been committed in {self.root}")
        schema = self.schema(table) if table in self else like.schema
        base_path, folders = f"{self.root}/{table}", self.folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(
            StructType(list(schema)).add("commit", "string")
        )
        df = reader.option("basePath", base_path).parquet(
            *[f"{base_path}/{name}" for name in folders]
        )
        return df.select(*schema.names)

    def schema(self, table: str) -> StructType:
        """Return the schema of a committed table."""
        return StructType.fromJson(self._state["tables"][table]["schema"])

    def folders(self, table: str) -> list[str]:
        """Return the table's committed leaf directories, relative to the table directory."""
        return self._state["tables"][table]["folders"] if table in self else []

    def partitions(self, table: str) -> Partitions:
        """Return the table's non-empty partitions."""
        return set(map(_parse_partition_value, self.folders(table)))

    def partitions_within(self, table: str, parent_partition: str) -> Partitions:
        """Return the non-empty partitions under ``parent_partition``, given as ``<column>=<value>``."""
        return {
            _parse_partition_value(folder)
            for folder in self.folders(table)
            if f"/{parent_partition}/" in folder
        }

    def progress(self, step: str) -> Mark | None:
        """Return the step's last committed progress marker, if any."""
        return self._state["progress"].get(step)

    @contextmanager
    def transaction(self, step: str, marker: Mark = "done") -> Iterator["Transaction"]:
        """Atomically commit the block's writes and the progress marker, unless the block raises."""
        with Workspace() as scratch:
            transaction = Transaction(self, self._state["version"] + 1, scratch)
            yield transaction
        with self._lock:
            state = copy.deepcopy(self._state)
            state["version"] += 1
            state["progress"][step] = marker
            state["tables"].update(transaction.written)
            commit_path = f"{self._log}/{state['version']:012d}.json"
            HadoopPath(self.spark, commit_path).create_text(json.dumps(state))
            self._state = state

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned directories for a retention job to delete while no job runs."""
        unused = []
        for table in self._state["tables"]:
            table_dir, active_dirs = HadoopPath(
                self.spark, f"{self.root}/{table}"
            ), set(self.folders(table))
            depth = max([folder.count("/") for folder in active_dirs], default=0) + 1
            unused_commits = set(table_dir.names()) - {
                folder.partition("/")[0] for folder in active_dirs
            }
            leaf_dirs = {
                name
                for name in table_dir.subfolders(depth)
                if name.partition("/")[0] not in unused_commits
            }
            unused += [
                f"{table_dir.path}/{name}"
                for name in sorted(unused_commits | leaf_dirs - active_dirs)
            ]
        return unused

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"


class Transaction:
    """A set of writes that are committed atomically. Each write returns its rows, read from storage.

    ``scratch`` holds intermediate tables until the commit, and ``created`` maps each written table
    to its new directory.
    """

    def __init__(self, store: TableStore, version: int, scratch: Workspace):
        self._store = store
        self._version = version
        self.scratch = scratch
        self.written: dict[str, dict] = {}
        self.created: dict[str, ManagedFolder] = {}

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        partitions: Partitions | None = None,
    ) -> DataFrame:
        """Replace the whole table, or only the given partitions, with ``df``."""
        existing_folders = [] if partitions is None else self._store.folders(table)
        retained_folders = [
            folder
            for folder in existing_folders
            if _parse_partition_value(folder) not in partitions
        ]
        return self._write(table, df, partition_by, retained_folders)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to the table."""
        return self._write(table, df, partition_by, self._store.folders(table))

    def added_partitions(self, table: str) -> Partitions:
        """Return the partitions of the table that this transaction has written rows to."""
        new_folders = set(self.written[table]["folders"]) - set(
            self._store.folders(table)
        )
        return set(map(_parse_partition_value, new_folders))

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        retained_folders: list[str],
    ) -> DataFrame:
        if table in self.created:
            raise ValueError(f"Table {table} is written twice in one transaction")
        spark = self._store.spark
        prefix = f"{self._store.root}/{table}/commit={self._version:012d}"
        folder = self.created[table] = ManagedFolder(spark, prefix)
        # Rebalance so each partition's file count depends on its size, not on the number of tasks.
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        rebalanced_df.write.partitionBy(list(partition_by)).parquet(
            folder.path, mode="append"
        )

        commit_dir = folder.path.rpartition("/")[2]
        new_folders = [commit_dir]
        if partition_by:
            new_folders = [
                f"{commit_dir}/{partition_dir}"
                for partition_dir in folder.subfolders(len(partition_by))
            ]
        self.written[table] = {
            "schema": df.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
        return spark.read.schema(df.schema).parquet(folder.path).select(*df.columns)


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else value
