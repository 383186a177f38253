"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet tables. This truncates lineage, survives executor loss and gives the
planner accurate size statistics, so only small results are broadcast. The tables are deleted when
the application exits.
"""

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

from pantrylens.sources.files import HadoopPath, ManagedFolder


def _get_scratch_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Only a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pantrylens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that reuse does not recompute it."""
    return Snapshots(label).save(df)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application exits, and return its path."""
    return _ScratchFolder(spark, label).path


def distribute_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to shared storage that all executors can read, and return its path."""
    path = f"{create_scratch_folder(spark, 'files')}/{name}"
    HadoopPath(spark, path).create(content)
    return path


class Workspace:
    """Context manager that holds a job's intermediate tables and deletes them on exit."""

    def __init__(self):
        self._folders: list[_ScratchFolder] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            folder.remove()

    def save(self, df: DataFrame, label: str, **options: str) -> DataFrame:
        """Write a DataFrame with the given Parquet writer options and read it back."""
        folder = _ScratchFolder(df.sparkSession, label)
        self._folders.append(folder)
        return folder.fill(df, **options)


class Snapshots:
    """Rolling checkpoints for an iterative job. Saving a snapshot deletes the previous one.

    When used as a context manager, the last snapshot is also deleted on exit.
    """

    def __init__(self, label: str):
        self._label = label
        self._folder: _ScratchFolder | None = None

    def __enter__(self) -> "Snapshots":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._folder:
            self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Write a new snapshot and read it back."""
        folder = _ScratchFolder(df.sparkSession, self._label)
        snapshot_df = folder.fill(df)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return snapshot_df

    def save_and_measure(self, df: DataFrame, *agg_exprs: Column) -> tuple:
        """Save a snapshot and return it, followed by each aggregate's value (0 if null)."""
        snapshot_df = self.save(df)
        (agg_row,) = snapshot_df.agg(*agg_exprs).collect()
        return snapshot_df, *[value or 0 for value in agg_row]


class _ScratchFolder(ManagedFolder):
    """A temporary directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, f"{_get_scratch_root(spark)}/{label}")
        self._system.deleteOnExit(self._handle)

    def fill(self, df: DataFrame, **options: str) -> DataFrame:
        df.write.options(**options).parquet(self.path, mode="append")
        return df.sparkSession.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._handle)
