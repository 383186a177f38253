"""Stream the event log into tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pantrylens.sources.scratch import Snapshots
from pantrylens.sources.store import TableStore, Transaction
from pantrylens.sources.tables import Folder, StoredSource, stream_table

MergeFunction = Callable[[DataFrame, TableStore, Transaction], None]


@dataclass(frozen=True)
class MicroBatchConfig:
    """Maximum files per micro-batch and, for a long-running job, the trigger interval."""

    files_per_batch: int = 1000
    every: str | None = None


class StreamJob:
    """A streaming job that writes the input stream ``log`` to ``store`` through its sinks."""

    def __init__(
        self,
        spark: SparkSession,
        source: StoredSource,
        target: Folder | None,
        pace: MicroBatchConfig,
    ):
        self.log = stream_table(spark, source, "website_activity", pace.files_per_batch)
        self.store = TableStore(spark, target)
        self._trigger = (
            {"processingTime": pace.every} if pace.every else {"availableNow": True}
        )
        self._sinks: list[DataStreamWriter] = []
        self._finishers: list[Callable[[], None]] = []

    def append_to(self, table: str, stream_df: DataFrame) -> None:
        """Append to a plain Parquet directory in the store root, committed by Spark's file sink."""
        path = f"{self.store.root}/{table}"
        self._add_sink(
            table, stream_df.writeStream.format("parquet").option("path", path)
        )

    def merge_into(
        self,
        table: str,
        stream_df: DataFrame,
        merge_fn: MergeFunction,
        reread: bool = False,
    ) -> None:
        """Call ``merge_fn`` on each micro-batch and commit the result with the batch id.

        Replayed batches are skipped. Set ``reread`` to materialize the batch first if ``merge_fn``
        reads it more than once.
        """
        snapshots = Snapshots("batch")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = self.store.progress(table)
            if last_batch_id is not None and batch_id <= last_batch_id:
                return
            with self.store.transaction(table, batch_id) as transaction:
                merge_fn(
                    snapshots.save(batch_df) if reread else batch_df,
                    self.store,
                    transaction,
                )

        def create_if_missing() -> None:
            if table not in self.store:
                with self.store.transaction(table, -1) as transaction:
                    merge_fn(
                        self.store.read(table, like=stream_df), self.store, transaction
                    )

        self._add_sink(table, stream_df.writeStream.foreachBatch(process_batch))
        self._finishers.append(create_if_missing)

    def run(self) -> None:
        """Run all sinks until they terminate. If one fails, stop the others and raise its error."""
        queries = []
        try:
            for sink in self._sinks:
                queries.append(sink.start())
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()
        for finalizer in self._finishers:
            finalizer()

    def _add_sink(self, table: str, writer: DataStreamWriter) -> None:
        checkpoint_path = f"{self.store.root}/_streams/{table}"
        self._sinks.append(
            writer.option("checkpointLocation", checkpoint_path).trigger(
                **self._trigger
            )
        )
