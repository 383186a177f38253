"""Publish the six standard reports as tables."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pantrylens import __version__
from pantrylens.operators.relational import any_null, collapse_duplicates, total
from pantrylens.plans import reports
from pantrylens.sources.store import TableStore, Transaction
from pantrylens.sources.tables import Folder, Source, Tables

REPORTS = {name: getattr(reports, name) for name in reports.__all__}


def publish_reports(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write each report to a table of the same name and return audit counts for each table.

    Each report atomically replaces its previous version and is tagged with a fingerprint of the
    source files. Rerunning on unchanged files writes only the missing reports.
    """
    tables = Tables(spark, source)
    tables.open_all()
    store = TableStore(spark, target)

    def publish_report(name: str, transaction: Transaction) -> None:
        transaction.replace(name, REPORTS[name](spark, tables.open_all()))

    run_missing_steps(store, compute_build_fingerprint(tables), REPORTS, publish_report)
    return reduce(
        DataFrame.unionByName,
        [_audit_report(name, store.read(name)) for name in REPORTS],
    )


def compute_build_fingerprint(tables: Tables) -> str:
    """Return a fingerprint of the library version and the source files."""
    return f"{__version__}/{tables.fingerprint()}"


def run_missing_steps(
    store: TableStore,
    fingerprint: str,
    step_names: Iterable[str],
    run_step: Callable[[str, Transaction], None],
) -> None:
    """Run and commit each step that has not yet been committed with ``fingerprint``.

    Steps must be independent: they run concurrently so small ones overlap with the event log scan.
    """

    def commit_step(name: str) -> None:
        with store.transaction(name, fingerprint) as transaction:
            run_step(name, transaction)

    pending_steps = [name for name in step_names if store.progress(name) != fingerprint]
    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(store.spark)(commit_step), name)
            for name in pending_steps
        ]
    for future in futures:
        future.result()


def _audit_report(name: str, report_df: DataFrame) -> DataFrame:
    return collapse_duplicates(report_df).agg(
        lit(name).alias("report"),
        total("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        total("copies", any_null(report_df)).alias("rows_with_nulls"),
    )
