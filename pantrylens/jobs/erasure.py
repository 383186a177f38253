"""Erase customer accounts from stored source tables and the reports that reference them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from pantrylens.functions.text import normalize_key
from pantrylens.operators.relational import total
from pantrylens.plans import reports
from pantrylens.sources.scratch import Workspace, materialize
from pantrylens.sources.store import TableStore
from pantrylens.sources.tables import Folder, Source, Tables

ACTIVITY_TABLE = "website_activity"
CUSTOMER_TABLES = (
    "customer_data",
    "customer_address",
    "customer_survey",
    ACTIVITY_TABLE,
)
CUSTOMER_REPORTS = (
    "nearest_supplier",
    "preference_recommendation",
    "affected_customers",
)

# Other tables the reports depend on. They contain no customer data.
_LOOKUP_TABLES = ("supplier_info", "us_cities", "recipe_tags", "recipe")

# The only report with customer data but no customer_id column, so it must be recomputed.
_UNKEYED_REPORT = "affected_customers"


class IncompleteErasureError(RuntimeError):
    """Raised when erased data still exists in superseded ``folders`` from an earlier run."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Remove these earlier versions, then run again: {', '.join(folders)}"
        )
        self.folders = folders


def erase_customers(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    accounts: DataFrame | str | None = None,
    email_ending: str = "@INBOX.TEST",
) -> DataFrame:
    """Erase accounts from stored copies of the sources and reports, and return audit counts.

    ``accounts`` is a DataFrame or catalog table name with a ``customer_id`` column. If omitted,
    accounts whose normalized email ends with ``email_ending`` are erased. Their events are
    anonymized rather than deleted, so traffic metrics are unaffected. Tables missing from
    ``target`` are first initialized from the source.

    All seven tables are updated in a single commit, and superseded versions written by this run are
    deleted. Files from other runs are never deleted: while such versions remain, the job raises
    :class:`IncompleteErasureError` listing their folders for the retention job to remove.
    """
    tables = Tables(spark, source)
    store = TableStore(spark, target)
    lookups = {name: tables[name] for name in _LOOKUP_TABLES}
    created_folders = []
    for name in (*CUSTOMER_TABLES, *CUSTOMER_REPORTS):
        if name not in store:
            with store.transaction(name) as transaction:
                transaction.replace(
                    name, _build_initial_table(name, tables, store, lookups)
                )
            created_folders.append(transaction.created[name])
    original_tables = {
        name: store.read(name) for name in (*CUSTOMER_TABLES, *CUSTOMER_REPORTS)
    }

    if accounts is None:
        has_email_suffix = normalize_key("email").endswith(email_ending.upper())
        accounts = original_tables["customer_data"].filter(has_email_suffix)
    elif isinstance(accounts, str):
        accounts = spark.table(accounts)
    with Workspace() as workspace:
        ids = accounts.selectExpr(
            "bigint(customer_id) AS customer_id", "true AS erased"
        )
        ids = workspace.save(ids.dropna().distinct(), "erased")
        row_counts = _collect(
            {name: _count_rows(df, ids) for name, df in original_tables.items()}
        )
        if affected_tables := [
            name for name, (_, erased_count) in row_counts.items() if erased_count
        ]:
            with store.transaction("erased") as transaction:
                updated_tables = lookups | original_tables
                for name in affected_tables:
                    updated_tables[name] = transaction.replace(
                        name, _erase(name, original_tables[name], ids)
                    )
                transaction.replace(
                    _UNKEYED_REPORT, reports.affected_customers(spark, updated_tables)
                )

    superseded_folders = store.unused_folders()
    for folder in created_folders:
        if folder.path in superseded_folders:
            folder.remove()
    if remaining_folders := store.unused_folders():
        raise IncompleteErasureError(remaining_folders)
    audit_dfs = [
        _build_audit_record(name, store.read(name), *row_counts[name])
        for name in original_tables
    ]
    return materialize(reduce(DataFrame.union, audit_dfs), "erasure")


def _build_initial_table(
    name: str, tables: Tables, store: TableStore, lookups: dict
) -> DataFrame:
    if name in CUSTOMER_TABLES:
        return tables[name]
    stored_tables = {table: store.read(table) for table in CUSTOMER_TABLES}
    return getattr(reports, name)(store.spark, lookups | stored_tables)


def _erase(name: str, rows: DataFrame, ids: DataFrame) -> DataFrame:
    if name != ACTIVITY_TABLE:
        return rows.join(ids, "customer_id", "left_anti").select(*rows.columns)
    # Exclude null join keys to avoid skew: anonymous events make up over a third of the log.
    signed_in_df = rows.filter("customer_id IS NOT NULL").join(
        ids, "customer_id", "left"
    )
    signed_in_df = signed_in_df.withColumn(
        "customer_id", expr("IF(erased, NULL, customer_id)")
    )
    return rows.filter("customer_id IS NULL").union(signed_in_df.select(*rows.columns))


def _count_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the total row count and the number of rows that match ``ids``."""
    if "customer_id" not in rows.columns:
        return rows.agg(count("*"), lit(0))
    customer_counts_df = (
        rows.groupBy("customer_id").count().join(ids, "customer_id", "left")
    )
    return customer_counts_df.agg(total("count"), total("count", col("erased")))


def _collect(single_row_dfs: dict[str, DataFrame]) -> dict[str, list[int]]:
    labeled_dfs = [df.select(lit(name), "*") for name, df in single_row_dfs.items()]
    return {
        name: values for name, *values in reduce(DataFrame.union, labeled_dfs).collect()
    }


def _build_audit_record(
    name: str, rows: DataFrame, rows_before: int, rows_erased: int
) -> DataFrame:
    has_customer_id = name != _UNKEYED_REPORT
    row_count = count("*")
    return rows.agg(
        lit(name).alias("table_name"),
        lit(rows_before).cast("long").alias("rows_before"),
        (lit(rows_erased) if has_customer_id else rows_before - row_count)
        .cast("long")
        .alias("rows_erased"),
        row_count.alias("rows_after"),
        expr(
            "count(DISTINCT customer_id)" if has_customer_id else "bigint(NULL)"
        ).alias("customers_after"),
    )
