"""Reassign customers when their suppliers close."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from pantrylens.functions.text import as_list
from pantrylens.plans.reports.assignment import assign_suppliers, customer_assignment
from pantrylens.sources.store import TableStore
from pantrylens.sources.tables import Folder, Source, Tables

ASSIGNMENT_TABLE = "customer_assignment"

# States closed in the default shutdown scenario.
CLOSED_STATES = ("KY", "CA", "TX")


def reassign_closed_suppliers(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    states: Iterable[str] = CLOSED_STATES,
) -> DataFrame:
    """Close the suppliers in the given states and reassign only the affected customers.

    The first run stores every customer's nearest supplier. Affected customers get the nearest open
    supplier, or nulls if there is none, and are flagged as ``moved``; ``previous_supplier_id`` keeps
    the original supplier. Closures accumulate across runs, and repeating one is a no-op.
    """
    tables = Tables(spark, source)
    store = TableStore(spark, target)
    if ASSIGNMENT_TABLE not in store:
        initial_df = customer_assignment(tables).selectExpr(
            "customer_id",
            "supplier_id AS previous_supplier_id",
            "supplier_id",
            "miles AS distance_in_miles",
            "false AS moved",
        )
        with store.transaction("closed_states", []) as transaction:
            transaction.replace(ASSIGNMENT_TABLE, initial_df)

    closed_states = sorted({*store.progress("closed_states"), *as_list(states)})
    if closed_states != store.progress("closed_states"):
        with store.transaction("closed_states", closed_states) as transaction:
            assignment_df = store.read(ASSIGNMENT_TABLE)
            reassigned_df = transaction.scratch.save(
                _reassign_customers(tables, assignment_df, closed_states), "moves"
            )
            unchanged_df = assignment_df.join(reassigned_df, "customer_id", "left_anti")
            transaction.replace(
                ASSIGNMENT_TABLE, unchanged_df.unionByName(reassigned_df)
            )
    return store.read(ASSIGNMENT_TABLE)


def _reassign_customers(
    tables: Tables, assignment_df: DataFrame, closed_states: list[str]
) -> DataFrame:
    suppliers_df = tables["supplier_info"]
    is_closed = upper("supplier_state").isin(closed_states)
    affected_df = assignment_df.join(
        suppliers_df.filter(is_closed), "supplier_id", "left_semi"
    ).select("customer_id", "previous_supplier_id")
    addresses_df = tables["customer_address"].join(
        affected_df, "customer_id", "left_semi"
    )
    nearest_open_df = assign_suppliers(
        addresses_df, suppliers_df.filter(~is_closed), tables["us_cities"]
    )
    return affected_df.join(nearest_open_df, "customer_id", "left").selectExpr(
        *affected_df.columns,
        "supplier_id",
        "miles AS distance_in_miles",
        "true AS moved",
    )
