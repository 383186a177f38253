"""Validate the file schemas of a source table and quarantine files that cannot be loaded."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    isnull,
    lit,
    md5,
    regexp_extract,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from pantrylens.operators.relational import total
from pantrylens.sources.footers import FileScan
from pantrylens.sources.schemas import COLUMNS, SchemaError
from pantrylens.sources.scratch import Workspace
from pantrylens.sources.store import NULL_PARTITION, TableStore, Transaction
from pantrylens.sources.tables import Folder, Source, read_raw_table

SCHEMA_MISMATCH_COLUMNS = ("missing_columns", "mistyped_columns", "extra_columns")

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def audit_files(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    table: str = "website_activity",
) -> DataFrame:
    """Validate a source table's Parquet files, loading valid ones and quarantining the rest.

    A file is invalid if a declared column is missing or has the wrong type. Extra columns, column
    order and nulls are allowed. Source files are not modified. Four tables are overwritten in a
    single commit, so reruns are idempotent:

    - ``<table>``: rows from valid files, with the declared schema and the source's partitioning;
    - ``<table>_quarantine``: unmodified rows from each invalid ``file``, one struct per schema;
    - ``<table>_findings``: each invalid ``file`` with its ``layout``, ``columns`` and mismatches;
    - ``<table>_files``: the same details for all files, plus the validity flag ``sound``.

    Returns one row per partition, or a single row if unpartitioned, with the missing, mistyped and
    extra columns, loaded and quarantined row counts, and the ``nulls`` loaded per declared column.
    """
    scan = FileScan.of(read_raw_table(spark, source, table))
    if not scan or scan.format != "parquet":
        raise SchemaError(f"Table {table} is not a plain table of Parquet files")
    store = TableStore(spark, target)
    with store.transaction(f"audit_{table}") as transaction:
        _classify_files(scan, table, transaction)
    return _build_summary(store, table, [field.name for field in scan.partition_fields])


def _classify_files(scan: FileScan, table: str, transaction: Transaction) -> None:
    files_df = _fingerprint_file_schemas(scan, transaction.scratch)
    expected_types = COLUMNS[table]
    partition_fields = {field.name: field for field in scan.partition_fields}
    schema_groups = files_df.groupBy("layout").agg(
        count("*").alias("files"), F.min("path").alias("path")
    )
    schema_groups = sorted(
        schema_groups.collect(), key=lambda row: (-row.files, row.path)
    )
    schemas = {row.layout: scan.schema_of(row.path) for row in schema_groups}
    schema_diffs = {
        digest: _diff_schema(schema, expected_types, partition_fields)
        for digest, schema in schemas.items()
    }
    invalid_digests = [
        digest
        for digest, (missing, mistyped, _) in schema_diffs.items()
        if missing or mistyped
    ]
    schema_names = {
        digest: f"layout_{index}" for index, digest in enumerate(schemas, 1)
    }

    def read_matching_files(condition: Column, schema: StructType) -> DataFrame:
        data_schema = StructType(
            [field for field in schema if field.name not in partition_fields]
        )
        uri = col("_metadata.file_path")
        df = scan.read_as(data_schema).filter(
            _build_file_filter(uri, files_df, condition)
        )
        return df.withColumns(
            {
                name: _parse_partition_value(uri, f)
                for name, f in partition_fields.items()
            }
        )

    expected_schema = StructType.fromDDL(
        ", ".join(map(" ".join, expected_types.items()))
    )
    valid_df = read_matching_files(
        ~col("layout").isin(invalid_digests), expected_schema
    ).select(*(expected_types | partition_fields))
    transaction.replace(table, valid_df, list(partition_fields))

    lineage_cols = [col("_metadata.file_path").alias("file"), *partition_fields]
    quarantine_dfs = [
        read_matching_files(lit(False), expected_schema).select(*lineage_cols)
    ]
    for digest in invalid_digests:
        row_struct = struct("*").alias(schema_names[digest])
        quarantine_dfs.append(
            read_matching_files(col("layout") == digest, schemas[digest]).select(
                *lineage_cols, row_struct
            )
        )
    transaction.replace(f"{table}_quarantine", reduce(_union_by_name, quarantine_dfs))

    schema_report = [
        (
            digest,
            schema_names[digest],
            schemas[digest].simpleString(),
            digest not in invalid_digests,
            *mismatches,
        )
        for digest, mismatches in schema_diffs.items()
    ]
    mismatch_ddl = ", ".join(
        f"{name} array<string>" for name in SCHEMA_MISMATCH_COLUMNS
    )
    schema_report = files_df.sparkSession.createDataFrame(
        schema_report,
        f"layout string, name string, columns string, sound boolean, {mismatch_ddl}",
    )
    audit_df = files_df.join(schema_report, "layout").select(
        col("uri").alias("file"),
        *[
            _parse_partition_value(col("uri"), field).alias(name)
            for name, field in partition_fields.items()
        ],
        col("name").alias("layout"),
        *schema_report.columns[2:],
    )
    audit_df = transaction.replace(f"{table}_files", audit_df)
    transaction.replace(f"{table}_findings", audit_df.filter("NOT sound").drop("sound"))


def _fingerprint_file_schemas(scan: FileScan, workspace: Workspace) -> DataFrame:
    """List every file with its schema digest, reading with Arrow and falling back to Spark."""
    for use_spark in (False, True):
        files_df = scan.layouts(use_spark).withColumn("layout", md5("layout"))
        files_df = workspace.save(files_df, "files")
        unreadable_file = files_df.filter("layout IS NULL").first()
        if not unreadable_file:
            return files_df
    raise SchemaError(f"{unreadable_file.path} is not a readable Parquet file")


def _diff_schema(
    schema: StructType,
    expected_types: dict[str, str],
    partition_fields: dict[str, StructField],
) -> tuple[list[str], list[str], list[str]]:
    """Return the missing, mistyped and extra columns, comparing names case-insensitively."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    extra_cols = [name for name in schema.names if name.lower() not in expected_types]
    return (
        sorted(name for name in expected_types if name not in actual_types),
        sorted(
            name
            for name, dtype in expected_types.items()
            if actual_types.get(name, dtype) != dtype
        ),
        sorted(name for name in extra_cols if name not in partition_fields),
    )


def _build_file_filter(uri: Column, files_df: DataFrame, condition: Column) -> Column:
    """Build a predicate that lets Spark prune non-matching files before opening any of them.

    File pruning requires literals, so this collects an 8-byte hash per matching or non-matching
    file, whichever set is smaller. That is small compared with the driver's existing file listing.
    """
    (majority_matches,) = files_df.agg(2 * count_if(condition) > count("*")).first()
    minority_hashes = (
        files_df.filter(condition != majority_matches).select(xxhash64("uri")).toArrow()
    )
    in_minority = xxhash64(uri).isin(minority_hashes[0].to_pylist())
    return ~in_minority if majority_matches else in_minority


def _parse_partition_value(uri: Column, field: StructField) -> Column:
    """Parse a ``<name>=<value>`` path segment, decoding both URI and partition path escaping."""
    value = regexp_extract(uri, rf"/\Q{field.name}\E=([^/]*)/", 1)
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return when(~value.isin("", NULL_PARTITION), value).cast(field.dataType)


def _build_summary(
    store: TableStore, table: str, partition_cols: list[str]
) -> DataFrame:
    """Compute per-partition audit metrics from the stored tables."""
    null_aliases = {name: f"null_{name}" for name in COLUMNS[table]}
    null_counts = [
        count_if(isnull(name)).alias(alias) for name, alias in null_aliases.items()
    ]
    metric_dfs = [
        store.read(f"{table}_files")
        .select(*partition_cols, *SCHEMA_MISMATCH_COLUMNS)
        .distinct(),
        store.read(table)
        .groupBy(partition_cols)
        .agg(count("*").alias("rows_loaded"), *null_counts),
        store.read(f"{table}_quarantine")
        .groupBy(partition_cols)
        .agg(expr("count(*) AS rejected")),
    ]
    mismatch_aggs = [
        sort_array(array_distinct(flatten(collect_list(name))))
        for name in SCHEMA_MISMATCH_COLUMNS
    ]
    return (
        reduce(_union_by_name, metric_dfs)
        .groupBy(partition_cols)
        .agg(
            *[
                agg_expr.alias(name)
                for agg_expr, name in zip(mismatch_aggs, SCHEMA_MISMATCH_COLUMNS)
            ],
            total("rows_loaded").alias("rows_loaded"),
            total("rejected").alias("rows_quarantined"),
            struct(
                *[total(alias).alias(name) for name, alias in null_aliases.items()]
            ).alias("nulls"),
        )
    )
