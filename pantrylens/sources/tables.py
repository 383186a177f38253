"""Read the source tables and validate them against their declared schemas."""

import re
import uuid
import weakref
from collections.abc import Mapping
from dataclasses import dataclass, field
from os import PathLike, fspath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType, VariantType

from pantrylens.sources.files import HadoopPath
from pantrylens.sources.footers import FileScan
from pantrylens.sources.schemas import (
    COLUMNS,
    SchemaError,
    conform_to_schema,
    check_schema,
    build_read_schema,
)

Folder = str | PathLike

# Per-SparkSession cache of the table signatures whose files have all passed schema validation.
_validated_tables: weakref.WeakKeyDictionary[SparkSession, set] = (
    weakref.WeakKeyDictionary()
)


@dataclass(frozen=True)
class Warehouse:
    """Locations and column name mappings of the source tables.

    ``tables`` maps tables to catalog names, such as ``{"us_cities": "resources.cities"}``. An
    unmapped table resolves to ``<folder>/<table>.parquet``, or else ``<database>.<table>``.
    ``columns`` maps declared column names to stored names where they differ, such as
    ``{"us_cities.lon": "long"}``.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    folder: Folder | None = None
    database: str | None = None

    def path(self, table: str) -> str | None:
        """Return the table's Parquet file or directory path, or None for a catalog table."""
        if self.folder is None or table in self.tables:
            return None
        return f"{fspath(self.folder)}/{table}.parquet"

    def name(self, table: str) -> str:
        """Return the table's catalog name."""
        return self.tables.get(
            table, f"{self.database}.{table}" if self.database else table
        )


StoredSource = Folder | Warehouse
Source = StoredSource | Mapping[str, DataFrame]


class Tables:
    """Source tables by name, each validated against its declared schema on first access.

    ``source`` is a directory with one ``<table>.parquet`` file or subdirectory per table, a
    :class:`Warehouse`, or a mapping from table name to DataFrame.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_table(self._spark, self._source, table)
        return self._opened[table]

    def __contains__(self, table: str) -> bool:
        if isinstance(self._source, Mapping):
            return table in self._source
        warehouse = _as_warehouse(self._source)
        if path := warehouse.path(table):
            return HadoopPath(self._spark, path).exists()
        return self._spark.catalog.tableExists(warehouse.name(table))

    def open_all(self) -> dict[str, DataFrame]:
        """Open and validate all nine tables up front, so a job fails before writing any output."""
        dataframes, errors = {}, []
        for table in COLUMNS:
            try:
                dataframes[table] = self[table]
            except SchemaError as error:
                errors.append(str(error))
        if errors:
            raise SchemaError("\n".join(errors))
        return dataframes

    def fingerprint(self) -> str:
        """Return a fingerprint that changes whenever a source file changes.

        If any table is not a plain file scan (a view, for example), every call returns a new value.
        """
        scans = [
            FileScan.of(read_raw_table(self._spark, self._source, table))
            for table in COLUMNS
        ]
        if not all(scans):
            return uuid.uuid4().hex
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([path for scan in scans for path in scan.roots])
        mapping_repr = repr(sorted(_get_column_mapping(self._source).items()))
        file_hash = xxhash64("path", "length", "modificationTime", lit(mapping_repr))
        return str(files_df.agg(bit_xor(file_hash)).first()[0])


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source table with exactly its declared columns.

    Raises :class:`SchemaError` if a column is missing from the table or from any of its Parquet or
    ORC files. Files are validated once per SparkSession, and again whenever they change.
    """
    raw_df = read_raw_table(spark, source, table)
    column_mapping = _get_column_mapping(source)
    check_schema(table, raw_df.schema, column_mapping)
    if isinstance(source, Mapping):
        return conform_to_schema(table, raw_df, column_mapping)
    path = _as_warehouse(source).path(table)
    _check_file_schemas(raw_df, table, column_mapping, inferred=bool(path))
    if path:
        raw_df = spark.read.schema(
            build_read_schema(table, raw_df.schema, column_mapping)
        ).parquet(path)
    return conform_to_schema(table, raw_df, column_mapping)


def stream_table(
    spark: SparkSession, source: StoredSource, table: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a streaming DataFrame that picks up files as they arrive."""
    warehouse = _as_warehouse(source)
    raw_df = read_raw_table(spark, source, table)
    check_schema(table, raw_df.schema, warehouse.columns)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    _check_file_schemas(
        raw_df, table, warehouse.columns, inferred=bool(warehouse.path(table))
    )
    if warehouse.path(table):
        reader = reader.schema(
            build_read_schema(table, raw_df.schema, warehouse.columns)
        )
        # The file source rejects a single-file path, but accepts a glob that matches one file.
        stream_df = reader.parquet(f"{fspath(warehouse.folder)}/{{{table}.parquet}}")
    else:
        stream_df = reader.table(warehouse.name(table))
    return conform_to_schema(table, stream_df, warehouse.columns)


def read_raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table with its stored schema, without validation."""
    if isinstance(source, Mapping):
        if table not in source:
            raise SchemaError(f"Table {table} is missing")
        return source[table]
    warehouse = _as_warehouse(source)
    path = warehouse.path(table)
    return spark.read.parquet(path) if path else spark.table(warehouse.name(table))


def _check_file_schemas(
    raw_df: DataFrame, table: str, column_mapping: Mapping[str, str], inferred: bool
) -> None:
    """Validate the table's Parquet or ORC files against its declared schema.

    A single-file table is skipped if its schema was ``inferred`` from that file.
    """
    if inferred and len(raw_df._jdf.inputFiles()) <= 1:
        return
    scan = FileScan.of(raw_df)
    if not scan or scan.format not in ("parquet", "orc"):
        return
    validated_signatures = _validated_tables.setdefault(raw_df.sparkSession, set())
    signature = (table, *sorted(column_mapping.items()), *scan.signature())
    if signature in validated_signatures:
        return

    def get_sample_file_per_layout(through_spark: bool) -> dict[str | None, str]:
        return dict(
            scan.layouts(through_spark).groupBy("layout").agg(F.min("path")).collect()
        )

    sample_files = get_sample_file_per_layout(through_spark=False)
    read_schema = StructType.fromDDL(
        build_read_schema(table, raw_df.schema, column_mapping)
    )
    if None in sample_files and any(
        field.dataType == VariantType() for field in read_schema
    ):
        sample_files = get_sample_file_per_layout(through_spark=True)
    elif sample_files.pop(None, None):
        _probe_columns(scan, table, read_schema)
    for file in sorted(sample_files.values()):
        check_schema(table, scan.schema_of(file), column_mapping, file)
    validated_signatures.add(signature)


def _probe_columns(scan: FileScan, table: str, read_schema: StructType) -> None:
    """Check for missing columns and type mismatches when Arrow cannot read the file footers."""
    try:
        missing_columns = scan.first_lacking(read_schema)
        errors = [
            f"column {name} is missing in {file}" for name, file in missing_columns
        ]
    except (Py4JJavaError, PySparkException) as error:
        errors = re.findall(r"COLUMN_DATA_TYPE_MISMATCH\] (.*)", str(error))[:1]
        if not errors:
            raise
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")


def _as_warehouse(source: StoredSource) -> Warehouse:
    return source if isinstance(source, Warehouse) else Warehouse(folder=source)


def _get_column_mapping(source: Source) -> Mapping[str, str]:
    return source.columns if isinstance(source, Warehouse) else {}
