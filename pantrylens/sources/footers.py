"""Per-file schema inspection, run on the executors.

Spark takes a table's schema from a single file or from the catalog, and silently returns nulls for
columns missing from other files. The number of Spark jobs here depends on the number of distinct
file schemas, never on the number of files.
"""

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from itertools import compress
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit
from pyspark.sql.types import StructField, StructType

from pantrylens.session import ship_package
from pantrylens.sources.files import HadoopPath

# Maximum number of concurrent file system requests.
_MAX_CONCURRENT_LOOKUPS = 16

# A sentinel for each source column type, near the limit of its range so that footer statistics can
# almost always rule it out.
_SENTINEL_VALUES = {
    "bigint": "-9223372036854775783L",
    "double": "-1.797e308D",
    "boolean": "false",
    "string": "'\U0010fffd'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:58.123456'",
    "array<string>": "array('\U0010fffd')",
}

# A Parquet file ends with its footer, the 4-byte little-endian footer length and the PAR1 magic.
_FOOTER_EXPR = """substring(content, -8 - int(conv(hex(concat(substring(content, -5, 1),
    substring(content, -6, 1), substring(content, -7, 1), substring(content, -8, 1))), 16, 10)))"""

_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


class FileScan:
    """The files backing a DataFrame that is a plain scan of a directory or catalog table."""

    def __init__(self, rows: DataFrame, relation: JavaObject):
        self.rows = rows
        self.format = relation.fileFormat().toString().lower()
        self._relation = relation

    @classmethod
    def of(cls, rows: DataFrame) -> "FileScan | None":
        """Return the scan for ``rows``, or None if it is not a plain file scan (e.g. a view)."""
        plan = rows._jdf.queryExecution().analyzed()
        while plan.nodeName() == "SubqueryAlias":
            plan = plan.child()
        if plan.nodeName() != "LogicalRelation":
            return None
        is_file_relation = (
            plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
        )
        return cls(rows, plan.relation()) if is_file_relation else None

    @cached_property
    def roots(self) -> list[str]:
        """The existing root paths (files or directories) of the scan.

        Catalog partitions can have arbitrary locations, including ones that do not exist yet.
        """
        spark = self.rows.sparkSession
        file_index = self._relation.location()
        if file_index.getClass().getSimpleName() == "CatalogFileIndex":
            file_index = file_index.filterPartitions(spark._jvm.PythonUtils.toSeq([]))
        root_paths = list(
            filter(None, file_index.rootPaths().mkString("\0").split("\0"))
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_LOOKUPS) as pool:
            exists_mask = pool.map(
                lambda root: HadoopPath(spark, root).exists(), root_paths
            )
        return list(compress(root_paths, exists_mask))

    @cached_property
    def partition_fields(self) -> list[StructField]:
        """The partition columns, whose values come from directory names or the catalog."""
        return [
            self.rows.schema[name]
            for name in self._relation.partitionSchema().fieldNames()
        ]

    def size(self) -> int:
        """Return the total size of the files in bytes, without reading them."""
        spark = self.rows.sparkSession
        file_index = self._relation.location()
        if file_index.getClass().getSimpleName() == "CatalogFileIndex":
            file_index = file_index.filterPartitions(spark._jvm.PythonUtils.toSeq([]))
        return file_index.sizeInBytes()

    def signature(self) -> tuple[int, int, int]:
        """Return the file count, a hash of the paths and the total size, from Spark's file index."""
        file_index = self._relation.location()
        hasher = (
            self.rows.sparkSession._jvm.org.apache.commons.lang3.builder.HashCodeBuilder()
        )
        input_files = file_index.inputFiles()
        return (
            len(input_files),
            hasher.append(input_files).toHashCode(),
            file_index.sizeInBytes(),
        )

    def layouts(self, through_spark: bool = False) -> DataFrame:
        """Return the ``path``, ``uri`` and ``layout`` of each Parquet file.

        Files with equal layouts have equal schemas. By default Arrow reads only the footers, and
        the layout is null if that fails, e.g. on storage that only Spark can access.
        ``through_spark`` works on any storage but reads each file in full, which Spark supports
        for files up to 2 GB.
        """
        spark = self.rows.sparkSession
        schema = "path string, uri string, layout string"
        if not self.roots:
            return spark.createDataFrame([], schema).limit(0)
        ship_package(spark)
        footer = expr(_FOOTER_EXPR) if through_spark else lit(None).cast("binary")
        files_df = self._reader("binaryFile").load(self.roots)
        files_df = files_df.select(
            "path", expr("_metadata.file_path AS uri"), footer.alias("footer")
        )
        return files_df.mapInArrow(_read_footer_schemas, schema)

    def schema_of(self, path: str) -> StructType:
        """Return one file's Spark schema plus the table's partition and default-valued columns."""
        file_schema = self.rows.sparkSession.read.load(
            _escape_glob(path), self.format
        ).schema
        default_fields = [
            field for field in self.rows.schema if "EXISTS_DEFAULT" in field.metadata
        ]
        file_columns = {name.lower() for name in file_schema.names}
        implicit_fields = [
            f
            for f in (*self.partition_fields, *default_fields)
            if f.name.lower() not in file_columns
        ]
        return StructType([*file_schema, *implicit_fields])

    def read_as(self, schema: StructType) -> DataFrame:
        """Read all files with ``schema``. Filtering on ``_metadata.file_path`` prunes whole files."""
        return self._reader(self.format).schema(schema).load(self.roots)

    def first_lacking(self, columns: StructType) -> list[tuple[str, str]]:
        """Return each column that is missing from a non-empty file, with the first such file.

        This needs only Spark's native reader, which returns a column's default value for files
        that lack the column. A file that yields the sentinel only when it is set as the default is
        therefore missing the column. For string and numeric columns, footer statistics decide this
        without reading any rows. Variant columns are not supported, as they cannot have a default.
        """
        implicit_columns = {field.name.lower() for field in self.partition_fields}
        implicit_columns |= {
            f.name.lower() for f in self.rows.schema if "EXISTS_DEFAULT" in f.metadata
        }
        probes = [
            self._showing_rare_value(field, as_default)
            for field in columns
            if field.name.lower() not in implicit_columns
            for as_default in (True, False)
        ]
        files_df = (
            reduce(DataFrame.union, probes)
            .groupBy("name", "uri")
            .agg(bool_and("by_default"))
        )
        missing_by_column = (
            files_df.toDF("name", "uri", "lacks").filter("lacks").groupBy("name")
        )
        return sorted(
            (name, unquote(uri))
            for name, uri in missing_by_column.agg(F.min("uri")).collect()
        )

    def _showing_rare_value(self, field: StructField, as_default: bool) -> DataFrame:
        sentinel = _SENTINEL_VALUES[field.dataType.simpleString()]
        is_sentinel = col(f"`{field.name}`") == expr(sentinel)
        metadata = {"EXISTS_DEFAULT": sentinel} if as_default else {}
        df = self.read_as(
            StructType([StructField(field.name, field.dataType, True, metadata)])
        )
        output_cols = [lit(field.name), "_metadata.file_path", lit(as_default)]
        return (
            df.filter(is_sentinel)
            .select(*output_cols)
            .toDF("name", "uri", "by_default")
        )

    def _reader(self, file_format: str) -> DataFrameReader:
        return self.rows.sparkSession.read.format(file_format).option(
            "recursiveFileLookup", True
        )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _read_footer_schemas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        layouts = map(
            _parse_footer_schema, batch["path"].to_pylist(), batch["footer"].to_pylist()
        )
        yield batch.drop_columns("footer").append_column(
            "layout", pa.array(layouts, pa.string())
        )


def _parse_footer_schema(path: str, footer: bytes | None) -> str | None:
    try:
        if footer is None:
            uri = quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
            filesystem, file_path = FileSystem.from_uri(uri)
            metadata = pq.read_metadata(file_path, filesystem=filesystem)
        else:
            metadata = pq.read_metadata(pa.BufferReader(b"PAR1" + footer))
    except (OSError, pa.ArrowException):
        return None
    # Drop the first line of the schema string, which is the Python object's repr.
    schema_text = str(metadata.schema).partition("\n")[2]
    return schema_text + (metadata.metadata or {}).get(_SPARK_SCHEMA_KEY, b"").decode()
