"""Test helpers for building small source directories and comparing results."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pantrylens.sources.schemas import COLUMNS, OPTIONAL_COLUMNS
from pantrylens.specification import load_specification, with_shared_relations

ALL_COLUMNS = COLUMNS | OPTIONAL_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

SQL_TYPES = {
    "bigint": "BIGINT",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def create_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in ALL_COLUMNS[table].items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_source(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the given rows to a source directory and return its path. Other tables are empty."""
    assert set(tables) <= set(ALL_COLUMNS)
    for table in ALL_COLUMNS:
        append_file(folder, table, tables.get(table, []))
    return str(folder)


def append_file(folder: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(table, rows), table_dir / f"part-{part_number:04d}.parquet"
    )


def read_rows(folder: Path | str, table: str) -> list[tuple]:
    rows = pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def compute_column_stats(source: Path | str) -> list[tuple]:
    """Return row, null, value and distinct counts and total string length per table and column."""
    stats = []
    for table, columns in COLUMNS.items():
        rows = read_rows(source, table)
        for index, column in enumerate(columns):
            cells = [row[index] for row in rows]
            arrays = [cell if isinstance(cell, list) else [cell] for cell in cells]
            values = [value for array in arrays for value in array if value is not None]
            total_length = sum(len(value) for value in values if isinstance(value, str))
            counts = (
                len(cells),
                cells.count(None),
                len(values),
                len(set(values)),
                total_length,
            )
            stats.append((table, column, *counts))
    return stats


def make_event_row(
    event_id,
    session_id,
    event_time,
    name="pageview",
    customer=None,
    delay=timedelta(0),
    **payload,
):
    """Build an event log row. ``event_time`` is a datetime, an ISO 8601 string or None."""
    event_time = (
        datetime.fromisoformat(event_time)
        if isinstance(event_time, str)
        else event_time
    )
    received_at = (event_time or datetime(2024, 1, 1)) + delay
    return (
        event_id,
        session_id,
        customer,
        event_time,
        json.dumps({"event": name, **payload}),
        received_at,
    )


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def capture_task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled on exit with the block's task metrics, read from an event log."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    task_metrics = []
    folder.mkdir()
    listener_args = "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    task_metrics += [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]


def sum_shuffle_writes(task_metrics: list[dict], unit: str) -> int:
    """Sum shuffle writes across tasks. ``unit`` is ``Bytes`` or ``Records``."""
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in task_metrics
    )


def mount_spark_only_path(spark: SparkSession, folder: Path | str) -> str:
    """Mount the directory with ViewFs and return a URI that only Spark's own readers can open."""
    mount_table = f"m{uuid.uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./in", f"file://{folder}")
    return f"viewfs://{mount_table}/in"


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_COLUMNS:
        path = Path(source) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(source: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB and return its rows. It may use the specifications' shared relations."""
    with connect_duckdb(source) as connection:
        return connection.execute(with_shared_relations(sql)).fetchall()


def haversine_miles(a: tuple[float, float], b: tuple[float, float]) -> float:
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b[i] - a[i]) / 2) for i in (0, 1)
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * sin_half_dlon**2
    )
    return math.asin(math.sqrt(min(haversine, 1))) * 2 * 6_371_008.8 / 1609


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates. Doubles must agree to nine digits."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, source: str) -> None:
    """Assert that column names, types and rows match the result of running the SQL in DuckDB."""
    with connect_duckdb(source) as connection:
        cursor = connection.execute(sql)
        expected_schema = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
        expected_rows = cursor.fetchall()
    actual_schema = [
        (name, SQL_TYPES.get(dtype, dtype)) for name, dtype in result_df.dtypes
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(result_df, expected_rows)


def assert_matches_specification(
    result_df: DataFrame, query_name: str, source: str
) -> None:
    assert_matches_sql(result_df, load_specification(query_name), source)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(
            left, right, rel_tol=1e-9, abs_tol=0 if right == 0 else 1e-12
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]
