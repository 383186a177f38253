"""SparkSession helpers and the default configuration that the jobs are tuned for."""

import io
import math
import threading
import weakref
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from pantrylens.sources.scratch import distribute_file

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs and micro-batches reuse more generated code than the default cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The default settings affect performance only, never results."""
    builder = SparkSession.builder.appName("pantrylens").config(
        map=SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it.

    Does nothing if the package was itself imported from an archive passed to ``--py-files``.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
        sc.addPyFile(
            distribute_file(spark, "pantrylens-modules.zip", zip_buffer.getvalue())
        )
        _shipped_contexts.add(sc)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores, and return their results.

    Waits for all steps to finish, then re-raises the first error in argument order, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_small_tasks(
    spark: SparkSession, total_bytes: int, task_bytes: int
) -> SparkSession:
    """Return a cloned session that splits scans and shuffles into tasks of about ``task_bytes``.

    The shuffle partition count is sized for ``total_bytes``. Unlike ``repartition``, this still
    allows partial aggregation of a hot key before the shuffle. Existing settings that already
    produce smaller tasks are preserved.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    for config_key in _TASK_SIZE_CONFIG_KEYS:
        cloned_session.conf.set(
            config_key, min(parse_byte_size(spark.conf.get(config_key)), task_bytes)
        )
    num_partitions = max(shuffle_partitions(spark), math.ceil(total_bytes / task_bytes))
    cloned_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return cloned_session
