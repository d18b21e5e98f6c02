"""Session defaults, the shared scratch space, and small helpers for running Spark jobs."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ampyard.sources import files
from ampyard.sources.schemas import as_struct

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# Spark's default size estimate for an input without statistics.
_UNKNOWN_SIZE_BYTES = 2**63 - 1

# These only affect performance and diagnostics: every job returns the same rows on a default session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode a single JVM does all the work, so it gets more memory and a throughput-oriented GC.
LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=20 "
        "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}


def _is_local(master: str | None) -> bool:
    return master is not None and master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit sets it."""
    config = {
        **DEFAULT_SETTINGS,
        **(LOCAL_SETTINGS if _is_local(master) else {}),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("ampyard").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or sc.getCheckpointDir()
    ):
        return shared_dir.rstrip("/")
    if not _is_local(sc.master):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach."
        )
    temp_dir = f"file:{tempfile.mkdtemp(prefix='ampyard-')}"
    files.delete_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/ampyard-{uuid.uuid4().hex}"
    )


class Scratch:
    """Manages scratch tables in the shared directory so they can be deleted together when no longer needed.

    A scratch table survives executor loss, supports column pruning, and gives joins accurate size statistics.
    Used as a context manager, this deletes its tables on exit; otherwise they are deleted when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def folder(self) -> str:
        """Register and return a unique path for a new scratch table."""
        self._made.append(
            f"{get_shared_dir(self._spark)}/ampyard-scratch-{uuid.uuid4().hex}"
        )
        return self._made[-1]

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a new scratch table and return a DataFrame that reads from it."""
        path = self.folder()
        df.write.parquet(path)
        files.delete_on_exit(self._spark, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the tables created by this instance."""
        while self._made:
            fs, hadoop_path = files.locate(self._spark, self._made.pop())
            fs.delete(hadoop_path, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table that is kept until the application ends."""
    return Scratch(df.sparkSession).table(df)


def estimate_input_bytes(df: DataFrame, once: bool = False) -> int:
    """Estimate the total input size of `df` in bytes. If `once` is set, count repeated inputs only once."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = [leaves.apply(index) for index in range(leaves.size())]
    if once:
        inputs = {leaf.semanticHash(): leaf for leaf in inputs}.values()
    return sum(int(leaf.computeStats().sizeInBytes()) for leaf in inputs)


def has_known_size(df: DataFrame) -> bool:
    """Return whether Spark has size statistics for every input of `df`."""
    return estimate_input_bytes(df) < _UNKNOWN_SIZE_BYTES


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative where nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether everything that `rows` reads is, in sum, within `spark.sql.autoBroadcastJoinThreshold`.

    That bounds a table with at most one row per input row. Spark's own estimate multiplies the sizes of
    joined inputs, and so shuffles the large side of a join before it learns that the other was tiny.
    """
    return estimate_input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for CPU-bound work, which AQE would otherwise coalesce due to its small data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def create_single_partition_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame that writes to a single file from a few rows, such as coefficients or row counts."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` concurrently on a few independent items, so small tables don't leave the cluster idle."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return {item: future.result() for item, future in zip(items, futures)}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run a few independent jobs concurrently and return their results in submission order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())
