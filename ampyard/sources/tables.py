"""Named Parquet, CSV and JSON Lines tables with lossless write/read round trips."""

import secrets
import threading
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ampyard.session import (
    is_broadcastable,
    resolve_output_dir,
    create_single_partition_df,
    temporary_settings,
)
from ampyard.sources import files
from ampyard.sources.schemas import as_struct

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LISTING_PARALLELISM_CONFIG_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_listing_lock = threading.Lock()

WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"timestampNTZFormat": _TIMESTAMP_FORMAT},
    # Multiline CSV files are not splittable, so cap the number of records per file.
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
        "maxRecordsPerFile": 2_000_000,
    },
}

# Gzip files are not splittable either.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 2_000_000,
}

READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    # Unquoted empty fields are always read as null; a sentinel `nullValue` preserves quoted empty strings.
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": "\uffffnull\uffff",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class Table:
    """A table stored at `folder/name`, optionally partitioned by date or batch ID.

    Writes only affect the table's own directory, never anything else in `folder`. `subfolder_by`
    adds a second partition level, and partition overwrites then apply at that level.
    Set `gzipped` to compress CSV or JSON output; reads accept both plain and gzipped files.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str | StructType
    format: str = "parquet"
    partition_by: str | None = None
    subfolder_by: str | None = None
    gzipped: bool = False

    @classmethod
    def like(
        cls,
        df: DataFrame,
        folder: str,
        name: str,
        format: str = "parquet",
        partition_by: str | None = None,
    ) -> "Table":
        """Define a table with the same schema as `df`."""
        return cls(df.sparkSession, folder, name, df.schema, format, partition_by)

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def columns(self) -> list[str]:
        return as_struct(self.schema).names

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether a full-table write completed, based on the `_SUCCESS` marker."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        return self._load([self.path])

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self._load([self.path] if self.exists() else [])

    def read_partitions(self, partition_values: Iterable[date | int]) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        return self._load(self._partition_paths(partition_values))

    def replace(self, df: DataFrame, pre_partitioned: bool = False) -> int:
        """Overwrite the whole table with `df` and return the number of rows written.

        Set `pre_partitioned` to skip the shuffle when `df` is already clustered by the partition column.
        """
        observation = Observation()
        observed_df = self._arrange(df, pre_partitioned).observe(
            observation, count("*").alias("rows")
        )
        self._writer(observed_df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)
        return observation.get["rows"]

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files.

        Each write stages its files under a random attempt ID. Otherwise it would also commit the output
        of completed tasks left behind by a killed job, duplicating their rows.
        """
        writer = self._writer(self._arrange(df)).mode("append")
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).save(self.path)

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[date | int] = ()
    ) -> None:
        """Overwrite the partitions in `df` and truncate those in `emptied`, leaving all others unchanged."""
        writer = self._writer(self._arrange(df)).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save(self.path)
        for path in self._partition_paths(emptied):
            self._load([]).drop(self.partition_by).write.save(
                path, self.format, "overwrite"
            )

    def _partition_paths(self, partition_values: Iterable[date | int]) -> list[str]:
        requested_dirs = {f"{self.partition_by}={value}" for value in partition_values}
        existing_dirs = (
            requested_dirs.intersection(files.list_dir(self.spark, self.path))
            if requested_dirs
            else ()
        )
        return [f"{self.path}/{name}" for name in sorted(existing_dirs)]

    def _load(self, paths: list[str]) -> DataFrame:
        """Load `paths`, listing partitions with one task per core instead of Spark's one per directory."""
        if not paths:
            return create_single_partition_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **READ_OPTIONS[self.format]
        )
        if not self.partition_by:
            return reader.load(paths, self.format)
        num_cores = self.spark.sparkContext.defaultParallelism
        with _listing_lock, temporary_settings(
            self.spark, {_LISTING_PARALLELISM_CONFIG_KEY: str(num_cores)}
        ):
            return reader.load(paths, self.format).selectExpr(*self.columns)

    def _arrange(self, df: DataFrame, pre_partitioned: bool = False) -> DataFrame:
        """Distribute rows to write one file per partition, splitting skewed partitions across tasks.

        Rebalancing is size-based, so it would write every partition of a small table in a single task.
        """
        if df.columns != self.columns:
            df = df.selectExpr(*self.columns)
        if pre_partitioned or not self.partition_by:
            return df
        if is_broadcastable(df):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition_by
            )
        return df.hint("rebalance", self.partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer with `_SUCCESS` markers enabled for `is_complete`, even if the cluster disables them."""
        writer = df.write.format(self.format).options(**WRITE_OPTIONS[self.format])
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if self.gzipped:
            writer = writer.options(**_GZIP_OPTIONS)
        partition_columns = [
            name for name in (self.partition_by, self.subfolder_by) if name
        ]
        return writer.partitionBy(*partition_columns) if partition_columns else writer


def materialize_table(
    df: DataFrame,
    folder: str | None,
    name: str,
    format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Write `df` as table `name` and read it back. A new directory is created if `folder` is not given."""
    table = Table.like(
        df, resolve_output_dir(df.sparkSession, folder), name, format, partition_by
    )
    table.replace(df)
    return table.read()


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted, distinct non-null dates in `column`. Dates have low cardinality, so collecting is safe."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())
