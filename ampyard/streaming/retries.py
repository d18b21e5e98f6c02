"""Group duplicate records from retried deliveries into bursts, regardless of arrival order.

There is no watermark, so late records are never dropped. The table is partitioned by batch. Each batch merges its
records with the stored bursts for the same sessions and days, and rewrites only the partitions that lose a burst.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
)

from ampyard.operators.joins import union_by_name
from ampyard.session import Scratch, run_concurrently, create_single_partition_df
from ampyard.sources.index import KeyIndex
from ampyard.sources.tables import Table
from ampyard.streaming.landing import drain

RETRY_GAP_MINUTES = 15
BURST_SCHEMA = "session_id string, first_ingested_at timestamp_ntz, last_ingested_at timestamp_ntz, copies bigint"

_STORED_BURST_SCHEMA = f"{BURST_SCHEMA}, batch bigint"
_RETRY_GAP_INTERVAL = f"interval {RETRY_GAP_MINUTES} minutes"


def _build_partial_bursts(records: DataFrame) -> DataFrame:
    """Pre-aggregate each session's records into time buckets of `RETRY_GAP_MINUTES`.

    Records in one bucket always belong to the same burst, so a session needs at most one row per bucket.
    """
    minutes = expr("cast(ingested_at - timestamp_ntz '0000-01-01' as bigint) div 60")
    time_bucket = floor(minutes / RETRY_GAP_MINUTES).alias("slot")
    partial_df = records.groupBy("session_id", time_bucket).agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        count("*").alias("copies"),
    )
    return partial_df.drop("slot")


def _merge_partial_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Merge partial bursts within the retry gap, assigning each result to the latest batch in its `sources`."""
    window = Window.partitionBy("session_id").orderBy("first_ingested_at", "batch")
    gap_cutoff = F.max("last_ingested_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + expr(_RETRY_GAP_INTERVAL)
    numbered_df = partial_bursts.withColumn(
        "is_new", col("first_ingested_at") > gap_cutoff
    ).withColumn("burst", count_if("is_new").over(window))
    bursts_df = numbered_df.groupBy("session_id", "burst").agg(
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        F.sum("copies").alias("copies"),
        F.max("batch").alias("batch"),
        collect_set("batch").alias("sources"),
    )
    return bursts_df.drop("burst")


def _get_affected_days(bursts: DataFrame) -> DataFrame:
    days_expr = f"sequence(date(first_ingested_at - {_RETRY_GAP_INTERVAL}), date(last_ingested_at + {_RETRY_GAP_INTERVAL}))"
    return bursts.selectExpr(f"explode({days_expr}) as day", "batch")


class RetryBurstTable:
    """An incrementally maintained table of retry bursts that matches a full recompute for any batch order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = Table(
            spark, folder, "retry_bursts", _STORED_BURST_SCHEMA, partition_by="batch"
        )
        self.state_folder = f"{self._table.path}_state"
        self._days = KeyIndex(
            spark, self.state_folder, "days", "day date, batch bigint"
        )

    def read(self) -> DataFrame:
        return self._table.read_or_empty().drop("batch")

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table idempotently. Reapply the same batch after a failure.

        The new contents of all affected partitions go to a write-ahead log before the table is modified.
        A retried batch only replays that log, so records are never double-counted.
        """
        log_table = Table(
            self._spark,
            f"{self.state_folder}/planned",
            str(batch_id),
            _STORED_BURST_SCHEMA,
        )
        if not log_table.is_complete():
            with Scratch(self._spark) as scratch:
                log_table.replace(self._plan(records, batch_id, scratch))
        copy_counts = (
            log_table.read().groupBy("batch").sum("copies").collect()
            if batch_id
            else []
        )
        empty_batches = [batch for batch, copies in copy_counts if not copies]
        bursts_df = log_table.read().filter("copies > 0")
        run_concurrently(
            self._spark,
            lambda: self._table.replace_partitions(bursts_df, empty_batches),
            lambda: self._days.add(
                _get_affected_days(bursts_df.filter(col("batch") == batch_id)), batch_id
            ),
        )

    def _plan(self, records: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        """Compute the bursts for this batch's partition and for any existing partitions it changes.

        Each changed partition gets a zero-count placeholder row so that emptied partitions can be detected.
        """
        partial_df = scratch.table(_build_partial_bursts(records)).withColumn(
            "batch", lit(batch_id).cast("bigint")
        )
        days_df = partial_df.selectExpr(
            "explode(array(date(first_ingested_at), date(last_ingested_at))) as day"
        )
        candidates_df = (
            self._days.read(batch_id)
            .join(days_df.distinct(), "day")
            .select("batch")
            .distinct()
        )
        candidate_batches = (
            [batch for (batch,) in candidates_df.collect()] if batch_id else []
        )
        if not candidate_batches:
            return _merge_partial_bursts(partial_df)
        stored_df = self._table.read_partitions(candidate_batches).join(
            partial_df, "session_id", "left_semi"
        )
        merged_df = scratch.table(
            _merge_partial_bursts(partial_df.unionByName(stored_df))
        )
        source_batches_df = (
            merged_df.filter(col("batch") == batch_id)
            .select(explode("sources"))
            .distinct()
        )
        changed_batches = [
            batch for (batch,) in source_batches_df.collect() if batch != batch_id
        ]
        unchanged_df = self._table.read_partitions(changed_batches).join(
            partial_df, "session_id", "left_anti"
        )
        placeholder_df = create_single_partition_df(
            self._spark,
            [(0, batch) for batch in changed_batches],
            "copies bigint, batch bigint",
        )
        return union_by_name(
            [
                merged_df.filter(col("batch").isin(batch_id, *changed_batches)),
                unchanged_df,
                placeholder_df,
            ]
        )


def collapse_retries(records: DataFrame, folder: str) -> DataFrame:
    """Deduplicate the stream to one row per session and retry burst, and return the resulting table.

    A burst continues as long as consecutive records are at most `RETRY_GAP_MINUTES` apart.
    """
    burst_table = RetryBurstTable(records.sparkSession, folder)
    events_df = records.select("session_id", "ingested_at")
    drain(
        events_df.writeStream.foreachBatch(burst_table.apply),
        f"{burst_table.state_folder}/progress",
    )
    return burst_table.read()
