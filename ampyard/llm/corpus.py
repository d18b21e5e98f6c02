"""Shared helpers for document DataFrames, which have at least `doc_id` and `text` columns."""

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ampyard.session import Scratch, temporary_settings

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit memory use: a default batch of 10,000 documents would have several copies in the JVM and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def raw_text() -> Column:
    """Return `text` with its bytes unchanged, treating null as an empty string."""
    return coalesce(col("text"), lit(""))


def valid_text() -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return make_valid_utf8(raw_text())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the sanitised `text` to avoid name collisions with an operator's columns."""
    return docs.select(doc_id(), valid_text().alias("text"))


def row_key() -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids by their text hash."""
    return struct(doc_id(), xxhash64(raw_text()).alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a `key` and a `row` struct, which avoids column name collisions in joins.

    The key is cast to its stored type up front, since a cast in the join would prevent downstream steps from
    reusing the partitioning.
    """
    return docs.select(
        row_key().cast(ROW_KEY_TYPE).alias("key"), struct("*").alias("row")
    )


def checkpoint_to_table(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Write `df` to a table in the shared directory to truncate its lineage and free upstream shuffle files."""
    with temporary_settings(df.sparkSession, CHECKPOINT_CONF):
        return (scratch or Scratch(df.sparkSession)).table(df)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a `key` of type long, for joining back to data that may be skewed on that key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join itself.
    Grouping by the key's bitwise complement hides this side's existing partitioning, forcing that shuffle.
    """
    grouped = df.groupBy(bitwise_not(key).alias(key)).agg(*aggregates)
    return grouped.withColumn(key, bitwise_not(key))


class _PickleByValue:
    """Wrapper that pickles `value` along with its class definitions and unpickles as `value` itself."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors can deserialise it without this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def num_shards(total_size: Column, shard_size: int) -> Column:
    """Return the shard count (at least 1) that splits `total_size` into at most `shard_size` on average."""
    return greatest(ceil(total_size / shard_size), lit(1)).cast("int")


def shard_id(key_col: str, shard_count: Column | str) -> Column:
    """Hash `key_col` to a shard id from 0 to `shard_count` - 1."""
    return pmod(xxhash64(key_col), shard_count).cast("int")


def explode_shard_ids(shard_count_col: str) -> Column:
    """Generate one row per shard id from 0 to `shard_count_col` - 1."""
    return explode(sequence(lit(0), col(shard_count_col) - 1))
