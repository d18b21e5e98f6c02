"""Deduplication by key.

Uses an aggregate instead of a window, so partial aggregation removes duplicates before the shuffle. Even a
key repeated a billion times reaches its task as one row per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ampyard.session import get_broadcast_threshold, is_broadcastable, get_parallelism

_DUPLICATES_PER_BLOCK = 10_000
# Each row of the duplicate-key Bloom filter holds a word index and a 64-bit word. Each key sets three bits.
_BYTES_PER_WORD = 16
_BIT_COMBINATIONS = 64**3
_WORD_INDEX_SQL = f"fingerprint div {_BIT_COMBINATIONS}"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(fingerprint div {64**place} % 64))" for place in range(3)
)


def should_prefilter_duplicates(df: DataFrame) -> bool:
    """Return whether `split_duplicate_candidates` is worthwhile.

    It is when `df` is large and cheap to rescan, and broadcast joins are enabled.
    """
    if get_broadcast_threshold(df.sparkSession) < _BYTES_PER_WORD or is_broadcastable(
        df
    ):
        return False
    return {path.rpartition(".")[2] for path in df.inputFiles()} == {"parquet"}


def split_duplicate_candidates(
    df: DataFrame, key: str, keys_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is known to be unique and possible duplicates, without shuffling it.

    Only key fingerprints are shuffled and counted. Duplicate fingerprints populate a Bloom filter that fits
    the broadcast threshold; as it fills up, more unique rows end up in the second result as false positives.
    `keys_df` is an optional source that is cheaper to scan and has the same keys with the same counts.
    """
    num_words = max(get_broadcast_threshold(df.sparkSession) // _BYTES_PER_WORD, 1)
    fingerprint = pmod(xxhash64(key), lit(num_words * _BIT_COMBINATIONS)).alias(
        "fingerprint"
    )
    duplicate_fingerprints = (
        (df if keys_df is None else keys_df)
        .groupBy(fingerprint)
        .count()
        .filter("count > 1")
    )
    bloom_filter = duplicate_fingerprints.groupBy(
        expr(_WORD_INDEX_SQL).alias("word")
    ).agg(bit_or(expr(_BIT_MASK_SQL)).alias("marks"))
    joined_df = df.select("*", fingerprint).join(
        broadcast(bloom_filter), expr(f"word = {_WORD_INDEX_SQL}"), "left"
    )
    is_candidate = expr(
        f"(coalesce(marks, 0L) & ({_BIT_MASK_SQL})) = ({_BIT_MASK_SQL})"
    )
    return joined_df.filter(~is_candidate).select(*df.columns), joined_df.filter(
        is_candidate
    ).select(*df.columns)


def dedup_sort_key(columns: Sequence[str], key: str, time_col: str) -> Column:
    """Build a struct that orders a key's duplicates by `time_col`, then by each other column, nulls last."""
    tie_breakers = [
        f"{name} is null as no_{name}, {name}"
        for name in columns
        if name not in (key, time_col)
    ]
    return expr(f"struct({', '.join([time_col, *tie_breakers])})")


def deduplicate_keep_earliest(
    df: DataFrame, key: str, time_col: str, count_col: str | None = None
) -> DataFrame:
    """Keep the first row per `key` by `dedup_sort_key`, optionally adding the key's row count as `count_col`.

    Ties are broken from left to right, so dropping trailing columns never changes the result for the others.
    """
    earliest = F.min(dedup_sort_key(df.columns, key, time_col)).alias("chosen")
    columns = [name if name == key else f"chosen.{name}" for name in df.columns]
    if count_col is None:
        return df.groupBy(key).agg(earliest).selectExpr(*columns)
    return (
        df.groupBy(key)
        .agg(earliest, count("*").alias(count_col))
        .selectExpr(*columns, count_col)
    )


def deduplicate_keep_latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the last row per `keys` by `order_cols`, which must be non-null and have no ties within a key."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("chosen")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"chosen.{name}" for name in df.columns)
    )


def subtract_kept_rows(df: DataFrame, kept_df: DataFrame) -> DataFrame:
    """Return the multiset difference: `df` with one occurrence removed for each row of `kept_df`.

    Unlike `exceptAll`, this spreads the output for a heavily duplicated row across many tasks.
    """
    signed_counts = df.withColumn("copies", lit(1)).unionByName(
        kept_df.withColumn("copies", lit(-1))
    )
    net_counts = (
        signed_counts.groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    block_starts = sequence(lit(1), "copies", lit(_DUPLICATES_PER_BLOCK))
    block_end = least("copies", col("block_start") + _DUPLICATES_PER_BLOCK - 1)
    return (
        net_counts.withColumn("block_start", explode(block_starts))
        .repartition(get_parallelism(df.sparkSession), *df.columns, "block_start")
        .withColumn("copy", explode(sequence("block_start", block_end)))
        .select(*df.columns)
    )
