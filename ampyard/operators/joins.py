"""Joins between a large, skewed table and a lookup table that grows with the network."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from ampyard.session import (
    has_known_size,
    estimate_input_bytes,
    is_broadcastable,
    get_parallelism,
)

MIN_SALTS = 8
# Above MIN_SALTS, the replicated lookup table is limited to this fraction of the left side's size.
MAX_REPLICATION_RATIO = 0.5
# This many of a batch's lowest and highest keys are matched individually, so outliers don't widen its key range.
MAX_OUTLIER_KEYS = 16


def get_num_salts(df: DataFrame, lookup_df: DataFrame) -> int:
    """Return the number of salts: the parallelism, capped by replication cost, but at least `MIN_SALTS`."""
    if not has_known_size(df):
        return MIN_SALTS
    max_salts = int(
        MAX_REPLICATION_RATIO
        * estimate_input_bytes(df, once=True)
        / max(estimate_input_bytes(lookup_df), 1)
    )
    return max(min(max_salts, get_parallelism(df.sparkSession)), MIN_SALTS)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    salts: int | None = None,
) -> DataFrame:
    """Left-join `lookup_df` onto `df` on `keys` and a salt hashed from the column `spread_by`.

    This splits a hot key across `salts` tasks, distributes null keys across all tasks, and gives both sides a
    plain shuffle, so adaptive query execution can split any remaining skewed partitions. `lookup_df` is
    replicated once per salt, so if it is nearly as large as `df`, use fewer than the `get_num_salts` default.
    """
    salt_hash = F.hash(spread_by)
    salts = salts or get_num_salts(df, lookup_df)
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    salt = when(has_null_key, salt_hash).otherwise(pmod(salt_hash, lit(salts)))
    salted_lookup_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return (
        df.withColumn("salt", salt)
        .join(salted_lookup_df, [*keys, "salt"], "left")
        .drop("salt")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None,
    only: Column | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Left-join `lookup_df`, unique on `keys`, with a broadcast join if it fits and a salted join otherwise.

    Pass None for `spread_by` when there can be no hot keys because `df` has at most one row per key and day.
    The join is then unsalted, so downstream steps can reuse its partitioning.

    `only` is a predicate for the rows that need the lookup; other rows may skip the shuffle and get nulls.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    if spread_by is None:
        return df.join(lookup_df, list(keys), "left")
    if only is None:
        return salted_join(df, lookup_df, keys, spread_by, salts)
    needs_lookup = only.eqNullSafe(True)
    joined_df = salted_join(df.filter(needs_lookup), lookup_df, keys, spread_by, salts)
    return joined_df.unionByName(df.filter(~needs_lookup), allowMissingColumns=True)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches all the distinct keys in `keys_df` and lets scans skip files and pages."""
    extreme_key_dfs = [
        keys_df.orderBy(order).limit(MAX_OUTLIER_KEYS)
        for order in (asc(key), desc(key))
    ]
    outlier_keys = sorted(
        value for (value,) in union_by_name(extreme_key_dfs).collect()
    )
    if not outlier_keys:
        return lit(False)
    range_filter = col(key).between(
        outlier_keys[len(outlier_keys) // 2 - 1], outlier_keys[len(outlier_keys) // 2]
    )
    return reduce(
        or_, (col(key) == value for value in dict.fromkeys(outlier_keys)), range_filter
    )


def get_matching_history(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct rows of a large, narrow `history_df` whose `key` also appears in `batch_df`.

    Files outside the batch's key range are skipped. If the batch keys are small enough, they are broadcast
    to avoid shuffling the history; otherwise both sides are deduplicated before the join.
    """
    keys_df = batch_df.select(key).dropna().distinct()
    pruned_df = history_df.filter(_build_pushdown_filter(keys_df, key))
    if is_broadcastable(keys_df):
        return pruned_df.join(broadcast(keys_df), key, "left_semi").distinct()
    return pruned_df.distinct().join(keys_df, key, "left_semi")


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert `updates_df` into `target_df`, both unique on `keys`, recording each row's outcome in `action`.

    A target row is kept if it is newer than its update according to `version_cols`, where nulls sort first.
    """
    values = struct(*(name for name in target_df.columns if name not in keys))
    old_df = target_df.select(*keys, values.alias("old"))
    new_df = updates_df.select(*keys, values.alias("new"))
    keep_existing = col("new").isNull()
    if version_cols:
        old_version, new_version = (
            struct(*(f"{side}.{name}" for name in version_cols))
            for side in ("old", "new")
        )
        keep_existing |= old_version > new_version
    action = (
        when(keep_existing, "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    merged_df = old_df.join(new_df, list(keys), "full")
    merged_df = merged_df.withColumn(
        "row", when(keep_existing, col("old")).otherwise(col("new"))
    )
    return merged_df.select(*keys, "row.*", action.alias("action"))
