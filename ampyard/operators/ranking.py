"""Distributed row numbering and ranking for whole tables or large groups, avoiding a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from ampyard.operators.joins import lookup_join
from ampyard.session import materialize

# Number of low bits in which `monotonically_increasing_id` stores the row's index within its partition.
_INDEX_BITS = 33


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, restarting for each group of `within` columns.

    `order_by` must have no ties and the `within` columns must be non-null. Rows are range-partitioned and
    numbered within each partition; only one count per partition is collected to compute the offsets.
    """
    sort_cols = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    numbered = sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_INDEX_BITS - 1)
    )
    if not within:
        return numbered

    group_starts = numbered.groupBy(*within).agg(F.min(output_col).alias("group_start"))
    joined = lookup_join(numbered, group_starts, within, spread_by=output_col)
    return joined.select(
        *df.columns, (col(output_col) - col("group_start") + 1).alias(output_col)
    )


def with_mean_rank(
    df: DataFrame,
    value_col: str,
    id_col: str,
    output_col: str = "rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank rows by the non-null `value_col` within each group, assigning ties their average rank."""
    numbered = with_position(df, [value_col, id_col], output_col, within)
    ranks = numbered.groupBy(*within, value_col).agg(
        ((F.min(output_col) + F.max(output_col)) / 2).alias(output_col)
    )
    ranked = lookup_join(
        numbered.drop(output_col),
        ranks,
        [*within, value_col],
        spread_by=id_col,
        salts=2,
    )
    return ranked.select(*df.columns, output_col)
