"""Gap filling for nulls and missing steps in time series.

These functions partition by series, so apply them to tables with one row per series and step. Each group's
size is then bounded by the number of calendar days.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
)
from pyspark.sql.types import DecimalType

from ampyard.functions.numbers import rounded_quotient


def previous_non_null(value: str, series_col: str, order_col: str) -> Column:
    """Return the previous non-null value in the series."""
    return expr(
        f"lag({value}) ignore nulls over (partition by {series_col} order by {order_col})"
    )


def next_non_null(value: str, series_col: str, order_col: str) -> Column:
    """Return the next non-null value in the series.

    `lead` takes one pass, whereas Spark would rescan an unbounded following frame for every row.
    """
    return expr(
        f"lead({value}) ignore nulls over (partition by {series_col} order by {order_col})"
    )


def nearest_non_null(value: str, series_col: str, order_col: str) -> Column:
    """Forward-fill nulls in `value`, then backward-fill any that remain."""
    return coalesce(
        value,
        previous_non_null(value, series_col, order_col),
        next_non_null(value, series_col, order_col),
    )


@cache
def _interpolated_value(value: str, value_type: DecimalType) -> Column:
    step = col("step")
    step_before = col("step_before")
    step_after = col("step_after")
    weighted_sum = col("before") * (step_after - step) + col("after") * (
        step - step_before
    )
    interpolated = rounded_quotient(
        weighted_sum, step_after - step_before, value_type.scale
    ).cast(value_type)
    return coalesce(value, interpolated, "before", "after")


def interpolate(
    df: DataFrame, value: str, series_col: str, order_col: str
) -> DataFrame:
    """Linearly interpolate nulls in the decimal column `value` by row position.

    Leading and trailing nulls take the nearest non-null value.
    """
    numbered_df = df.withColumn(
        "step", row_number().over(Window.partitionBy(series_col).orderBy(order_col))
    )
    non_null_step = f"if({value} is null, null, step)"
    bounds_df = numbered_df.withColumns(
        {
            "before": previous_non_null(value, series_col, order_col),
            "after": next_non_null(value, series_col, order_col),
            "step_before": previous_non_null(non_null_step, series_col, order_col),
            "step_after": next_non_null(non_null_step, series_col, order_col),
        }
    )
    filled = _interpolated_value(value, df.schema[value].dataType).alias(value)
    return bounds_df.select(*(filled if name == value else name for name in df.columns))


def densify(
    df: DataFrame, series_cols: Sequence[str], step_col: str, steps: Column
) -> DataFrame:
    """Reindex each series, including null keys, to one row per element of `steps`. Added rows hold nulls."""
    value_cols = [name for name in df.columns if name not in (*series_cols, step_col)]
    values_by_step = map_from_entries(
        collect_list(struct(step_col, struct(*value_cols)))
    )
    grouped_df = (
        df.groupBy(*series_cols)
        .agg(values_by_step.alias("known"))
        .withColumn("axis", steps)
    )
    dense_df = grouped_df.withColumn(step_col, explode("axis")).withColumn(
        "found", try_element_at("known", step_col)
    )
    return dense_df.select(*series_cols, step_col, "found.*")
