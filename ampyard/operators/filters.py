"""Filtering on an expensive computed column without re-evaluating it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr


def where_parsed(df: DataFrame, column: str, condition: str = "true") -> DataFrame:
    """Keep the rows where `column` is not null and the SQL `condition` holds.

    Spark pushes predicates below projections, so the text would be parsed again for the filter and for each
    null check inferred from a later join. Exploding a one-element or null array avoids this, because Spark
    leaves generators in place.
    """
    match_array = expr(
        f"if({column} is not null and ({condition}), array({column}), null)"
    )
    return df.withColumn(column, explode(match_array))
