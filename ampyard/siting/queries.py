"""Entry points for analyzing station locations from a directory of raw extracts or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ampyard.reporting.queries import station_demand_summary
from ampyard.session import materialize
from ampyard.sources.results import ResultStore
from ampyard.warehouse.models import load_models


def _stations(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    """Return each station's location and total sessions, materialized because each analysis reads them repeatedly."""
    base_columns = [
        "station_id",
        "city_key",
        "city_name",
        "latitude",
        "longitude",
        "total_sessions",
    ]
    return materialize(
        station_demand_summary(spark, source).select(*base_columns, *extra_columns)
    )


def _cities(spark: SparkSession, source: str) -> DataFrame:
    return load_models(spark, source, "dim_city")[0]
