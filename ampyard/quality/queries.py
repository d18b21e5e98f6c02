"""Entry points for data quality checks on a directory of raw extracts and the warehouse built from it."""

from pyspark.sql import DataFrame, SparkSession

from ampyard.cleaning.sessions import DetailLevel
from ampyard.quality import profiles
from ampyard.sources.raw import RawSources
from ampyard.warehouse.models import Warehouse, load_models


def _warehouse(spark: SparkSession, source: str) -> Warehouse:
    return Warehouse.over(spark, source).materialize(
        "stg_stations", "stg_charging_sessions"
    )


def orphan_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Report the sessions and revenue billed to each unknown station ID."""
    model_names = ("stg_charging_sessions", "stg_stations")
    return profiles.orphan_sessions(
        *load_models(spark, source, *model_names, detail=DetailLevel.AMOUNTS)
    )


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of duplicate and conflicting keys in each raw source."""
    return profiles.duplicate_key_report(RawSources(spark, source))
