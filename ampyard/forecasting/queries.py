"""Entry points that forecast demand from a folder of raw extracts or a built warehouse.

Given a `results` folder, a report reads the saved forecast or backtest instead of fitting a model.
"""

from pyspark.sql import DataFrame, SparkSession

from ampyard.cleaning.sessions import DetailLevel
from ampyard.reporting.measures import forecast_measures
from ampyard.session import materialize
from ampyard.sources.results import ResultStore
from ampyard.warehouse.models import load_models


def _demand(spark: SparkSession, source: str) -> DataFrame:
    return load_models(spark, source, "city_daily_demand", detail=DetailLevel.TIMES)[0]


def _cities(spark: SparkSession, source: str) -> DataFrame:
    return load_models(spark, source, "dim_city")[0]
