"""Entry points that build the full warehouse or a single table from a directory of raw extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.cleaning.sessions import DetailLevel
from ampyard.cleaning.sources import CleanSources, cleaned_csv_table
from ampyard.session import map_concurrently, resolve_output_dir
from ampyard.sources.results import ResultStore
from ampyard.sources.schemas import CLEAN_SCHEMAS
from ampyard.sources.tables import materialize_table
from ampyard.warehouse import star
from ampyard.warehouse.models import (
    MODELS,
    SOURCES_FOLDER,
    TABLES_FOLDER,
    Warehouse,
    load_models,
)


def _build_model(
    spark: SparkSession,
    source: str,
    output: str | None,
    name: str,
    detail: DetailLevel = DetailLevel.FULL,
) -> DataFrame:
    (model_df,) = load_models(spark, source, name, detail=detail)
    return materialize_table(
        model_df, output, name, partition_by=MODELS[name].partition_by
    )


def dim_city(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the city dimension."""
    return _build_model(spark, source, output, "dim_city")


def dim_station(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the station dimension, with city, country, region and charger class."""
    return _build_model(spark, source, output, "dim_station")


def fct_energy_prices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the daily wholesale prices per country."""
    return _build_model(spark, source, output, "fct_energy_prices")


def fct_weather_daily(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the daily temperature and precipitation per city."""
    return _build_model(spark, source, output, "fct_weather_daily")


def fct_traffic_daily(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the daily congestion per city."""
    return _build_model(spark, source, output, "fct_traffic_daily")


def fct_ev_registrations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the monthly electric-vehicle registrations."""
    return _build_model(spark, source, output, "fct_ev_registrations")


def fct_charging_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the session fact table, with station attributes and retail and wholesale prices."""
    return _build_model(spark, source, output, "fct_charging_sessions")


def station_utilization(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write daily utilization per station: the fraction of connector time spent charging."""
    return _build_model(
        spark, source, output, "station_utilization", DetailLevel.AMOUNTS
    )


def regional_demand_monthly(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write demand and active stations per country, city and month."""
    return _build_model(
        spark, source, output, "regional_demand_monthly", DetailLevel.AMOUNTS
    )


def ev_market_growth(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write monthly registrations per country, with running total and growth."""
    return _build_model(spark, source, output, "ev_market_growth")


def city_daily_demand(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write daily demand per city, enriched with weather, traffic, price and weekday."""
    return _build_model(spark, source, output, "city_daily_demand", DetailLevel.AMOUNTS)
