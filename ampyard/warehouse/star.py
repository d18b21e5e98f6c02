"""Dimension tables and the charging session fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    explode,
    lit,
    month,
    quarter,
    weekofyear,
    when,
    year,
)

from ampyard.functions.dates import REPORTING_PERIOD, Period, is_weekend, iso_weekday
from ampyard.functions.numbers import rounded_quotient
from ampyard.operators.joins import lookup_join

# Charger classes and their minimum rated power in kW.
ULTRA_FAST = "Ultra-Fast (150kW+)"
ULTRA_FAST_FROM_KW = 150
FAST, FAST_FROM_KW = "Fast (50-149kW)", 50
STANDARD_CHARGER_CLASS = "Standard (<50kW)"

KWH_PER_MWH = 1000
_STATION_ATTRIBUTES = (
    "station_id",
    "city_key",
    "country_code",
    "region",
    "operator",
    "charger_class",
)


def dim_date(spark: SparkSession, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Build the date dimension, with one row per day of the reporting period."""
    dates_df = spark.range(1, numPartitions=1).select(
        explode(period.days()).alias("date_day")
    )
    return dates_df.withColumns(
        {
            "year": year("date_day"),
            "quarter": quarter("date_day"),
            "month": month("date_day"),
            "month_name": date_format("date_day", "MMMM"),
            "iso_week": weekofyear("date_day"),
            "day_of_week": iso_weekday("date_day"),
            "is_weekend": is_weekend("date_day"),
        }
    )


def dim_station(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Enrich stations with city, country, region and charger class. Null power is classified as standard."""
    city_lookup_df = cities.select(
        "city_key", "city_name", "country", "country_code", "region"
    )
    power = col("power_kw")
    charger_class = when(power >= ULTRA_FAST_FROM_KW, ULTRA_FAST).when(
        power >= FAST_FROM_KW, FAST
    )
    return lookup_join(
        stations, city_lookup_df, ["city_key"], spread_by="station_id"
    ).select(
        "station_id",
        "station_name",
        *city_lookup_df.columns,
        "operator",
        "latitude",
        "longitude",
        "num_connectors",
        "connector_type",
        "power_kw",
        charger_class.otherwise(STANDARD_CHARGER_CLASS).alias("charger_class"),
        "data_source",
    )


def fct_charging_sessions(
    sessions: DataFrame, stations: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich sessions with station attributes, the effective price per kWh and the daily wholesale price.

    The city comes from the station dimension because operators often report it incorrectly in billing records.
    """
    station_lookup_df = stations.select(*_STATION_ATTRIBUTES)
    wholesale_price = rounded_quotient(
        col("price_eur_per_mwh"), lit(KWH_PER_MWH), 4
    ).cast("double")
    daily_prices_df = prices.select(
        "country_code",
        col("date").alias("session_date"),
        wholesale_price.alias("wholesale_price_eur_per_kwh"),
    )
    with_stations_df = lookup_join(
        sessions.drop("city_key"),
        station_lookup_df,
        ["station_id"],
        spread_by="session_id",
    )
    with_prices_df = lookup_join(
        with_stations_df,
        daily_prices_df,
        ["country_code", "session_date"],
        spread_by="session_id",
    )
    effective_price = rounded_quotient(col("cost_eur"), col("energy_kwh"), 4).cast(
        "double"
    )
    return with_prices_df.select(
        "session_id",
        *_STATION_ATTRIBUTES,
        "session_date",
        "session_hour",
        "start_time",
        "duration_min",
        "energy_kwh",
        "cost_eur",
        effective_price.alias("effective_price_eur_per_kwh"),
        "wholesale_price_eur_per_kwh",
        "connector_type",
        "payment_method",
    )
