"""Reports on external demand factors: weather, traffic, wholesale prices and vehicle registrations."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    min_by,
    struct,
)

from ampyard.functions.dates import REPORTING_PERIOD, Period, month_of
from ampyard.functions.numbers import mean, ratio
from ampyard.operators.joins import lookup_join, salted_join
from ampyard.reporting import measures

# Defaults for sessions with a missing feed reading: a mild day with average traffic.
DEFAULT_TEMP_C = Decimal("10.0")
DEFAULT_CONGESTION = Decimal("50.0")
# Bin width for each column that demand is plotted against.
BAND_WIDTHS = {"temp_avg_c": 5, "congestion_index": 10}


def enrich_sessions_with_context(
    fact: DataFrame, weather: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Add daily temperature and congestion to each session, combining the feeds first to join the fact once."""
    readings = weather.select("city_key", "date", "temp_avg_c").join(
        traffic, ["city_key", "date"], "full"
    )
    sessions = fact.select("session_id", "city_key", "session_date")
    daily_context = readings.withColumnRenamed("date", "session_date")
    enriched = salted_join(
        sessions,
        daily_context,
        ["city_key", "session_date"],
        spread_by="session_id",
        salts=2,
    )
    return enriched.select(
        *sessions.columns,
        coalesce("temp_avg_c", lit(DEFAULT_TEMP_C)).alias("temp_avg_c"),
        coalesce("congestion_index", lit(DEFAULT_CONGESTION)).alias("congestion_index"),
        col("temp_avg_c").isNull().alias("temp_defaulted"),
        col("congestion_index").isNull().alias("congestion_defaulted"),
    )


def city_context_kpis(
    cities: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    prices: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compute mean temperature, congestion and wholesale price for every city and month of the period."""
    month = month_of("date").alias("month")
    city_months = cities.select(
        "city_key", "country_code", explode(period.months()).alias("month")
    )
    city_measures = measures.city_feed_measures(weather, traffic, ["city_key", month])
    country_prices = measures.price_measures(prices, ["country_code", month])
    return (
        lookup_join(
            city_months, country_prices, ["country_code", "month"], spread_by="city_key"
        )
        .join(city_measures, ["city_key", "month"], "left")
        .select(*city_measures.columns, "avg_price_eur_per_mwh")
    )


def cold_day_sessions(
    cities: DataFrame, fact: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each city's number of cold days and the share of its sessions on those days."""
    counts = measures.cold_day_measures(fact, weather, ["city_key"])
    city_counts = cities.select("city_key").join(counts, "city_key", "left").fillna(0)
    return city_counts.withColumn(
        "cold_share", ratio(col("cold_day_sessions"), col("total_sessions"))
    )


def demand_by_conditions(demand: DataFrame) -> DataFrame:
    """Aggregate daily sessions into temperature bins and congestion bins.

    `demand_index` normalizes a bin's sessions by the daily averages of the same cities, so that a bin
    doesn't show high demand merely because it contains large cities.
    """
    bins = (
        struct(
            lit(name).alias("condition"),
            (floor(col(name) / width) * width).alias("band_from"),
        )
        for name, width in BAND_WIDTHS.items()
    )
    city_mean = avg("sessions_count").over(Window.partitionBy("city_key"))
    binned = demand.withColumn("usual", city_mean).select(
        inline(array(*bins)), "sessions_count", "usual"
    )
    return (
        binned.dropna(subset="band_from")
        .groupBy("condition", col("band_from").cast("int").alias("band_from"))
        .agg(
            count("*").alias("city_days"),
            mean("sessions_count").alias("avg_sessions"),
            ratio(F.sum("sessions_count"), F.sum("usual")).alias("demand_index"),
        )
    )


def energy_price_trend(prices: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum price and the earliest peak date per country and month."""
    price_col = "price_eur_per_mwh"
    return (
        prices.dropna(subset=price_col)
        .groupBy("country_code", month_of("date").alias("month"))
        .agg(
            count("*").alias("days"),
            mean(price_col).alias("avg_price"),
            F.min(price_col).alias("min_price"),
            F.max(price_col).alias("max_price"),
            min_by("date", struct(-col(price_col), "date")).alias("peak_date"),
        )
    )


def registrations_by_region(registrations: DataFrame, cities: DataFrame) -> DataFrame:
    """Sum registrations per region and month. A deduplicated bridge table prevents per-city join fan-out."""
    bridge = cities.select("country_code", "region").distinct()
    country_totals = registrations.groupBy("country_code", "month").agg(
        F.sum("registrations").alias("total")
    )
    return (
        country_totals.join(bridge, "country_code", "left")
        .groupBy("region", "month")
        .agg(count("*").alias("countries"), F.sum("total").alias("total_registrations"))
    )
