"""Analytics marts. Sessions are aggregated before they are joined to other tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, least, lit, when

from ampyard.functions.dates import month_of
from ampyard.functions.numbers import null_to_zero, rounded_quotient, total
from ampyard.operators.joins import lookup_join
from ampyard.session import (
    has_known_size,
    estimate_input_bytes,
    is_broadcastable,
    get_parallelism,
)
from ampyard.sources.schemas import as_struct

MINUTES_PER_DAY = 1440
DEMAND_TOTALS = ("sessions_count", "total_energy_kwh", "total_revenue_eur")
# A daily reading takes a few bytes on disk or in a shuffle, but hundreds of bytes in memory during a join.
FEED_BYTES_PER_TASK = 2**20

# Additive measures for a group of sessions, so partial aggregates can be merged or subtracted.
SUBTOTALS_SCHEMA = """sessions bigint, minutes decimal(18,1), energy decimal(18,2), with_energy bigint,
    revenue decimal(18,2), with_revenue bigint"""


def demand_totals() -> list[Column]:
    """Return aggregate expressions for session count, total energy and total revenue."""
    aggregates = (count("*"), total("energy_kwh"), total("cost_eur"))
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, DEMAND_TOTALS)]


def compute_subtotals(
    sessions: DataFrame,
    group_keys: Sequence[str | Column],
    sign: Column | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the `SUBTOTALS_SCHEMA` measures and `extra_aggs` by `group_keys`.

    Sessions with a negative `sign` are subtracted from the subtotals.
    """

    def signed_sum(value: Column) -> Column:
        return F.sum(value if sign is None else when(sign < 0, -value).otherwise(value))

    energy = col("energy_kwh")
    cost = col("cost_eur")
    return sessions.groupBy(*group_keys).agg(
        signed_sum(lit(1)).alias("sessions"),
        signed_sum(col("duration_min")).alias("minutes"),
        signed_sum(energy).alias("energy"),
        signed_sum(energy.isNotNull().cast("int")).alias("with_energy"),
        signed_sum(cost).alias("revenue"),
        signed_sum(cost.isNotNull().cast("int")).alias("with_revenue"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def merge_subtotals(
    subtotals: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum subtotals and compute `extra_aggs` by `group_keys`, dropping groups with no remaining sessions."""
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in as_struct(SUBTOTALS_SCHEMA)
    )
    return subtotals.groupBy(*group_keys).agg(*sums, *extra_aggs).filter("sessions > 0")


def _totals_from_subtotals() -> list[Column]:
    nullable_totals = (
        when(col(f"with_{name}") > 0, col(name)) for name in ("energy", "revenue")
    )
    return [
        value.alias(name)
        for value, name in zip((col("sessions"), *nullable_totals), DEMAND_TOTALS)
    ]


def _mean_duration() -> Column:
    return (
        rounded_quotient(col("minutes"), col("sessions"), 1)
        .cast("double")
        .alias("avg_duration_min")
    )


def utilization_from_subtotals(
    daily_subtotals: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build `station_utilization` from subtotals per station and session date."""
    station_columns = [
        "station_id",
        "city_key",
        "city_name",
        "country",
        "country_code",
        "charger_class",
    ]
    capacity_minutes = col("num_connectors").cast("bigint") * MINUTES_PER_DAY
    rate = least(
        rounded_quotient(col("minutes"), capacity_minutes, 4).cast("double"), lit(1.0)
    )
    station_lookup_df = stations.select(*station_columns, "num_connectors")
    return lookup_join(
        daily_subtotals, station_lookup_df, ["station_id"], spread_by=None
    ).select(
        *station_columns,
        "session_date",
        *_totals_from_subtotals(),
        _mean_duration(),
        rate.alias("utilization_rate"),
    )


def station_utilization(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the fraction of connector time spent charging for each station and day with sessions.

    Utilization is capped at 1. Stations with null or zero capacity are also reported as 1.
    """
    return utilization_from_subtotals(
        compute_subtotals(sessions, ["station_id", "session_date"]), stations
    )


def monthly_demand_from_subtotals(
    monthly_subtotals: DataFrame, stations: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Build `regional_demand_monthly` from subtotals per station and month, including any `extra_aggs`."""
    station_lookup_df = stations.select("station_id", "country_code", "city_key")
    enriched_df = lookup_join(
        monthly_subtotals, station_lookup_df, ["station_id"], spread_by=None
    )
    group_keys, extra_aggs = ["country_code", "city_key", "month"], {
        "active_stations": count("station_id"),
        **extra_aggs,
    }
    monthly_df = merge_subtotals(
        enriched_df,
        group_keys,
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    mean_energy = rounded_quotient(col("energy"), col("with_energy"), 2).cast("double")
    means = [mean_energy.alias("avg_energy_kwh_per_session"), _mean_duration()]
    return monthly_df.select(
        *group_keys, *_totals_from_subtotals(), *means, *extra_aggs
    )


def regional_demand_monthly(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate sessions, energy, revenue and active stations by country, city and month."""
    subtotals_df = compute_subtotals(
        sessions, ["station_id", month_of("session_date").alias("month")]
    )
    return monthly_demand_from_subtotals(subtotals_df, stations)


def sum_registrations(ev_type: str) -> Column:
    """Sum the registrations for `ev_type`; rows of other types count as 0."""
    return F.sum(when(col("ev_type") == ev_type, col("registrations")).otherwise(0))


def ev_market_growth(registrations: DataFrame) -> DataFrame:
    """Compute monthly registrations per country, with a running total and growth over the previous available month."""
    monthly_df = registrations.groupBy("country_code", "month").agg(
        sum_registrations("BEV").alias("bev_registrations"),
        sum_registrations("PHEV").alias("phev_registrations"),
        F.sum("registrations").alias("total_registrations"),
    )
    country_window = Window.partitionBy("country_code").orderBy("month")
    current = col("total_registrations")
    previous = lag(current).over(country_window)
    return monthly_df.withColumns(
        {
            "cumulative_registrations": F.sum(current).over(country_window),
            "mom_growth_pct": rounded_quotient(
                100 * (current - previous), previous, 1
            ).cast("double"),
        }
    )


def _join_daily_feeds(
    weather: DataFrame, demand: DataFrame, traffic: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join demand and traffic to weather, scaling the partition count with the size of both feeds.

    An explicit count prevents AQE from coalescing partitions. Above the default shuffle partition count,
    every side must be repartitioned, or Spark would fall back to the default.
    """
    if not is_broadcastable(weather):
        input_bytes = sum(
            estimate_input_bytes(feed)
            for feed in (weather, traffic)
            if has_known_size(feed)
        )
        num_partitions = max(
            get_parallelism(weather.sparkSession), input_bytes // FEED_BYTES_PER_TASK
        )
        weather = weather.repartition(num_partitions, *join_keys)
        if num_partitions > int(
            weather.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            demand, traffic = (
                df.repartition(num_partitions, *join_keys) for df in (demand, traffic)
            )
    return weather.join(demand, join_keys, "left").join(traffic, join_keys, "left")


def city_daily_demand(
    station_days: DataFrame,
    cities: DataFrame,
    calendar: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Return demand, congestion, wholesale price and weekday for each city and date with weather data.

    `station_days` is the `station_utilization` mart, so both marts share one session aggregation and station join.
    """
    join_keys = ["city_key", "date"]
    station_daily_df = station_days.withColumnRenamed("session_date", "date")
    sums = (
        F.sum(name).cast(station_daily_df.schema[name].dataType).alias(name)
        for name in DEMAND_TOTALS
    )
    demand_df = station_daily_df.groupBy(*join_keys).agg(*sums)
    daily_df = _join_daily_feeds(weather, demand_df, traffic, join_keys)

    city_lookup_df = cities.select("city_key", "city_name", "country", "country_code")
    date_lookup_df = calendar.select(
        col("date_day").alias("date"), "day_of_week", "is_weekend"
    )
    daily_df = lookup_join(daily_df, city_lookup_df, ["city_key"], spread_by=None)
    daily_df = lookup_join(daily_df, date_lookup_df, ["date"], spread_by="city_key")
    daily_df = lookup_join(
        daily_df, prices, ["country_code", "date"], spread_by="city_key"
    )
    return daily_df.select(
        *city_lookup_df.columns,
        *date_lookup_df.columns,
        *(null_to_zero(name).alias(name) for name in DEMAND_TOTALS),
        "temp_avg_c",
        "precipitation_mm",
        "congestion_index",
        "price_eur_per_mwh",
    )
