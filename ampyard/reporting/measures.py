"""Business measures, each defined once and reusable with any grouping.

Apply a dashboard's filter context with `where` on the input, and pass its dimensions as `group_by`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    rint,
    try_divide,
    when,
)

from ampyard.functions.dates import REPORTING_PERIOD, Period, is_weekend, month_of
from ampyard.functions.numbers import mean, null_to_zero, ratio, total
from ampyard.operators.gaps import densify
from ampyard.operators.joins import union_by_name
from ampyard.warehouse.marts import sum_registrations

UNDERUTILIZATION_THRESHOLD = 0.20
COLD_THRESHOLD_C = 5
_BASIS_POINTS_PER_UNIT = 10_000

Grouping = Sequence[str | Column]


def utilization_basis_points() -> Column:
    """Convert the utilization rate to whole basis points so that sums are exact."""
    return rint(col("utilization_rate") * _BASIS_POINTS_PER_UNIT)


def mean_utilization() -> Column:
    """Return the mean utilization rate. Equal means yield identical doubles, preserving ties in rankings."""
    return try_divide(
        F.sum(utilization_basis_points()),
        count("utilization_rate") * _BASIS_POINTS_PER_UNIT,
    )


def _group_by_station(df: DataFrame, group_by: Sequence[str]) -> GroupedData:
    """Group by station and `group_by`. Pre-aggregating per station reduces the input to distinct counts."""
    return df.groupBy(
        "station_id", *(name for name in group_by if name != "station_id")
    )


def station_subtotals(
    fact: DataFrame, group_by: Sequence[str], period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute additive subtotals per station and `group_by` that can be rolled up to any coarser grain."""
    is_weekend_in_period = is_weekend("session_date") & period.contains(
        col("session_date")
    )
    return _group_by_station(fact, group_by).agg(
        count("*").alias("sessions"),
        count_if(is_weekend_in_period).alias("weekend_sessions"),
        F.sum("energy_kwh").alias("energy_kwh"),
        F.sum("cost_eur").alias("cost_eur"),
        F.sum("duration_min").alias("duration_min"),
    )


def measures_from_subtotals(subtotals: DataFrame, group_by: Grouping = ()) -> DataFrame:
    """Roll up the output of `station_subtotals` into session measures."""
    sessions = null_to_zero(F.sum("sessions"))
    stations = count_distinct("station_id")
    energy = total("energy_kwh")
    revenue = total("cost_eur")
    return subtotals.groupBy(*group_by).agg(
        sessions.alias("total_sessions"),
        stations.alias("active_stations"),
        energy.alias("total_energy_kwh"),
        revenue.alias("total_revenue_eur"),
        ratio(energy, sessions).alias("avg_session_energy_kwh"),
        ratio(F.sum("duration_min"), sessions).alias("avg_duration_min"),
        ratio(revenue, energy).alias("avg_price_eur_per_kwh"),
        ratio(F.sum("weekend_sessions"), sessions).alias("weekend_share"),
        ratio(sessions, stations).alias("sessions_per_station"),
    )


def session_measures(
    fact: DataFrame, group_by: Sequence[str] = (), period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute session, station, energy and revenue totals and ratios. `fact` must have one row per session."""
    return measures_from_subtotals(station_subtotals(fact, group_by, period), group_by)


def sessions_year_over_year(
    fact: DataFrame, group_by: Sequence[str] = (), period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the session count and its year-over-year change for every month of the period."""
    monthly_counts = (
        fact.filter(period.contains(col("session_date")))
        .groupBy(*group_by, month_of("session_date").alias("month"))
        .agg(count("*").alias("sessions"))
    )
    densified = densify(monthly_counts, group_by, "month", period.months()).fillna(
        0, "sessions"
    )
    prior_year = lag("sessions", 12).over(
        Window.partitionBy(*group_by).orderBy("month")
    )
    return densified.withColumns(
        {
            "prior_year_sessions": prior_year,
            "yoy_change": ratio(col("sessions") - prior_year, prior_year),
        }
    )


def utilization_measures(
    utilization: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean and peak utilization, and count stations with at least one underutilized day."""
    station_stats = _group_by_station(utilization, group_by).agg(
        count("*").alias("days"),
        F.sum(utilization_basis_points()).alias("points"),
        F.min("utilization_rate").alias("lowest"),
        F.max("utilization_rate").alias("highest"),
    )
    underutilized_id = when(
        col("lowest") < UNDERUTILIZATION_THRESHOLD, col("station_id")
    )
    return station_stats.groupBy(*group_by).agg(
        ratio(F.sum("points"), F.sum("days") * _BASIS_POINTS_PER_UNIT).alias(
            "avg_utilization"
        ),
        F.max("highest").alias("peak_utilization"),
        count("station_id").alias("active_stations"),
        count(underutilized_id).alias("underutilized_stations"),
    )


def registration_measures(
    registrations: DataFrame, group_by: Grouping = ()
) -> DataFrame:
    """Compute total registrations and the battery electric vehicle (BEV) share."""
    total_registrations = null_to_zero(F.sum("registrations"))
    return registrations.groupBy(*group_by).agg(
        total_registrations.alias("total_registrations"),
        ratio(null_to_zero(sum_registrations("BEV")), total_registrations).alias(
            "bev_share"
        ),
    )


def registrations_month_over_month(
    registrations: DataFrame,
    group_by: Sequence[str] = (),
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compute registration measures and the month-over-month change for every month of the period."""
    monthly_measures = registration_measures(registrations, [*group_by, "month"])
    densified = densify(monthly_measures, group_by, "month", period.months()).fillna(
        0, "total_registrations"
    )
    current = col("total_registrations")
    previous = lag(current).over(Window.partitionBy(*group_by).orderBy("month"))
    return densified.withColumn("mom_change", ratio(current - previous, previous))


def city_feed_measures(
    weather: DataFrame, traffic: DataFrame, group_by: Grouping = ()
) -> DataFrame:
    """Compute mean temperature and congestion, each over the days available in its own feed."""
    return (
        union_by_name([weather, traffic])
        .groupBy(*group_by)
        .agg(
            mean("temp_avg_c").alias("avg_temp_c"),
            mean("congestion_index").alias("avg_congestion_index"),
        )
    )


def price_measures(prices: DataFrame, group_by: Grouping = ()) -> DataFrame:
    """Compute the mean wholesale price."""
    return prices.groupBy(*group_by).agg(
        mean("price_eur_per_mwh").alias("avg_price_eur_per_mwh")
    )


def cold_day_measures(
    fact: DataFrame, weather: DataFrame, group_by: Grouping = ()
) -> DataFrame:
    """Count cold city-days and their sessions. `group_by` may reference `city_key` and `date`."""
    demand = fact.groupBy("city_key", col("session_date").alias("date")).count()
    cold_days = weather.filter(col("temp_avg_c") < COLD_THRESHOLD_C).selectExpr(
        "city_key", "date", "true as cold"
    )
    return (
        demand.join(cold_days, ["city_key", "date"], "full")
        .groupBy(*group_by)
        .agg(
            count("cold").alias("cold_days"),
            null_to_zero(F.sum("count")).alias("total_sessions"),
            null_to_zero(F.sum(when(col("cold"), col("count")))).alias(
                "cold_day_sessions"
            ),
        )
    )


def forecast_measures(forecast: DataFrame, group_by: Grouping = ()) -> DataFrame:
    """Count cities with a forecast and compute the exact sum of their one-decimal forecasts."""
    return forecast.groupBy(*group_by).agg(
        count_distinct("city_key").alias("cities"),
        F.sum(col("forecast_sessions").cast("decimal(20,1)"))
        .cast("double")
        .alias("forecast_sessions"),
    )


def candidate_measures(candidates: DataFrame, group_by: Grouping = ()) -> DataFrame:
    """Count demand hotspots and those flagged for expansion."""
    return candidates.groupBy(*group_by).agg(
        count("*").alias("centres"), count_if("expansion_candidate").alias("flagged")
    )
