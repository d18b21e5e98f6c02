"""Station utilization reports built from the station-day mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    last_day,
    lit,
    map_from_entries,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from ampyard.functions.dates import month_of
from ampyard.operators.ranking import with_position
from ampyard.reporting import measures

ANOMALY_Z_THRESHOLD = 2.5


def station_demand_summary(stations: DataFrame, utilization: DataFrame) -> DataFrame:
    """Return every station with its total sessions and mean utilization, both 0 if it was never used."""
    demand = utilization.groupBy("station_id").agg(
        F.sum("sessions_count").alias("total_sessions"),
        measures.mean_utilization().alias("avg_utilization"),
    )
    station_attributes = stations.select(
        "station_id",
        "city_key",
        "city_name",
        "station_name",
        "operator",
        "latitude",
        "longitude",
        "power_kw",
        "num_connectors",
    )
    return station_attributes.join(demand, "station_id", "left").fillna(
        0, ["total_sessions", "avg_utilization"]
    )


def utilization_kpis(utilization: DataFrame) -> DataFrame:
    """Aggregate the utilization measures by city and month."""
    with_month = utilization.withColumn("month", month_of("session_date"))
    return measures.utilization_measures(with_month, ["city_key", "month"])


def city_utilization(utilization: DataFrame) -> DataFrame:
    """Compute each city's mean utilization across its station-days."""
    return (
        utilization.dropna(subset="city_key")
        .groupBy("city_key", "city_name")
        .agg(
            count("*").alias("station_days"),
            measures.mean_utilization().alias("avg_utilization"),
        )
    )


def utilization_by_city(utilization: DataFrame) -> DataFrame:
    """Rank cities by mean utilization, highest first."""
    return with_position(
        city_utilization(utilization), [desc("avg_utilization"), "city_key"]
    )


def underutilized_leaderboard(summary: DataFrame) -> DataFrame:
    """Rank the underutilized stations in `station_demand_summary` overall and per city, least used first."""
    underutilized = summary.filter(
        col("avg_utilization") < measures.UNDERUTILIZATION_THRESHOLD
    ).select(
        "station_id", "station_name", "city_key", "total_sessions", "avg_utilization"
    )
    ranked = with_position(underutilized, ["avg_utilization", "station_id"])
    return with_position(ranked, ["position"], "city_position", within=["city_key"])


def utilization_heatmap(utilization: DataFrame) -> DataFrame:
    """Return one row per station and month with an array of daily rates, using 0 for days without sessions."""
    rates_by_date = map_from_entries(
        collect_list(struct("session_date", "utilization_rate"))
    )
    station_months = (
        utilization.dropna(subset="station_id")
        .groupBy("station_id", month_of("session_date").alias("month"), "city_key")
        .agg(rates_by_date.alias("rates"))
    )
    days = sequence("month", last_day("month"))
    daily_rates = transform(
        days, lambda day: coalesce(try_element_at("rates", day), lit(0.0))
    )
    return station_months.withColumns(
        {"active_days": size("rates"), "daily_utilization": daily_rates}
    ).drop("rates")


def with_z_scores(utilization: DataFrame) -> DataFrame:
    """Add each day's utilization z-score within its station, using the population standard deviation.

    The sums use integer basis points, so a constant station has exactly zero variance and rounding cannot
    push a borderline day over the threshold. Each window partition holds one row per day for one station.
    """
    station_window = Window.partitionBy("station_id")
    basis_points = measures.utilization_basis_points()
    aggregates = {
        "days": count("*"),
        "level": F.sum(basis_points),
        "squares": F.sum(basis_points * basis_points),
    }
    num_days, total, sum_of_squares = map(col, aggregates)
    scaled_variance = num_days * sum_of_squares - total * total
    z_score = when(
        scaled_variance > 0, (num_days * basis_points - total) / sqrt(scaled_variance)
    ).otherwise(0.0)
    with_stats = utilization.withColumns(
        {name: agg.over(station_window) for name, agg in aggregates.items()}
    )
    return with_stats.withColumn("z_utilization", z_score).drop(*aggregates)


def _is_anomaly() -> Column:
    return F.abs("z_utilization") > ANOMALY_Z_THRESHOLD


def utilization_anomalies(utilization: DataFrame) -> DataFrame:
    """Return the station-days whose absolute z-score exceeds the threshold, highest z-score first."""
    return (
        with_z_scores(utilization)
        .filter(_is_anomaly())
        .select(
            "station_id",
            "city_name",
            "session_date",
            "utilization_rate",
            "z_utilization",
        )
        .orderBy(desc("z_utilization"), "station_id", "session_date")
    )


def anomaly_overlay(utilization: DataFrame) -> DataFrame:
    """Return each city's daily utilization with the number of anomalies and their maximum absolute z-score."""
    return (
        with_z_scores(utilization)
        .groupBy("city_key", "session_date")
        .agg(
            count("*").alias("stations"),
            measures.mean_utilization().alias("avg_utilization"),
            count_if(_is_anomaly()).alias("anomalies"),
            F.max(when(_is_anomaly(), F.abs("z_utilization"))).alias("max_abs_z"),
        )
    )
