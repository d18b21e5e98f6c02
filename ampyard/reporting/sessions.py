"""Reports on charging sessions: the network overview and its breakdowns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    sequence,
    struct,
)

from ampyard.functions.dates import REPORTING_PERIOD, Period, month_of
from ampyard.functions.numbers import null_to_zero, ratio, total
from ampyard.operators.gaps import densify
from ampyard.operators.joins import union_by_name
from ampyard.reporting import measures
from ampyard.warehouse.marts import DEMAND_TOTALS, demand_totals

DIMENSIONS = ("region", "city_key", "operator", "charger_class", "payment_method")
PROFILED_MEASURES = ("duration_min", "energy_kwh", "effective_price_eur_per_kwh")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# HyperLogLog with 2^14 registers estimates distinct counts with a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of quantile estimates is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def session_kpis(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Compute session measures for each member of each reporting dimension, and for the whole network."""
    subtotals = measures.station_subtotals(fact, DIMENSIONS, period)
    members = map_from_arrays(lit(list(DIMENSIONS)), array(*DIMENSIONS))
    unpivoted = subtotals.select(explode(members).alias("dimension", "member"), "*")
    overall = measures.measures_from_subtotals(subtotals).withColumn(
        "dimension", lit("all")
    )
    return union_by_name(
        [measures.measures_from_subtotals(unpivoted, ["dimension", "member"]), overall]
    )


def session_breakdown(
    fact: DataFrame,
    group_by: Sequence[str],
    start_date: date | None = None,
    end_date: date | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compute session measures from `start_date` to `end_date` inclusive, grouped by fact columns or `month`."""
    if start_date:
        fact = fact.filter(col("session_date") >= start_date)
    if end_date:
        fact = fact.filter(col("session_date") <= end_date)
    return measures.session_measures(
        fact.withColumn("month", month_of("session_date")), group_by, period
    )


def city_overview(
    cities: DataFrame, fact: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each city's location and session measures for the overview map."""
    city_attributes = cities.select(
        "city_key",
        "city_name",
        "country",
        "latitude",
        "longitude",
        "population_millions",
    )
    city_measures = city_attributes.join(
        measures.session_measures(fact, ["city_key"], period), "city_key", "left"
    )
    return city_measures.fillna(0, ["total_sessions", "active_stations"]).withColumn(
        "sessions_per_million", ratio(col("total_sessions"), col("population_millions"))
    )


def network_daily_trend(sessions: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute network-wide sessions, energy and revenue for each day in the date dimension."""
    daily_totals = sessions.groupBy(col("session_date").alias("date_day")).agg(
        *demand_totals()
    )
    return (
        dim_date.join(daily_totals, "date_day", "left")
        .withColumns({name: null_to_zero(name) for name in DEMAND_TOTALS})
        .withColumnRenamed("sessions_count", "sessions")
    )


def busiest_hours(fact: DataFrame) -> DataFrame:
    """Count sessions by city and start hour, and flag each city's peak hour, breaking ties by earliest hour."""
    hourly_counts = fact.groupBy("city_key", "session_hour").agg(
        count("*").alias("sessions")
    )
    all_hours = sequence(lit(0), lit(23))
    densified = densify(hourly_counts, ["city_key"], "session_hour", all_hours).fillna(
        0, "sessions"
    )
    city_window = Window.partitionBy("city_key")
    return densified.withColumns(
        {
            "share": ratio(col("sessions"), F.sum("sessions").over(city_window)),
            "is_busiest": row_number().over(
                city_window.orderBy(desc("sessions"), "session_hour")
            )
            == 1,
        }
    )


def retail_wholesale_spread(fact: DataFrame) -> DataFrame:
    """Compare retail and energy-weighted wholesale prices per kWh by country, charger class and month."""
    priced_sessions = fact.filter("energy_kwh > 0").dropna(
        subset=["cost_eur", "wholesale_price_eur_per_kwh"]
    )
    energy = total("energy_kwh")
    revenue = F.sum("cost_eur")
    wholesale_cost = F.sum(
        col("wholesale_price_eur_per_kwh").cast("decimal(8,4)") * col("energy_kwh")
    )
    return priced_sessions.groupBy(
        "country_code", "charger_class", month_of("session_date").alias("month")
    ).agg(
        count("*").alias("sessions"),
        energy.alias("total_energy_kwh"),
        ratio(revenue, energy).alias("retail_eur_per_kwh"),
        ratio(wholesale_cost, energy).alias("wholesale_eur_per_kwh"),
        ratio(revenue - wholesale_cost, energy).alias("spread_eur_per_kwh"),
    )


def approx_active_stations(fact: DataFrame) -> DataFrame:
    """Estimate active stations per country and month, merging the monthly HLL sketches for all-time counts."""
    monthly_sketches = fact.groupBy(
        "country_code", month_of("session_date").alias("month")
    ).agg(
        count("*").alias("sessions"),
        hll_sketch_agg("station_id", _HLL_LG_CONFIG_K).alias("stations"),
    )
    with_all_time = monthly_sketches.withColumn(
        "month", explode(array("month", lit(None)))
    )
    return with_all_time.groupBy("country_code", "month").agg(
        F.sum("sessions").alias("sessions"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("active_stations"),
    )


def approx_session_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate percentiles of duration, energy and price per charger class."""

    def profile_column(name: str) -> Column:
        percentiles = percentile_approx(
            col(name).cast("double"), list(QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("measure"), count(name).alias("n"), percentiles.alias("at")
        )

    profiles = fact.groupBy("charger_class").agg(
        array(*map(profile_column, PROFILED_MEASURES)).alias("profiles")
    )
    percentile_cols = (
        col("at")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    non_empty_profiles = profiles.select("charger_class", inline("profiles")).filter(
        "n > 0"
    )
    return non_empty_profiles.select("charger_class", "measure", "n", *percentile_cols)
