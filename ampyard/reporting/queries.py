"""Entry points that compute reports from a directory of raw extracts or a built warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ampyard.cleaning.sessions import DetailLevel
from ampyard.functions.dates import reporting_period
from ampyard.reporting import context, measures, sessions, utilization
from ampyard.session import materialize
from ampyard.sources.results import ResultStore
from ampyard.sources.tables import materialize_table
from ampyard.warehouse.models import load_models


def _load_session_fact(
    spark: SparkSession, source: str, detail: DetailLevel
) -> DataFrame:
    return load_models(spark, source, "fct_charging_sessions", detail=detail)[0]


def _load_station_utilization(spark: SparkSession, source: str) -> DataFrame:
    return load_models(spark, source, "station_utilization", detail=DetailLevel.TIMES)[
        0
    ]


def session_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Report session, energy, revenue and station measures, overall and by each reporting dimension."""
    return sessions.session_kpis(
        _load_session_fact(spark, source, DetailLevel.FULL), reporting_period(spark)
    )


def session_breakdown(
    spark: SparkSession,
    source: str,
    by: str = "region,charger_class,month",
    where: str = "true",
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Report session measures by any fact columns or by month, with an optional filter and date range."""
    fact = _load_session_fact(spark, source, DetailLevel.FULL).filter(where)
    group_by = by.replace(",", " ").split()
    return sessions.session_breakdown(
        fact, group_by, first, last, reporting_period(spark)
    )


def city_overview(spark: SparkSession, source: str) -> DataFrame:
    """Report each city's location, session measures and sessions per million inhabitants."""
    cities, fact = load_models(
        spark, source, "dim_city", "fct_charging_sessions", detail=DetailLevel.AMOUNTS
    )
    return sessions.city_overview(cities, fact, reporting_period(spark))


def sessions_year_over_year(spark: SparkSession, source: str) -> DataFrame:
    """Report each city's monthly session count and year-over-year change."""
    fact = _load_session_fact(spark, source, DetailLevel.TIMES)
    return measures.sessions_year_over_year(fact, ["city_key"], reporting_period(spark))


def network_daily_trend(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the date dimension and report network-wide demand for each date in it."""
    cleaned, dim_date = load_models(
        spark, source, "stg_charging_sessions", "dim_date", detail=DetailLevel.AMOUNTS
    )
    return sessions.network_daily_trend(
        cleaned, materialize_table(dim_date, output, "dim_date")
    )


def busiest_hours(spark: SparkSession, source: str) -> DataFrame:
    """Report session counts by city and start hour, flagging each city's peak hour."""
    return sessions.busiest_hours(_load_session_fact(spark, source, DetailLevel.TIMES))


def retail_wholesale_spread(spark: SparkSession, source: str) -> DataFrame:
    """Report the spread between retail and wholesale prices per country, charger class and month."""
    return sessions.retail_wholesale_spread(
        _load_session_fact(spark, source, DetailLevel.AMOUNTS)
    )


def approx_active_stations(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly and all-time active station counts per country."""
    return sessions.approx_active_stations(
        _load_session_fact(spark, source, DetailLevel.TIMES)
    )


def approx_session_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of duration, energy and price per charger class."""
    return sessions.approx_session_percentiles(
        _load_session_fact(spark, source, DetailLevel.AMOUNTS)
    )


def station_demand_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report each station's location, total sessions and mean utilization."""
    stations, station_days = load_models(
        spark, source, "dim_station", "station_utilization", detail=DetailLevel.TIMES
    )
    return utilization.station_demand_summary(stations, station_days)


def utilization_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Report mean and peak utilization and the number of underutilized stations per city and month."""
    return utilization.utilization_kpis(_load_station_utilization(spark, source))


def utilization_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Rank cities by mean daily station utilization."""
    return utilization.utilization_by_city(_load_station_utilization(spark, source))


def underutilized_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank all stations with mean utilization below 20%, lowest first."""
    return utilization.underutilized_leaderboard(station_demand_summary(spark, source))


def utilization_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Report utilization as a station-by-day matrix, one month per row."""
    return utilization.utilization_heatmap(_load_station_utilization(spark, source))


def utilization_anomalies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save station-days whose utilization is more than 2.5 standard deviations from the station's mean."""
    anomalies = utilization.utilization_anomalies(
        _load_station_utilization(spark, source)
    )
    return ResultStore(spark, output).save("utilization_anomalies", anomalies)


def anomaly_overlay(spark: SparkSession, source: str) -> DataFrame:
    """Report each city's daily utilization alongside that day's anomalies."""
    return utilization.anomaly_overlay(_load_station_utilization(spark, source))


def session_context_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each session with daily temperature and congestion, using defaults for missing readings."""
    model_names = ("fct_charging_sessions", "fct_weather_daily", "fct_traffic_daily")
    return context.enrich_sessions_with_context(
        *load_models(spark, source, *model_names, detail=DetailLevel.TIMES)
    )


def city_context_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Report mean temperature, congestion and wholesale price for every city and month."""
    model_names = (
        "dim_city",
        "fct_weather_daily",
        "fct_traffic_daily",
        "fct_energy_prices",
    )
    return context.city_context_kpis(
        *load_models(spark, source, *model_names), reporting_period(spark)
    )


def cold_day_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Report each city's sessions on days colder than 5 degrees Celsius."""
    model_names = ("dim_city", "fct_charging_sessions", "fct_weather_daily")
    return context.cold_day_sessions(
        *load_models(spark, source, *model_names, detail=DetailLevel.TIMES)
    )


def demand_by_conditions(spark: SparkSession, source: str) -> DataFrame:
    """Report daily sessions by temperature bin and by congestion bin, relative to each city's average."""
    (demand,) = load_models(
        spark, source, "city_daily_demand", detail=DetailLevel.TIMES
    )
    return context.demand_by_conditions(demand)


def energy_price_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report the wholesale price mean, range and peak date per country and month."""
    return context.energy_price_trend(*load_models(spark, source, "fct_energy_prices"))


def registration_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Report registrations, BEV share and month-over-month change for every country and month."""
    (registrations,) = load_models(spark, source, "fct_ev_registrations")
    return measures.registrations_month_over_month(
        registrations, ["country_code"], reporting_period(spark)
    )


def registrations_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Report vehicle registrations per region and month."""
    return context.registrations_by_region(
        *load_models(spark, source, "fct_ev_registrations", "dim_city")
    )
