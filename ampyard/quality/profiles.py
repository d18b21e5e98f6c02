"""Data profiling reports for diagnosing failed data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ampyard.functions.numbers import null_to_zero, total
from ampyard.operators.joins import union_by_name
from ampyard.sources.raw import TableProvider

# Expected unique key of each raw source.
RAW_KEYS = {
    "charging_sessions_raw": ["session_id"],
    "stations_raw": ["station_id"],
    "cities_raw": ["city_key"],
    "weather_raw": ["city_key", "date"],
    "traffic_raw": ["city_key", "date"],
    "energy_prices_raw": ["country_code", "date"],
    "ev_registrations_raw": ["country_code", "month", "ev_type"],
}


def profile_duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Count duplicate keys, and those whose rows conflict on any column other than `ingested_at`."""
    versions = df.groupBy(*df.drop("ingested_at").columns).count()
    key_stats = versions.groupBy(*key_cols).agg(
        F.sum("count").alias("copies"), (count("*") > 1).alias("conflicting")
    )
    return key_stats.agg(
        null_to_zero(F.sum("copies")).alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if(col("copies") > 1).alias("repeated_keys"),
        count_if("conflicting").alias("conflicting_keys"),
        null_to_zero(F.max("copies")).alias("max_copies"),
    )


def duplicate_key_report(raw: TableProvider) -> DataFrame:
    """Return the duplicate key profile of every raw source."""
    profiles = {
        name: profile_duplicate_keys(raw[name], key_cols)
        for name, key_cols in RAW_KEYS.items()
    }
    return union_by_name(
        [
            profile.select(lit(name).alias("table_name"), "*")
            for name, profile in profiles.items()
        ]
    )


def orphan_sessions(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate sessions and revenue for each station ID with no match in `stations`, including null."""
    station_totals = sessions.groupBy("station_id").agg(
        count("*").alias("sessions"),
        total("cost_eur").alias("total_revenue_eur"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    return station_totals.join(stations, "station_id", "left_anti")
