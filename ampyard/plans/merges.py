"""Incremental merges of station, weather and billing data into the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ampyard.cleaning.feeds import interpolate_temperatures, weather_value_columns
from ampyard.cleaning.sessions import rejection_reason, repair_sessions
from ampyard.cleaning.stations import normalize_stations
from ampyard.operators.copies import deduplicate_keep_earliest, deduplicate_keep_latest
from ampyard.operators.joins import get_matching_history, union_by_name, upsert
from ampyard.plans.zones import Silver
from ampyard.session import materialize
from ampyard.sources.registry import extract_stations, parse_documents
from ampyard.sources.tables import Table
from ampyard.sources.weather_archive import extract_weather

DROPPED_EXPORT_SCHEMA = (
    "session_id string, file_name string, line_no bigint, run_date date, reason string"
)


def merge_stations(
    silver: Silver, documents: DataFrame, cities: DataFrame
) -> DataFrame:
    """Upsert each station from its latest registry document and return all stations with an `action` column.

    Documents older than the stored version are ignored, so dates can be loaded in any order.
    """
    table = silver.stations
    stations = extract_stations(parse_documents(documents), cities)
    updates = normalize_stations(
        deduplicate_keep_latest(stations, ["station_id"], table.version),
        keep=table.version,
    )
    merged = materialize(
        upsert(table.read_with_version(), updates, ["station_id"], table.version)
    )
    table.replace(merged)
    return merged.drop(*table.version)


def merge_weather(silver: Silver, responses: DataFrame) -> DataFrame:
    """Upsert the latest response per city and date, and return all readings with an `action` column.

    Responses older than the stored version are ignored. Interpolated temperatures are reset to null and
    recomputed, because the adjacent readings may have changed.
    """
    table = silver.weather
    merge_keys = ["city_key", "date"]
    updates = deduplicate_keep_latest(
        extract_weather(responses), merge_keys, table.version
    )
    measured_temp = when(~col("was_filled"), col("temp_avg_c"))
    existing = (
        table.read_with_version()
        .withColumn("temp_avg_c", measured_temp)
        .drop("was_filled")
    )
    readings = upsert(
        existing,
        updates.select(*merge_keys, *weather_value_columns(), *table.version),
        merge_keys,
        table.version,
    )
    merged = materialize(interpolate_temperatures(readings))
    table.replace(merged)
    return merged.drop("was_filled", *table.version)


def merge_billing_exports(silver: Silver, records: DataFrame) -> None:
    """Insert new sessions from the ingested billing records into silver; existing rows are never updated.

    Only the earliest record of each session is used. If it is invalid, the session is recorded in
    `dropped_exports` so that a duplicate in a later file is not inserted.
    """
    rejects_table = Table(
        silver.spark, silver.folder, "dropped_exports", DROPPED_EXPORT_SCHEMA
    )
    seen_ids = union_by_name(
        [
            table.read_or_empty().select("session_id")
            for table in (silver.sessions, rejects_table)
        ]
    )
    deduped = materialize(deduplicate_keep_earliest(records, "session_id", "run_date"))
    unmatched = deduped.join(
        get_matching_history(seen_ids, deduped, "session_id"), "session_id", "left_anti"
    )
    new_sessions = materialize(unmatched).withColumn("origin", lit("export"))
    rejects_table.append(
        new_sessions.withColumn("reason", rejection_reason()).dropna(subset="reason")
    )
    silver.sessions.append(
        repair_sessions(
            new_sessions, silver.stations.read(), keep=["run_date", "origin"]
        )
    )
