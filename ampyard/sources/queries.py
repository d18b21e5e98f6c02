"""Entry points that turn the three external feeds into flat extracts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ampyard.session import resolve_output_dir
from ampyard.sources import billing, registry, weather_archive
from ampyard.sources.raw import RawSources
from ampyard.sources.tables import Table, materialize_table

logger = logging.getLogger(__name__)


def _quarantine_records(df: DataFrame, output_dir: str, name: str) -> None:
    table = Table.like(df, output_dir, name, "json")
    logger.info("Set %d unusable deliveries aside in %s", table.replace(df), table.path)


def extract_stations_from_poi(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the station registry's documents into a CSV extract and quarantine the invalid ones."""
    raw_sources = RawSources(spark, source)
    output = resolve_output_dir(spark, output)
    documents = registry.parse_documents(raw_sources["poi_documents"])
    _quarantine_records(
        registry.unusable_documents(documents), output, "unusable_documents"
    )
    return materialize_table(
        registry.extract_stations(documents, raw_sources["cities_raw"]),
        output,
        "station_extract",
        "csv",
    )


def extract_weather_from_responses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the weather archive's responses into a CSV extract and quarantine the invalid ones."""
    responses = RawSources(spark, source)["weather_responses"]
    output = resolve_output_dir(spark, output)
    _quarantine_records(
        weather_archive.unusable_responses(responses), output, "unusable_responses"
    )
    return materialize_table(
        weather_archive.extract_weather(responses), output, "weather_extract", "csv"
    )


def land_billing_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Land the daily billing records partitioned by run date, writing rejected lines to a separate table."""
    lines = RawSources(spark, source)["billing_export_lines"]
    return billing.land_records(lines, resolve_output_dir(spark, output))


def rejected_billing_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the rejected lines of the daily billing files with their rejection reasons."""
    return billing.get_rejected_lines(RawSources(spark, source)["billing_export_lines"])
