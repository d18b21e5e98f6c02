"""Clean the station dumps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ampyard.functions.numbers import to_decimal
from ampyard.functions.text import canonical_label, trim_label
from ampyard.operators.copies import deduplicate_keep_earliest

# Canonical spellings of the common connector standards.
CONNECTOR_TYPES = ("Type 2", "CCS", "CHAdeMO")


def normalize_stations(stations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize labels and cast column types for station rows from the dumps or the registry."""
    return stations.select(
        "station_id",
        "station_name",
        "city_key",
        trim_label("operator").alias("operator"),
        to_decimal("latitude", 9, 5).alias("latitude"),
        to_decimal("longitude", 9, 5).alias("longitude"),
        "num_connectors",
        canonical_label("connector_type", CONNECTOR_TYPES).alias("connector_type"),
        to_decimal("power_kw", 10, 0).try_cast("int").alias("power_kw"),
        col("source").alias("data_source"),
        *keep,
    )


def clean_stations(raw: DataFrame) -> DataFrame:
    """Keep the earliest ingested row for each station and normalize it."""
    return normalize_stations(
        deduplicate_keep_earliest(raw, "station_id", "ingested_at")
    )
