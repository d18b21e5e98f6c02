"""Flatten weather archive API responses, which contain one array per metric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrays_zip, col, lit, nanvl, posexplode

from ampyard.functions.dates import parse_day
from ampyard.operators.filters import where_parsed

SOURCE = "archive_api"
_DAILY_ARRAY_COLUMNS = (
    "daily.time",
    "daily.temperature_2m_mean",
    "daily.precipitation_sum",
)


def _array_lengths_match() -> Column:
    date_count, temperature_count, precipitation_count = (
        array_size(name) for name in _DAILY_ARRAY_COLUMNS
    )
    return (
        (date_count == temperature_count) & (date_count == precipitation_count)
    ).eqNullSafe(True)


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Return responses with missing or unequal-length arrays, whose readings can't be reliably matched to dates."""
    return responses.filter(~_array_lengths_match())


def extract_weather(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per array position, dropping entries with invalid dates."""
    exploded_df = responses.filter(_array_lengths_match()).select(
        "response_id",
        "city_key",
        "fetched_at",
        posexplode(arrays_zip(*_DAILY_ARRAY_COLUMNS)).alias("index", "entry"),
    )
    readings_df = exploded_df.select(
        "response_id",
        (col("index") + 1).alias("position"),
        "city_key",
        parse_day(col("entry.time")).alias("date"),
        nanvl("entry.temperature_2m_mean", lit(None)).alias("temp_avg_c"),
        nanvl("entry.precipitation_sum", lit(None)).alias("precipitation_mm"),
        lit(SOURCE).alias("source"),
        "fetched_at",
    )
    return where_parsed(readings_df, "date")
