"""Clean the context feeds: cities, weather, traffic, wholesale prices and vehicle registrations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from ampyard.functions.dates import parse_day, parse_month
from ampyard.functions.numbers import to_decimal
from ampyard.operators.filters import where_parsed
from ampyard.operators.gaps import interpolate, previous_non_null


def _deduplicate_daily_feed(
    raw: DataFrame, series_key: str, *value_columns: Column
) -> DataFrame:
    """Return one row per series key and valid date. Duplicates in a feed are always identical."""
    typed = raw.select(series_key, parse_day(col("date")).alias("date"), *value_columns)
    return where_parsed(typed, "date").dropDuplicates([series_key, "date"])


def clean_cities(raw: DataFrame) -> DataFrame:
    """Cast coordinates and population in the manually maintained city list to decimals."""
    return raw.withColumns(
        {
            "latitude": to_decimal("latitude", 9, 5),
            "longitude": to_decimal("longitude", 9, 5),
            "population_millions": to_decimal("population_millions", 6, 2),
        }
    )


def clean_traffic(raw: DataFrame) -> DataFrame:
    """Return one congestion reading per city and day."""
    return _deduplicate_daily_feed(
        raw, "city_key", to_decimal("congestion_index", 6, 1).alias("congestion_index")
    )


def clean_energy_prices(raw: DataFrame) -> DataFrame:
    """Return one wholesale price per country and day."""
    return _deduplicate_daily_feed(
        raw,
        "country_code",
        to_decimal("price_eur_per_mwh", 8, 2).alias("price_eur_per_mwh"),
    )


def clean_ev_registrations(raw: DataFrame) -> DataFrame:
    """Parse `month` to its first day, dropping invalid rows. Duplicate keys are supplements and are kept."""
    return raw.withColumn("month", parse_month(col("month"))).filter(
        col("month").isNotNull()
    )


def weather_value_columns() -> list[Column]:
    """Return the weather value columns cast to their cleaned types."""
    return [
        to_decimal("temp_avg_c", 5, 1).alias("temp_avg_c"),
        to_decimal("precipitation_mm", 6, 1).alias("precipitation_mm"),
        col("source").alias("data_source"),
    ]


def parse_weather_readings(raw: DataFrame) -> DataFrame:
    """Return one typed reading per city and day, leaving missing temperatures null."""
    return _deduplicate_daily_feed(raw, "city_key", *weather_value_columns())


def interpolate_temperatures(readings: DataFrame) -> DataFrame:
    """Interpolate missing temperatures per city and flag the imputed rows with `was_filled`."""
    flagged = readings.withColumn("was_filled", isnull("temp_avg_c"))
    filled = interpolate(flagged, "temp_avg_c", "city_key", "date")
    return filled.withColumn("was_filled", col("was_filled") & isnotnull("temp_avg_c"))


def forward_fill_temperatures(readings: DataFrame) -> DataFrame:
    """Forward-fill missing temperatures, so data for later days never changes an earlier row."""
    fill_value = when(
        isnull("temp_avg_c"), previous_non_null("temp_avg_c", "city_key", "date")
    )
    updates = {
        "temp_avg_c": coalesce("temp_avg_c", "supplied"),
        "was_filled": isnotnull("supplied"),
    }
    return (
        readings.withColumn("supplied", fill_value)
        .withColumns(updates)
        .drop("supplied")
    )


def clean_weather(raw: DataFrame) -> DataFrame:
    """Return one typed reading per city and day, with missing temperatures interpolated."""
    return interpolate(parse_weather_readings(raw), "temp_avg_c", "city_key", "date")
