"""Entry points that clean a folder of raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from ampyard.cleaning import defects, feeds, sessions
from ampyard.cleaning.sessions import DetailLevel
from ampyard.cleaning.sources import CleanSources, write_clean_sources
from ampyard.session import materialize, resolve_output_dir
from ampyard.sources.raw import RawSources
from ampyard.sources.tables import materialize_table


def clean_all_sources(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all seven cleaned sources as CSV and count the rows affected by each fix."""
    return write_clean_sources(
        spark, RawSources(spark, source), resolve_output_dir(spark, output)
    )


def clean_stations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one row per station, with normalized labels and typed coordinates."""
    return materialize_table(
        CleanSources.over(spark, source)["stations"], output, "stations"
    )


def clean_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one cleaned row per valid session, partitioned by session date."""
    cleaned = CleanSources.over(spark, source)["charging_sessions"]
    return materialize_table(
        cleaned, output, "charging_sessions", partition_by="session_date"
    )


def clean_weather(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one reading per city and day, with missing temperatures interpolated."""
    return materialize_table(
        CleanSources.over(spark, source)["weather"], output, "weather"
    )


def rejected_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine every billing record dropped during cleaning, with its rejection reason."""
    rejected = sessions.rejected_sessions(
        RawSources(spark, source)["charging_sessions_raw"]
    )
    return materialize_table(rejected, output, "quarantined_sessions")


def weather_forward_fill(spark: SparkSession, source: str) -> DataFrame:
    """Return daily weather with missing temperatures forward-filled."""
    return feeds.forward_fill_temperatures(
        feeds.parse_weather_readings(RawSources(spark, source)["weather_raw"])
    )


def number_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Assign consecutive serial numbers to all cleaned sessions, ordered by start time."""
    return sessions.number_sessions(
        CleanSources.over(spark, source, DetailLevel.TIMES)["charging_sessions"]
    )


def inject_session_defects(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a billing file with injected defects and return the sessions with their defect flags."""
    corrupted = materialize(
        defects.add_session_defects(
            CleanSources.over(spark, source)["charging_sessions"], seed
        )
    )
    materialize_table(
        defects.to_raw_format(corrupted), output, "spoiled_sessions", "csv"
    )
    return corrupted.select(
        "session_id",
        "start_time",
        "energy_kwh",
        "cost_eur",
        "payment_method",
        *defects.SESSION_DEFECTS
    )


def inject_station_defects(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a station dump with injected defects and return the stations with their defect flags."""
    corrupted = materialize(
        defects.add_station_defects(CleanSources.over(spark, source)["stations"], seed)
    )
    materialize_table(
        defects.to_raw_format(corrupted), output, "spoiled_stations", "csv"
    )
    return corrupted.select("station_id", "connector_type", *defects.STATION_DEFECTS)
