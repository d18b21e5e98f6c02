"""Access the seven cleaned sources and write them with a data quality report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ampyard.cleaning import feeds, sessions
from ampyard.cleaning.sessions import DetailLevel
from ampyard.cleaning.stations import clean_stations
from ampyard.functions.numbers import null_to_zero
from ampyard.session import map_concurrently, materialize, create_single_partition_df
from ampyard.sources.markdown import markdown_table, write_report
from ampyard.sources.raw import RawSources, TableProvider
from ampyard.sources.schemas import CLEAN_SCHEMAS
from ampyard.sources.tables import Table

QUALITY_REPORT_SCHEMA = "section string, metric string, value bigint"

_CLEANERS = {
    "cities": feeds.clean_cities,
    "stations": clean_stations,
    "weather": feeds.clean_weather,
    "traffic": feeds.clean_traffic,
    "energy_prices": feeds.clean_energy_prices,
    "ev_registrations": feeds.clean_ev_registrations,
}


class CleanSources:
    """Provides the cleaned sources by name, as lazy DataFrames over the raw extracts."""

    def __init__(self, raw: TableProvider, detail: DetailLevel = DetailLevel.FULL):
        self._raw, self._detail = raw, detail
        self._cleaned: dict[str, DataFrame] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, source: str, detail: DetailLevel = DetailLevel.FULL
    ) -> "CleanSources":
        return cls(RawSources(spark, source), detail)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cleaned:
            raw = self._raw[f"{name}_raw"]
            if name == "charging_sessions":
                self._cleaned[name] = sessions.clean_sessions(
                    raw, self["stations"], self._detail
                )
            else:
                self._cleaned[name] = _CLEANERS[name](raw)
        return self._cleaned[name]


def cleaned_csv_table(
    spark: SparkSession, folder: str, name: str, gzipped: bool = False
) -> Table:
    """Return the CSV table that stages a cleaned source for the warehouse."""
    return Table(spark, folder, name, CLEAN_SCHEMAS[name], "csv", gzipped=gzipped)


def count_session_fixes(deduplicated: DataFrame) -> DataFrame:
    """Count the rows affected by each fix, given deduplicated sessions with a `copies` count column."""
    has_start_time = col("start_time").isNotNull()
    rows_in = null_to_zero(F.sum("copies"))
    return deduplicated.withColumns(
        sessions.parse_time_columns() | sessions.parse_amount_columns()
    ).agg(
        rows_in.alias("rows_in"),
        (rows_in - F.count("*")).alias("duplicates_removed"),
        count_if(~has_start_time).alias("bad_timestamps"),
        count_if(has_start_time & (col("cost_eur") < 0)).alias("sign_errors"),
        count_if(has_start_time & col("energy_kwh").isNull()).alias("missing_energy"),
        count_if(has_start_time & (col("duration_min") <= 0)).alias("bad_durations"),
        count_if(has_start_time & col("duration_min").isNull()).alias("null_durations"),
    )


def _write_stations(
    extract: DataFrame, stations: DataFrame, target: Table
) -> dict[str, int]:
    rows_in = extract.count()
    rows_out = target.replace(stations)
    return {
        "rows_in": rows_in,
        "duplicates_removed": rows_in - rows_out,
        "cities": stations.select("city_key").distinct().count(),
        "rows_out": rows_out,
    }


def _write_sessions(
    extract: DataFrame, stations: DataFrame, target: Table
) -> dict[str, int]:
    deduplicated = materialize(
        sessions.deduplicate_session_history(extract, count_as="copies")
    )
    rows_out = target.replace(sessions.repair_sessions(deduplicated, stations))
    return {**count_session_fixes(deduplicated).first().asDict(), "rows_out": rows_out}


def _write_feed(extract: DataFrame, target: Table) -> dict[str, int]:
    metrics = {"rows_in": extract.count()}
    if target.name == "weather":
        metrics["missing_temperatures"] = (
            feeds.parse_weather_readings(extract).filter("temp_avg_c is null").count()
        )
    return {**metrics, "rows_out": target.replace(_CLEANERS[target.name](extract))}


def _quarantine_malformed_lines(
    raw: RawSources, name: str, output_dir: str
) -> dict[str, int]:
    """Write the malformed lines of a CSV extract and return their count, if there are any."""
    if (lines := raw.malformed_lines(f"{name}_raw")) is None:
        return {}
    count = Table.like(lines, f"{output_dir}/malformed_lines", name, "json").replace(
        lines
    )
    return {"malformed_lines": count} if count else {}


def write_clean_sources(
    spark: SparkSession, raw: RawSources, output_dir: str, gzipped: bool = False
) -> DataFrame:
    """Write the seven cleaned sources as CSV and report the number of rows affected by each fix.

    Stations are cleaned first because session cleaning depends on their rated power.
    """
    stations = materialize(clean_stations(raw["stations_raw"]))

    def write_source(name: str) -> dict[str, int]:
        extract = raw[f"{name}_raw"]
        target = cleaned_csv_table(spark, output_dir, name, gzipped)
        if name == "charging_sessions":
            return _write_sessions(extract, stations, target)
        if name == "stations":
            return _write_stations(extract, stations, target)
        return _write_feed(extract, target)

    source_metrics = map_concurrently(
        spark,
        lambda name: _quarantine_malformed_lines(raw, name, output_dir)
        | write_source(name),
        CLEAN_SCHEMAS,
    )
    rows = [
        (name, *metric)
        for name, metrics in source_metrics.items()
        for metric in metrics.items()
    ]
    report = create_single_partition_df(spark, rows, QUALITY_REPORT_SCHEMA)
    Table.like(report, output_dir, "data_quality_report", "csv").replace(report)
    sections = {
        name: markdown_table(["Metric", "Rows"], metrics.items())
        for name, metrics in source_metrics.items()
    }
    write_report(spark, output_dir, "data_quality_report", "Data quality", sections)
    return report
