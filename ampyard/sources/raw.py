"""Reader for a directory of raw extracts."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ampyard.sources import billing, files
from ampyard.sources.csv_extracts import SingleLineCsvExtract, read_multi_line_extract
from ampyard.sources.schemas import RAW_SCHEMAS
from ampyard.sources.tables import READ_OPTIONS

# Extracts whose values may contain line breaks: station names and JSON bodies.
MULTI_LINE_SOURCES = ("stations_raw", "poi_documents")


class TableProvider(Protocol):
    """Any object that looks up DataFrames by name, such as a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class RawSources:
    """Reads the extracts in a directory, each a file or subdirectory named `<name>.parquet`, `.csv` or `.json`.

    Billing files may instead be stored in their original form under a `billing_exports` directory.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.folder = source_dir.rstrip("/")

    def locate(self, name: str) -> tuple[str, str]:
        """Return the path and file format of an extract."""
        for file_format in ("parquet", "csv", "json"):
            path = f"{self.folder}/{name}.{file_format}"
            if files.exists(self.spark, path):
                return path, file_format
        raise FileNotFoundError(
            f"{self.folder} has no {name}.parquet, {name}.csv or {name}.json"
        )

    def __getitem__(self, name: str) -> DataFrame:
        landing_dir = f"{self.folder}/billing_exports"
        if name == "billing_export_lines" and files.exists(self.spark, landing_dir):
            return billing.read_lines(self.spark, landing_dir)
        path, file_format = self.locate(name)
        if file_format != "csv":
            return (
                self.spark.read.schema(RAW_SCHEMAS[name])
                .options(**READ_OPTIONS[file_format])
                .load(path, file_format)
            )
        if name in MULTI_LINE_SOURCES:
            return read_multi_line_extract(self.spark, path, RAW_SCHEMAS[name])
        return SingleLineCsvExtract(self.spark, path).records(RAW_SCHEMAS[name])

    def malformed_lines(self, name: str) -> DataFrame | None:
        """Return an extract's malformed lines, or None if its reader raises an error on malformed input."""
        path, file_format = self.locate(name)
        if file_format != "csv" or name in MULTI_LINE_SOURCES:
            return None
        return SingleLineCsvExtract(self.spark, path).malformed_lines()
