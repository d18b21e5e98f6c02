"""Ingestion of the operators' daily billing files, `<feed>/<yyyy-MM-dd>_sessions.csv`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
    url_decode,
    when,
)

from ampyard.functions.dates import parse_day
from ampyard.operators.ranking import with_position
from ampyard.sources.schemas import BILLING_RECORD_SCHEMA, as_struct
from ampyard.sources.tables import Table, collect_distinct_dates

BRONZE_RECORD_SCHEMA = (
    f"file_name string, line_no bigint, run_date date, {BILLING_RECORD_SCHEMA}"
)
REJECTED_LINE_SCHEMA = (
    "file_name string, line_no bigint, run_date date, line string, problem string"
)

# Spark's CSV parser accepts unescaped quotes and numbers such as 1e5 or NaN, so lines are validated first.
_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DECIMAL_PATTERN = r"(?:[+-]?(?:\d+\.?\d*|\.\d+))?+"
_NUMERIC_FIELD_PATTERN = rf'(?:"{_DECIMAL_PATTERN}"|{_DECIMAL_PATTERN})'
_MISSING_SESSION_ID_PATTERN = r'\A(?:"")?,'
_CSV_LINE_PATTERN = rf"\A{_TEXT_FIELD_PATTERN}(?:,{_TEXT_FIELD_PATTERN})*+\z"
_NINE_FIELDS_PATTERN = rf"\A{_TEXT_FIELD_PATTERN}(?:,{_TEXT_FIELD_PATTERN}){{8}}\z"
_RECORD_PATTERN = rf"\A(?:{_TEXT_FIELD_PATTERN},){{4}}(?:{_NUMERIC_FIELD_PATTERN},){{3}}{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN}\z"


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all files under `landing_dir` as (file_name, line_no, line). Large files are split across tasks."""
    encoded_file_name = regexp_replace(
        substring_index("_metadata.file_path", "/", -2), r"\+", "%2B"
    )
    lines = spark.read.text(landing_dir, recursiveFileLookup=True).select(
        url_decode(encoded_file_name).alias("file_name"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("order_in_block"),
        col("value").alias("line"),
    )
    numbered_lines = with_position(
        lines, ["block", "order_in_block"], "line_no", within=["path"]
    )
    return numbered_lines.select("file_name", "line_no", "line")


def parse_delivery_date() -> Column:
    """Parse the date prefix of the file name, whether or not the upload is complete."""
    return parse_day(substring_index("file_name", "/", -1).substr(1, 10))


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    is_complete = col("file_name").rlike(r"(?:\A|/)[^/]{10}_sessions\.csv\z")
    return (
        lines.filter(is_complete)
        .withColumn("run_date", parse_delivery_date())
        .filter(col("run_date").isNotNull())
    )


def _is_record() -> Column:
    return col("line").rlike(_RECORD_PATTERN) & ~col("line").rlike(
        _MISSING_SESSION_ID_PATTERN
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse the well-formed records of fully uploaded files into typed columns, without cleaning them."""
    record = from_csv("line", lit(BILLING_RECORD_SCHEMA), {"escape": '"'})
    valid_lines = (
        _filter_data_lines(lines)
        .filter((col("line_no") != 1) & _is_record())
        .withColumn("record", record)
    )
    fields = (f"record.{name}" for name in as_struct(BILLING_RECORD_SCHEMA).names)
    return valid_lines.select("file_name", "line_no", "run_date", *fields)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid non-header lines of fully uploaded files, with the rejection reason in `problem`."""
    line = col("line")
    rejection_reason = (
        when(~line.rlike(_CSV_LINE_PATTERN), "bad_quoting")
        .when(~line.rlike(_NINE_FIELDS_PATTERN), "wrong_field_count")
        .when(line.rlike(_MISSING_SESSION_ID_PATTERN), "no_session_id")
        .otherwise("bad_number")
    )
    rejected_lines = _filter_data_lines(lines).filter(
        (col("line_no") != 1) & ~_is_record()
    )
    return rejected_lines.select(
        "file_name", "line_no", "run_date", "line", rejection_reason.alias("problem")
    )


def land_records(lines: DataFrame, bronze_dir: str) -> DataFrame:
    """Write valid records and rejected lines partitioned by run date, and return the newly landed records.

    Partitions for the delivered dates are overwritten, even if they end up empty. Other partitions are unchanged.
    """
    spark = lines.sparkSession
    records_table = Table(
        spark,
        bronze_dir,
        "billing_records",
        BRONZE_RECORD_SCHEMA,
        "json",
        "run_date",
        gzipped=True,
    )
    rejects_table = Table(
        spark, bronze_dir, "billing_rejects", REJECTED_LINE_SCHEMA, "json", "run_date"
    )
    run_dates = collect_distinct_dates(
        _filter_data_lines(lines.select("file_name").distinct()), "run_date"
    )
    for table, df in (
        (records_table, parse_valid_records(lines)),
        (rejects_table, get_rejected_lines(lines)),
    ):
        dates_to_clear = (
            set(run_dates).difference(collect_distinct_dates(df, "run_date"))
            if table.exists()
            else ()
        )
        table.replace_partitions(df, dates_to_clear)
    return records_table.read_partitions(run_dates)
