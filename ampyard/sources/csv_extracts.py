"""CSV extract readers that prevent an unclosed quote from corrupting subsequent records."""

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    raise_error,
    regexp_count,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from ampyard.sources.schemas import as_struct
from ampyard.sources.tables import READ_OPTIONS

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_FIELD_OPTIONS = {name: READ_OPTIONS["csv"][name] for name in ("escape", "nullValue")}


def _cast_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, IntegralType):
        # Tools that store nullable integers as floats write them as, for example, 22.0.
        raw_value = regexp_replace(raw_value, r"\.0*\z", "")
    return raw_value.try_cast(field.dataType).alias(field.name)


def _apply_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in `schema`. Values that cannot be cast become null.

    If the extract has no `ingested_at` column, it defaults to the file modification time.
    """
    if "ingested_at" not in df.columns:
        df = df.withColumn("ingested_at", col("_metadata.file_modification_time"))
    return df.select(*map(_cast_field, as_struct(schema)))


class SingleLineCsvExtract:
    """A CSV extract with one record per line, so large files can be split across tasks.

    Column names come from the header, which must be the same in all files. Blank lines are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        lines = (
            spark.read.text(path)
            .select("value", "_metadata")
            .filter(trim("value") != "")
        )
        header = (lines.select("value").first() or [""])[0]
        self._names = next(csv.reader([header]))
        self._lines = lines.filter(col("value") != header)
        self._is_record = col("value").rlike(
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{max(len(self._names) - 1, 0)}}}\z"
        )

    def records(self, schema: str) -> DataFrame:
        """Parse the well-formed lines into the columns and types of `schema`."""
        column_names = self._names or as_struct(schema).names
        header_pattern = rf'\A(?:"?(?:{"|".join(map(re.escape, column_names))})"?(?:,|\z)){{{len(column_names)}}}'
        error_message = concat(
            lit("The columns are in another order in "), "_metadata.file_path"
        )
        line = when(
            col("value").rlike(header_pattern), raise_error(error_message)
        ).otherwise(col("value"))
        csv_schema = ", ".join(
            f"field_{index} string" for index in range(len(column_names))
        )
        parsed = self._lines.filter(self._is_record).withColumn(
            "value", from_csv(line, csv_schema, _FIELD_OPTIONS)
        )
        fields = (
            col(f"value.field_{index}").alias(name)
            for index, name in enumerate(column_names)
        )
        return _apply_schema(parsed.select(*fields, "_metadata"), schema)

    def malformed_lines(self) -> DataFrame:
        """`file_name` and `line` of the lines with an unclosed quote or with too few or too many fields."""
        return self._lines.filter(~self._is_record).select(
            "_metadata.file_name", col("value").alias("line")
        )


def read_multi_line_extract(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an extract whose values may span lines, using one task per file.

    An unclosed quote raises an error, because the end of that record cannot be determined.
    """
    quote_counts = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(regexp_count("value", lit('"'))))
    )
    if unbalanced_file := quote_counts.filter(quote_counts[1] % 2 == 1).first():
        raise ValueError(f"{unbalanced_file.file_path} has an unclosed quote.")
    strict_options = READ_OPTIONS["csv"] | {"unescapedQuoteHandling": "RAISE_ERROR"}
    return _apply_schema(spark.read.options(**strict_options).csv(path), schema)
