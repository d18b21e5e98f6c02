"""Test helpers for building small DataFrames, comparing tables and locating sample data."""

import json
import math
import os
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ampyard.definitions import build_definition_sql
from ampyard.session import build_session, map_concurrently, create_single_partition_df
from ampyard.sources.schemas import RAW_SCHEMAS, as_struct


def start_session(base_dir: Path) -> SparkSession:
    """Start a local SparkSession that stores its files in `base_dir` and retries failed tasks like a cluster."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    spark = build_session("local[*,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from rows keyed by column name, filling missing columns with null."""
    return create_single_partition_df(
        spark,
        ([row.get(name) for name in as_struct(schema).names] for row in rows),
        schema,
    )


def write_extracts(
    spark: SparkSession, output_dir: Path, tables: Mapping[str, Iterable[Mapping]]
) -> str:
    """Write all ten raw extracts as Parquet. Extracts missing from `tables` are written empty."""
    extracts = {
        name: create_df(spark, schema, tables.get(name, []))
        for name, schema in RAW_SCHEMAS.items()
    }
    map_concurrently(
        spark,
        lambda name: extracts[name].write.parquet(f"{output_dir}/{name}.parquet"),
        extracts,
    )
    return str(output_dir)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(
    target: object, attribute: str, when: Callable[..., object] = lambda *_: True
):
    """Return a patch that makes `attribute` of `target` raise SimulatedCrash if the call arguments satisfy `when`."""
    original = getattr(target, attribute)

    def call_or_raise(*args):
        if when(*args):
            raise SimulatedCrash(attribute)
        return original(*args)

    return mock.patch.object(target, attribute, call_or_raise)


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the raw tables in `source_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = f"{source_dir}/{name}.parquet"
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"create view {name} as select * from read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(statement))


def run_reference_query(name: str, source_dir: str) -> pa.Table:
    """Run the SQL definition of result `name` against the raw tables in `source_dir`."""
    return run_sql(build_definition_sql(name), source_dir)


def read_part_files(table_dir: Path) -> str:
    """Concatenate the contents of a table's part files in file name order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(table_dir.glob("part-*"))
    )


def read_json_output(output_dir: Path) -> dict:
    return json.loads(read_part_files(output_dir))


def list_data_files(base_dir: Path) -> set[str]:
    """Recursively list the data files under `base_dir`. File names are unique to each write."""
    return {str(path.relative_to(base_dir)) for path in base_dir.rglob("part-*")}


def _sort_key(value: object) -> str:
    if isinstance(value, list | tuple):
        return "|".join(map(_sort_key, value))
    return f"{value + 0.0:.5g}" if isinstance(value, float) else repr(value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or repr(
            left
        ) == repr(right)
    return left == right


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(left, right), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the column names, column order and rows match, ignoring row order."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert_rows_equal(actual, collect_rows(expected))
