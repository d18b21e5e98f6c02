"""Tests for reading external sources and round-tripping tables and documents."""

import csv
import json
import math
import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from ampyard.cleaning.queries import clean_all_sources
from ampyard.session import create_single_partition_df, temporary_settings
from ampyard.sources import billing, queries, registry
from ampyard.sources.raw import RawSources
from ampyard.sources.releases import ReleasedTable
from ampyard.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from ampyard.sources.tables import Table, materialize_table
from tests import network
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_reference_query,
    list_data_files,
    create_df,
    read_part_files,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
# Synthetic strings that exercise serialization edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded\t",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
    "#first",
    "null",
    "\\N",
]
EDGE_CASE_STRINGS += [
    "two\nlines",
    "\n",
    "a\r\nb",
    "a\rb",
    "\r",
    "é\xa0\U0001f50c",
    "\ufeffmark",
    "nul\x00",
]
EDGE_CASE_STRINGS += ["x" * 30_000]


@pytest.fixture
def daily_table(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), "days", "day date, value int", partition_by="day"
    )
    table.replace(
        create_single_partition_df(
            spark, [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)], table.schema
        )
    )
    return table


@pytest.mark.parametrize("format", ["csv", "json", "parquet"])
@pytest.mark.parametrize("files", [1, 30])
def test_table_round_trip_preserves_values(spark_at_scale, tmp_path, format, files):
    typed_values = [
        (Decimal("-0.10"), 1e-7, datetime(2024, 3, 31, 2, 30, 0, 1)),
        (None, math.inf, None),
    ]
    rows = [
        (text, *typed_values[i % 2], text) for i, text in enumerate(EDGE_CASE_STRINGS)
    ] + [(None,) * 5]
    schema = (
        "first string, cost decimal(8,2), share double, at timestamp_ntz, last string"
    )
    df = create_single_partition_df(spark_at_scale, rows, schema).repartition(files)
    assert_rows_equal(materialize_table(df, str(tmp_path), "awkward", format), rows)


def test_replace_partitions_preserves_other_partitions(spark, daily_table):
    daily_table.replace_partitions(
        create_single_partition_df(spark, [(MONDAY, 9)], daily_table.schema),
        emptied=[TUESDAY],
    )
    assert_rows_equal(daily_table.read(), [(MONDAY, 9), (WEDNESDAY, 3)])
    assert_rows_equal(
        daily_table.read_partitions([WEDNESDAY, date(2030, 1, 1)]), [(WEDNESDAY, 3)]
    )


def test_replace_table_preserves_sibling_files(spark, tmp_path, daily_table):
    (tmp_path / "notes.txt").write_text("mine")
    assert (
        daily_table.replace(
            create_single_partition_df(spark, [(MONDAY, 9)], daily_table.schema)
        )
        == 1
    )
    assert_rows_equal(daily_table.read(), [(MONDAY, 9)])
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_append_does_not_publish_uncommitted_files_from_killed_job(
    spark, tmp_path, daily_table
):
    stale_task_dir = tmp_path / "days/_temporary/0/task_202401010000_0001_m_000000"
    shutil.copytree(tmp_path / f"days/day={MONDAY}", stale_task_dir / f"day={TUESDAY}")
    daily_table.append(
        create_single_partition_df(spark, [(TUESDAY, 1)], daily_table.schema)
    )
    assert_rows_equal(
        daily_table.read(), [(MONDAY, 1), (TUESDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)]
    )


def test_failed_replace_leaves_released_table_intact(spark, tmp_path):
    table = ReleasedTable(spark, str(tmp_path), "numbers", "id bigint")
    assert not table.exists()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(50).selectExpr("if(id < 49, id, raise_error('lost')) as id")
        )
    assert_rows_equal(table.read(), zip([0, 1, 2]))
    table.replace(table.read().selectExpr("id + 1 as id"))
    assert_rows_equal(table.read(), zip([1, 2, 3]))


def test_registry_documents_fall_back_to_defaults(spark, odd, tmp_path):
    stations_df = queries.extract_stations_from_poi(spark, odd, str(tmp_path)).filter(
        "record_id in (1, 3, 5)"
    )
    assert_rows_equal(
        stations_df.drop("record_id", "city_key", "source", "fetched_at"),
        [
            (
                "OCM-7",
                'Kaj Å, "1"\n',
                "Unknown Operator",
                59.123455,
                18.0,
                3,
                " ccs",
                49.5,
            ),
            (
                "OCM-8",
                "aalby-station",
                "Unknown Operator",
                59.3,
                18.0,
                1,
                "Type 2",
                22.0,
            ),
            (
                "OCM-9",
                "nowhere-station",
                "Unknown Operator",
                None,
                None,
                1,
                "Type 2",
                22.0,
            ),
        ],
    )
    quarantined = [
        json.loads(line)
        for line in read_part_files(tmp_path / "unusable_documents").splitlines()
    ]
    assert sorted(row["problem"] for row in quarantined) == ["malformed"] * 4 + [
        "no_body",
        "no_id",
    ]


def test_registry_documents_not_matching_schema_are_rejected(spark):
    # Synthetic malformed documents.
    bodies = [
        {"ID": "7"},
        {"ID": 7.5},
        {"id": 7},
        {"ID": None},
        "{'ID': 7}",
        '{"ID": 7} {"ID": 8}',
        "7",
    ]
    bodies += [
        {"ID": 7, "AddressInfo": "here"},
        {"ID": 7, "OperatorInfo": {"Title": 5}},
    ]
    bodies += [
        {"ID": 7, "Connections": connections}
        for connections in (2, [{"ConnectionType": {"Title": ["CCS"]}}])
    ]
    raw_df = create_df(
        spark,
        RAW_SCHEMAS["poi_documents"],
        (network.document(*args) for args in enumerate(bodies)),
    )
    rejected_df = registry.unusable_documents(registry.parse_documents(raw_df))
    assert_rows_equal(rejected_df.select("record_id"), zip(range(len(bodies))))


def test_weather_extract_preserves_array_positions(spark, odd, tmp_path):
    weather_df = queries.extract_weather_from_responses(spark, odd, str(tmp_path))
    expected = [(1, 1, None), (1, 3, 30.25), (1, 4, None), (2, 1, 3.0), (2, 2, 4.0)]
    assert_rows_equal(
        weather_df.select("response_id", "position", "temp_avg_c"), expected
    )
    assert len(read_part_files(tmp_path / "unusable_responses").splitlines()) == 3


def test_billing_lines_are_accepted_unchanged_or_rejected_with_reason(spark, odd):
    lines_df = RawSources(spark, odd)["billing_export_lines"]
    quoted_df = (
        billing.parse_valid_records(lines_df)
        .filter("session_id = 'N2'")
        .drop("file_name", "run_date")
    )
    expected = (
        3,
        "N2",
        "S2",
        None,
        "01/01/2026 09:00",
        12.5,
        3.0,
        1.0,
        'Type "2"',
        " Fleet, invoiced",
    )
    assert_rows_equal(quoted_df, [expected])
    reasons = "bad_number bad_quoting wrong_field_count no_session_id wrong_field_count bad_number".split()
    assert_rows_equal(
        billing.get_rejected_lines(lines_df).select("line_no", "problem"),
        enumerate(reasons, 6),
    )


def test_reloading_run_date_overwrites_only_its_partition(spark, odd, tmp_path):
    queries.land_billing_exports(spark, odd, str(tmp_path))
    other_partition_files = list_data_files(
        tmp_path / "billing_records/run_date=2026-01-03"
    )
    corrected = network.make_billing_file(
        "north/2026-01-02_sessions.csv", "fixed,,,,,,,,"
    )
    landed_df = billing.land_records(
        create_df(spark, RAW_SCHEMAS["billing_export_lines"], corrected), str(tmp_path)
    )
    assert_rows_equal(landed_df.select("session_id"), [("fixed",)])
    assert read_part_files(tmp_path / "billing_rejects/run_date=2026-01-02") == ""
    assert (
        list_data_files(tmp_path / "billing_records/run_date=2026-01-03")
        == other_partition_files
        != set()
    )


def test_billing_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = network.make_billing_file(
        "north/2026-01-02_sessions.csv", *(f"N{n},,,,,,,," for n in range(400)), ""
    )
    lines += network.make_billing_file("feed ö/2026-01-02_sessions.csv", "E1,,,,,,,,")
    for line in lines:
        path = tmp_path / "billing_exports" / line["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a") as file:
            file.write(line["line"] + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    actual_df = RawSources(session, str(tmp_path))["billing_export_lines"]
    assert_rows_equal(actual_df, (tuple(line.values()) for line in lines))


@pytest.mark.parametrize("format", ["csv", "json"])
def test_cleaning_text_extracts_matches_parquet_results(spark, odd, tmp_path, format):
    for name in CLEAN_SCHEMAS:
        raw_df = RawSources(spark, odd)[f"{name}_raw"]
        materialize_table(
            raw_df.select(*reversed(raw_df.columns)),
            str(tmp_path),
            f"{name}_raw.{format}",
            format,
        )
    assert_tables_equal(
        clean_all_sources(spark, str(tmp_path)),
        run_reference_query("clean_all_sources", odd),
    )


def test_ingested_at_is_optional_in_csv_extract(spark, tmp_path):
    station = network.make_station("S1", power_kw="high", num_connectors=4.0)
    del station["ingested_at"]
    with (tmp_path / "stations_raw.csv").open("w", newline="") as file:
        csv.writer(file).writerows([station.keys(), station.values()])
    row = RawSources(spark, str(tmp_path))["stations_raw"].first()
    assert (row.station_id, row.latitude, row.power_kw, row.num_connectors) == (
        "S1",
        59.3,
        None,
        4,
    )
    assert row.ingested_at is not None


def write_csv(path, rows):
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([rows[0].keys(), *(row.values() for row in rows)])
    # Replace each QUOTE placeholder with an unclosed quote to simulate malformed CSV.
    path.write_bytes(path.read_bytes().replace(b"QUOTE", b'"App'))


def test_only_line_with_unclosed_quote_is_quarantined_and_counted(
    spark, empty, tmp_path
):
    shutil.copytree(
        empty,
        tmp_path / "raw",
        ignore=shutil.ignore_patterns("charging_sessions_raw.*"),
    )
    records = [
        network.record(f"N{i}", connector_type='Type "2", AC') for i in range(1000)
    ]
    records[9]["payment_method"] = "QUOTE"
    write_csv(tmp_path / "raw/charging_sessions_raw.csv", records)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        raw_df = RawSources(spark, f"{tmp_path}/raw")["charging_sessions_raw"]
        assert_tables_equal(
            raw_df,
            create_df(
                spark, RAW_SCHEMAS["charging_sessions_raw"], records[:9] + records[10:]
            ),
        )
        assert raw_df.select(spark_partition_id()).distinct().count() > 1
    report_df = clean_all_sources(spark, f"{tmp_path}/raw", str(tmp_path)).filter(
        "section = 'charging_sessions'"
    )
    assert (
        dict(report_df.drop("section").collect()).items()
        >= {"rows_in": 999, "malformed_lines": 1}.items()
    )
    assert json.loads(read_part_files(tmp_path / "malformed_lines/charging_sessions"))[
        "line"
    ].startswith("N9,")


def test_inconsistent_column_order_across_extract_files_raises(spark, tmp_path):
    (tmp_path / "cities_raw.csv").mkdir()
    write_csv(tmp_path / "cities_raw.csv/a.csv", [network.make_city("aalby")])
    write_csv(
        tmp_path / "cities_raw.csv/b.csv",
        [dict(reversed(network.make_city("brixa").items()))],
    )
    with pytest.raises(Exception, match="another order"):
        RawSources(spark, str(tmp_path))["cities_raw"].collect()


def test_multiline_station_names_parse_and_unclosed_quote_raises(spark, tmp_path):
    stations = [
        network.make_station(f"S{i}", station_name='Quay,\n"East"') for i in range(30)
    ]
    write_csv(tmp_path / "stations_raw.csv", stations)
    actual_df = RawSources(spark, str(tmp_path))["stations_raw"]
    assert_tables_equal(
        actual_df, create_df(spark, RAW_SCHEMAS["stations_raw"], stations)
    )
    write_csv(
        tmp_path / "stations_raw.csv",
        [network.make_station("S", operator="QUOTE"), *stations],
    )
    with pytest.raises(ValueError, match="unclosed quote"):
        RawSources(spark, str(tmp_path))["stations_raw"]


def test_missing_extract_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="cities_raw.parquet"):
        RawSources(spark, str(tmp_path))["cities_raw"]
