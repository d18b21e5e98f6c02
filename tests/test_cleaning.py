"""Tests for the cleaning rules, using hand-computed cases and injected defects."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import count_if

from ampyard.cleaning import defects, queries, sessions
from ampyard.cleaning.sessions import DetailLevel
from ampyard.cleaning.sources import CleanSources, cleaned_csv_table
from ampyard.cleaning.stations import clean_stations
from ampyard.sources.csv_extracts import SingleLineCsvExtract, read_multi_line_extract
from ampyard.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from tests.network import INGESTED_AT, record, make_station
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_reference_query,
    get_sample_dir,
    create_df,
)


def clean(spark, *records):
    station_rows = [
        make_station("S1", power_kw=50),
        make_station("unrated", power_kw=None),
    ]
    stations_df = clean_stations(
        create_df(spark, RAW_SCHEMAS["stations_raw"], station_rows)
    )
    return sessions.clean_sessions(
        create_df(spark, RAW_SCHEMAS["charging_sessions_raw"], records), stations_df
    )


def test_session_fields_are_normalized(spark):
    dirty_fields = {
        "start_time": "04/03/2024 23:59",
        "cost_eur": -1.005,
        "payment_method": " AD-HOC QR\t",
    }
    time_fields = (datetime(2024, 3, 4, 23, 59), date(2024, 3, 4), 23, Decimal("30.0"))
    expected = (
        "A",
        "S1",
        "aalby",
        *time_fields,
        Decimal("20.00"),
        Decimal("1.01"),
        "ccs",
        "Ad-Hoc Qr",
    )
    assert_rows_equal(
        clean(spark, record("A", connector_type="ccs", **dirty_fields)), [expected]
    )


def test_missing_energy_is_imputed_from_rated_power(either_spark):
    cleaned_df = clean(
        either_spark,
        record("half", energy_kwh=None, duration_min=0.6),
        record("capped", energy_kwh=None, duration_min=600.0),
        record("nan", energy_kwh=math.nan),
        record("zero", energy_kwh=0.0),
        record("unrated", energy_kwh=None, station_id="unrated"),
        record("unknown", energy_kwh=None, station_id="s1"),
    )
    expected = {
        "half": 0.43,
        "capped": 95.0,
        "nan": 21.25,
        "zero": 0.0,
        "unrated": None,
        "unknown": None,
    }
    assert_rows_equal(
        cleaned_df.selectExpr("session_id", "double(energy_kwh)"), expected.items()
    )


def test_later_duplicate_does_not_replace_invalid_first_record(spark):
    later = INGESTED_AT + timedelta(hours=1)
    records = [
        record("A", start_time="soon"),
        record("A", ingested_at=later),
        *[record("B")] * 3,
    ]
    records += [
        record("C", duration_min=0.04),
        record("C", start_time=None, ingested_at=later),
    ]
    assert_rows_equal(clean(spark, *records).select("session_id"), [("B",)])
    rejected_df = sessions.rejected_sessions(
        create_df(spark, RAW_SCHEMAS["charging_sessions_raw"], records)
    )
    expected = [
        ("A", "bad_timestamp"),
        ("C", "bad_duration"),
        *((session_id, "duplicate") for session_id in "ABBC"),
    ]
    assert_rows_equal(rejected_df.select("session_id", "reason"), expected)


@pytest.mark.parametrize("detail", [DetailLevel.AMOUNTS, DetailLevel.TIMES])
def test_lower_detail_level_only_drops_columns(spark, odd, detail):
    cleaned_df = CleanSources.over(spark, odd, detail)["charging_sessions"]
    assert_tables_equal(
        cleaned_df,
        run_reference_query("clean_sessions", odd).drop_columns(list(detail.value)),
    )


def test_clean_stations_keeps_earliest_record_and_normalizes_labels(spark):
    station_rows = [
        make_station(
            "A", connector_type="type 2", ingested_at=INGESTED_AT + timedelta(days=1)
        ),
        make_station(
            "A",
            connector_type="\xa0chademo",
            operator=" volt & co\t",
            latitude=-0.000005,
        ),
    ]
    cleaned_df = clean_stations(
        create_df(spark, RAW_SCHEMAS["stations_raw"], station_rows)
    )
    expected = [("CHAdeMO", "volt & co", Decimal("-0.00001"))]
    assert_rows_equal(
        cleaned_df.select("connector_type", "operator", "latitude"), expected
    )


def test_cleaning_is_idempotent_and_writes_quality_report(spark, odd, tmp_path):
    for _ in range(2):
        queries.clean_all_sources(spark, odd, str(tmp_path))
    for name in CLEAN_SCHEMAS:
        assert_tables_equal(
            cleaned_csv_table(spark, str(tmp_path), name).read(),
            CleanSources.over(spark, odd)[name],
        )
    assert "| bad_timestamps | 6 |" in (tmp_path / "data_quality_report.md").read_text()


def test_defects_are_sampled_independently_at_configured_rates(spark):
    num_rows = 200_000
    ids_df = spark.range(num_rows).selectExpr("concat('C', id) as session_id")
    rates = defects.SESSION_DEFECTS
    flags = defects.defect_flags("session_id", rates, seed=0)
    both_defects = flags["alt_format"] & flags["upper_cased"]
    both_seeds = (
        flags["alt_format"]
        & defects.defect_flags("session_id", rates, seed=1)["alt_format"]
    )
    counts = ids_df.agg(
        *map(count_if, [*flags.values(), both_defects, both_seeds])
    ).first()
    for count, rate in zip(
        counts, [*rates.values(), 0.15 * 0.10, 0.15 * 0.15], strict=True
    ):
        assert abs(count - num_rows * rate) <= 5 * math.sqrt(
            num_rows * rate * (1 - rate)
        )


def test_cleaning_repairs_injected_session_defects(spark, sample, tmp_path):
    flags_df = queries.inject_session_defects(spark, sample, str(tmp_path), seed=4)
    flags_pdf = flags_df.toPandas().set_index("session_id")
    dirty_df = SingleLineCsvExtract(spark, str(tmp_path / "spoiled_sessions")).records(
        RAW_SCHEMAS["charging_sessions_raw"]
    )
    assert (
        dirty_df.count()
        == len(flags_pdf) + flags_pdf["repeated"].sum()
        > len(flags_pdf)
    )

    cleaned_df = sessions.clean_sessions(
        dirty_df, CleanSources.over(spark, sample)["stations"]
    )
    cleaned_by_id = {row["session_id"]: row for row in cleaned_df.toArrow().to_pylist()}
    for expected in run_reference_query("clean_sessions", sample).to_pylist():
        actual = cleaned_by_id.pop(expected["session_id"])
        row_flags = flags_pdf.loc[expected["session_id"]]
        if row_flags["alt_format"]:
            expected["start_time"] = expected["start_time"].replace(
                second=0, microsecond=0
            )
        if row_flags["energy_blanked"]:
            assert row_flags["energy_kwh"] is None
            expected["energy_kwh"] = actual["energy_kwh"]
        assert actual == expected
    assert not cleaned_by_id


def test_cleaning_repairs_injected_station_defects(spark, tmp_path):
    source_dir = get_sample_dir("sf0.1")
    flags_pdf = queries.inject_station_defects(
        spark, source_dir, str(tmp_path)
    ).toPandas()
    rates = {name: flags_pdf[name].mean() for name in defects.STATION_DEFECTS}
    assert rates == pytest.approx(defects.STATION_DEFECTS, abs=0.02)
    dirty_df = read_multi_line_extract(
        spark, str(tmp_path / "spoiled_stations"), RAW_SCHEMAS["stations_raw"]
    )
    assert dirty_df.count() == len(flags_pdf) + flags_pdf["repeated"].sum()
    assert not dirty_df.where("connector_type = 'ccs'").isEmpty()
    assert_tables_equal(
        clean_stations(dirty_df), run_reference_query("clean_stations", source_dir)
    )
