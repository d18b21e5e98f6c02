"""Tests for building, loading, exporting and validating the warehouse."""

import pytest

from ampyard.cleaning.sessions import DetailLevel
from ampyard.cleaning.sources import CleanSources
from ampyard.functions.dates import PERIOD_SETTING
from ampyard.session import temporary_settings
from ampyard.sources.schemas import RAW_SCHEMAS, as_struct
from ampyard.warehouse import queries, star
from ampyard.warehouse.models import MODELS, Warehouse, load_models
from tests.network import make_city, record, make_station
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_reference_query,
    create_df,
)


def make_warehouse(spark, **extracts):
    raw_dfs = {
        name: create_df(
            spark, RAW_SCHEMAS[name], extracts.get(name.removesuffix("_raw"), [])
        )
        for name in RAW_SCHEMAS
    }
    return Warehouse(spark, CleanSources(raw_dfs))


def test_all_models_match_declared_schemas(spark, odd):
    warehouse = Warehouse.over(spark, odd)
    for name, model in MODELS.items():
        assert (
            warehouse[name].schema.simpleString()
            == as_struct(model.schema).simpleString()
        )


@pytest.mark.parametrize(
    "name",
    [
        "fct_charging_sessions",
        "station_utilization",
        "regional_demand_monthly",
        "city_daily_demand",
    ],
)
def test_reduced_detail_model_matches_reference_on_retained_columns(spark, odd, name):
    (model_df,) = load_models(spark, odd, name, detail=DetailLevel.TIMES)
    assert_tables_equal(
        model_df, run_reference_query(name, odd).select(model_df.columns)
    )


def test_session_fact_derives_city_key_from_station(spark):
    fact_df = make_warehouse(
        spark,
        cities=[make_city("aalby")],
        stations=[make_station("S1", power_kw=150)],
        energy_prices=[
            {"country_code": "XA", "date": "2024-03-04", "price_eur_per_mwh": -80.05}
        ],
        charging_sessions=[
            record("A", city_key="wrong"),
            record("B", station_id="S2", energy_kwh=0.0),
        ],
    )["fct_charging_sessions"]
    price_columns = ["effective_price_eur_per_kwh", "wholesale_price_eur_per_kwh"]
    actual_df = fact_df.select("city_key", "charger_class", *price_columns)
    assert_rows_equal(
        actual_df, [("aalby", star.ULTRA_FAST, 0.5, -0.0801), (None, None, None, None)]
    )


def test_utilization_is_capped_and_defaults_to_one_without_known_capacity(spark):
    connectors = {"two": 2, "overbooked": 1, "none": 0, "unstated": None}
    minutes = {
        "two": 720.0,
        "overbooked": 2000.0,
        "none": 1.0,
        "unstated": 1.0,
        "unknown": 1.0,
    }
    utilization_df = make_warehouse(
        spark,
        stations=[
            make_station(name, num_connectors=count)
            for name, count in connectors.items()
        ],
        charging_sessions=[
            record(name, station_id=name, duration_min=minutes[name])
            for name in minutes
        ],
    )["station_utilization"]
    expected = dict.fromkeys(minutes, 1.0) | {"two": 0.25}
    assert_rows_equal(
        utilization_df.select("station_id", "utilization_rate"), expected.items()
    )


def test_date_dimension_uses_configured_period_and_iso_weeks(spark):
    with temporary_settings(spark, {PERIOD_SETTING: "2024-12-29/2024-12-30"}):
        dim_date_df = make_warehouse(spark)["dim_date"].drop("date_day")
    assert_rows_equal(
        dim_date_df,
        [
            (2024, 4, 12, "December", 52, 7, True),
            (2024, 4, 12, "December", 1, 1, False),
        ],
    )
