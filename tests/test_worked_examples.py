"""Tests comparing reports on a small synthetic network with hand-calculated results."""

from datetime import date, timedelta

import pytest

from ampyard.cli import get_all_jobs
from ampyard.session import map_concurrently
from tests.network import (
    FIRST_DAY,
    INGESTED_AT,
    make_city,
    day,
    make_weather_reading,
    record,
    make_station,
)
from tests.support import assert_rows_equal, write_extracts

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))
REPORTS = """ev_market_growth registration_kpis utilization_kpis utilization_by_city underutilized_leaderboard
    retail_wholesale_spread top_cities_rolling_mean baseline_forecasts weather_forward_fill
    warehouse_constraint_audit orphan_sessions duplicate_key_report fast_charger_import city_overview
    demand_by_conditions""".split()


def date_at_offset(day_offset):
    return FIRST_DAY + timedelta(days=day_offset)


def session(session_id, station_id, day_offset, duration_min, energy_kwh, cost_eur):
    measures = {
        "duration_min": duration_min,
        "energy_kwh": energy_kwh,
        "cost_eur": cost_eur,
    }
    return record(
        session_id,
        station_id=station_id,
        start_time=f"{day(day_offset)} 10:00:00",
        **measures,
    )


# Every station has one connector, so 144 minutes equals a daily utilization of 0.1.
SESSIONS = [
    session("a", "A1", 0, 144.0, 10.0, 5.0),
    session("b", "A1", 0, 144.0, 30.0, 7.0),
    session("c", "A1", 21, 288.0, 10.0, 3.0),
    session("d", "A2", 27, 144.0, 20.0, 10.0),
    session("e", "B1", 0, 144.0, 0.0, 1.0),
    session("f", "B1", 31, 360.0, 10.0, None),
    session("g", "C1", 0, 144.0, 5.0, 2.0),
    session("h", "C1", 1, 720.0, 5.0, 2.0),
    session("i", "a1", 0, 10.0, 1.0, 2.5),
    session("j", "a1", 2, 10.0, 1.0, None),
    session("k", None, 1, 10.0, 1.0, None),
]
# (month, EV type, count). March is missing, and May's only count is null.
REGISTRATIONS = [
    (1, "BEV", 6),
    (1, "BEV", 6),
    (1, "PHEV", 3),
    (1, "bev", 1),
    (2, "BEV", 17),
    (2, None, None),
]
REGISTRATIONS += [(4, "PHEV", 0), (5, "BEV", None)]
NETWORK = {
    "cities_raw": [
        make_city("aalby", population_millions=2.0),
        make_city("brixa", city_name="Aalby", population_millions=0.0),
        make_city("corvo", country_code="XB", population_millions=None),
        make_city("dunmor"),
    ],
    "stations_raw": [
        make_station("A1", num_connectors=1, operator='Völt, "Co"'),
        make_station("A2", num_connectors=1, power_kw=49),
        make_station("A3", num_connectors=1, operator=None),
        make_station("B1", num_connectors=1, city_key="brixa", operator=""),
        make_station("C1", num_connectors=1, city_key="corvo", power_kw=22),
        make_station("Z1", num_connectors=1, city_key="nowhere"),
    ],
    "charging_sessions_raw": [
        *SESSIONS,
        SESSIONS[0],
        SESSIONS[0] | {"ingested_at": INGESTED_AT + timedelta(days=1)},
        SESSIONS[1] | {"cost_eur": 99.0},
    ],
    "weather_raw": [
        *(
            make_weather_reading("aalby", offset, {0: -0.1, 1: None}.get(offset, 5.0))
            for offset in range(28)
        ),
        *(
            make_weather_reading("brixa", offset, 0.0 if offset else None)
            for offset in (0, 1, 2, 3, 4, 5, 9)
        ),
        make_weather_reading("corvo", 0, 4.9, precipitation_mm=None),
        make_weather_reading("corvo", 2, None),
        make_weather_reading("corvo", 2, None),
    ],
    "traffic_raw": [
        {"city_key": "aalby", "date": day(0), "congestion_index": 10.0},
        {"city_key": "aalby", "date": day(1), "congestion_index": 9.9},
        {"city_key": "ghost", "date": day(-1), "congestion_index": None},
    ],
    "energy_prices_raw": [
        {"country_code": "XA", "date": day(offset), "price_eur_per_mwh": price}
        for offset, price in (
            (0, 100.0),
            (21, -50.0),
            (27, 80.05),
            (31, 10.0),
            (731, None),
        )
    ],
    "ev_registrations_raw": [
        {
            "country_code": "XA",
            "month": f"2024-0{month}",
            "ev_type": ev_type,
            "registrations": count,
        }
        for month, ev_type, count in REGISTRATIONS
    ],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_extracts(spark, tmp_path_factory.mktemp("worked"), NETWORK)


@pytest.fixture(scope="module")
def report(spark, source):
    return map_concurrently(
        spark, lambda name: get_all_jobs()[name](spark, source).toArrow(), REPORTS
    )


def test_session_breakdown_applies_custom_grouping_filter_and_date_range(spark, source):
    breakdown_df = get_all_jobs()["session_breakdown"](
        spark,
        source,
        "city_key, month",
        "energy_kwh >= 10",
        date_at_offset(21),
        date_at_offset(31),
    )
    assert_rows_equal(
        breakdown_df.select(
            "city_key", "month", "total_sessions", "avg_session_energy_kwh"
        ),
        [("aalby", JANUARY, 2, 15.0), ("brixa", FEBRUARY, 1, 10.0)],
    )
