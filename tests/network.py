"""Raw test data for a small charging network. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

FIRST_DAY = date(2024, 1, 1)
INGESTED_AT = datetime(2024, 3, 4, 12)
FETCHED_AT = datetime(2026, 1, 5)
BILLING_HEADER = "session_id,station_id,city_key,start_time,duration_min,energy_kwh,cost_eur,connector_type,payment_method"


def make_city(key: str, **overrides) -> dict:
    location = {
        "city_name": key.title(),
        "country": "Xanadu",
        "country_code": "XA",
        "region": "North",
    }
    attributes = {"latitude": 59.3, "longitude": 18.0, "population_millions": 1.5}
    return {"city_key": key} | location | attributes | overrides


def make_station(station_id: str, **overrides) -> dict:
    site = {
        "station_name": station_id,
        "city_key": "aalby",
        "latitude": 59.3,
        "longitude": 18.0,
    }
    equipment = {
        "operator": "Voltix",
        "num_connectors": 2,
        "connector_type": "CCS",
        "power_kw": 50,
    }
    return (
        {"station_id": station_id, "source": "dump", "ingested_at": INGESTED_AT}
        | site
        | equipment
        | overrides
    )


def record(session_id: str, **overrides) -> dict:
    event = {
        "station_id": "S1",
        "city_key": "aalby",
        "start_time": "2024-03-04 10:00:00",
    }
    measures = {"duration_min": 30.0, "energy_kwh": 20.0, "cost_eur": 10.0}
    metadata = {
        "connector_type": "CCS",
        "payment_method": "App",
        "ingested_at": INGESTED_AT,
    }
    return {"session_id": session_id} | event | measures | metadata | overrides


def day(offset: int) -> str:
    return str(FIRST_DAY + timedelta(days=offset))


def make_weather_reading(
    city_key: str, day_offset: int, temp: float | None, **overrides
) -> dict:
    values = {"temp_avg_c": temp, "precipitation_mm": 0.0, "source": "archive"}
    return {"city_key": city_key, "date": day(day_offset)} | values | overrides


def document(record_id: int, body: object, **overrides) -> dict:
    text = json.dumps(body) if isinstance(body, dict | list) else body
    return {
        "record_id": record_id,
        "city_key": "aalby",
        "fetched_at": FETCHED_AT,
        "body": text,
    } | overrides


def make_weather_response(
    response_id: int,
    days: list | None,
    temps: list | None,
    rain: list | None,
    **overrides,
) -> dict:
    daily = {"time": days, "temperature_2m_mean": temps, "precipitation_sum": rain}
    return {
        "response_id": response_id,
        "city_key": "aalby",
        "fetched_at": FETCHED_AT,
        "daily": daily,
    } | overrides


def make_billing_file(file_name: str, *lines: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": i, "line": line}
        for i, line in enumerate((BILLING_HEADER, *lines), 1)
    ]


def _stations(rng: random.Random) -> list[dict]:
    base_stations = [
        make_station(
            f"S{i}",
            city_key=("aalby", "aalby", "brixa")[i % 3],
            latitude=59.3 + rng.uniform(-0.2, 0.2),
            longitude=18 + rng.uniform(-0.3, 0.3),
            power_kw=(22, 50, 149, 150, 350)[i % 5],
        )
        for i in range(1, 16)
    ]
    return [
        *base_stations,
        base_stations[0],
        base_stations[1] | {"connector_type": "ccs"},
        base_stations[2]
        | {"power_kw": 400, "ingested_at": INGESTED_AT + timedelta(days=1)},
        base_stations[3] | {"station_name": None},
        make_station(
            "OCM-7", station_name='Quay, "East"\nGate', operator="\u00a0Volt & Co\t"
        ),
        make_station(
            "shared", connector_type=" chademo ", operator="", num_connectors=0
        ),
        make_station(
            "bare",
            operator=None,
            num_connectors=None,
            power_kw=None,
            connector_type=None,
        ),
        make_station("lost", latitude=None, longitude=math.nan),
        make_station("null-island", city_key="corvo", latitude=0.0, longitude=0.0),
        make_station(
            "abroad", city_key="nowhere", latitude=-33.123455, longitude=151.000005
        ),
    ]


def _make_session_records(rng: random.Random) -> list[dict]:
    station_ids = (
        [f"S{i}" for i in range(1, 15)]
        + ["S1"] * 8
        + ["shared", "bare", "abroad", "s1", None]
    )
    base_records = []
    for i in range(500):
        start = datetime(2024, 2, 20) + timedelta(
            rng.choice([*range(14), 366]), rng.randrange(86_400)
        )
        base_records.append(
            record(
                f"C{i:04d}",
                station_id=rng.choice(station_ids),
                start_time=start.strftime(
                    rng.choice(["%Y-%m-%d %H:%M:%S", "%d/%m/%Y %H:%M"])
                ),
                duration_min=round(rng.expovariate(1 / 50), 1),
                energy_kwh=None if i % 9 == 0 else round(rng.uniform(0, 60), 2),
                cost_eur=None if i % 31 == 0 else round(rng.uniform(-2, 30), 2),
                payment_method=rng.choice(
                    ["App", "RFID CARD", "ad-hoc qr", "\tcarte prépayée\xa0", None]
                ),
                ingested_at=start
                + timedelta(minutes=rng.choice([40, 40, 40, 900, 4000])),
            )
        )
    duplicates = [
        original
        | {
            "cost_eur": 1.0,
            "ingested_at": original["ingested_at"] + timedelta(minutes=delay),
        }
        for original, delay in zip(base_records, [0, 0, 1, 15, 16, 1440, 4000] * 4)
    ]
    invalid_timestamps = [
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-03-04",
        "2024-03-04 10:00:00 ",
        "31/04/2024 10:00",
    ]
    return [
        *base_records,
        *duplicates,
        *base_records[40:43] * 2,
        *(
            record(f"time-{index}", start_time=text)
            for index, text in enumerate(invalid_timestamps)
        ),
        record("time-0", ingested_at=INGESTED_AT + timedelta(days=2)),
        *(
            record(f"span-{minutes}", duration_min=minutes)
            for minutes in (None, 0.0, 0.04, -5.0, math.nan, 1e9, 9e3)
        ),
        record("no-such-hour-in-berlin", start_time="2024-03-31T02:30:00.123456789"),
        record("clock-reset", start_time="2000-01-01 00:00:07"),
        record(
            "dawn-of-time",
            start_time="0001-01-01 00:00:00",
            ingested_at=datetime(1970, 1, 1),
        ),
        record("new-year", start_time="2026-01-01 00:00:00"),
        record("halves", duration_min=0.05, energy_kwh=2.675, cost_eur=-1.005),
        record(
            "overflow", energy_kwh=1e7, cost_eur=math.inf, payment_method="x" * 1000
        ),
        record("no-energy", energy_kwh=0.0, payment_method=""),
        record("negative-energy", energy_kwh=-3.0, connector_type=' "odd", '),
        record("just-in-time", ingested_at=datetime(2024, 3, 5, 0, 14, 59, 999_999)),
        record("just-too-late", ingested_at=datetime(2024, 3, 5, 0, 15)),
    ]


def _make_weather_readings(rng: random.Random) -> list[dict]:
    day_ranges = {
        "aalby": range(430),
        "brixa": range(30, 75),
        "corvo": range(720, 740),
        "nowhere": range(48, 53),
    }
    readings = [
        make_weather_reading(
            city_key,
            offset,
            None if offset % 11 in (0, 8, 9) else round(rng.uniform(-8, 16), 2),
            precipitation_mm=rng.choice([None, 0.0, 0.25, 7.5]),
        )
        for city_key, offsets in day_ranges.items()
        for offset in offsets
        if offset % 53 != 2
    ]
    null_readings = [make_weather_reading("esk", offset, None) for offset in range(16)]
    invalid_readings = [
        make_weather_reading("esk", 16, math.nan),
        make_weather_reading("esk", 0, 1.0, date="2024-1-9"),
    ]
    return [*readings, *readings[:5], *null_readings, *invalid_readings]


def _make_poi_documents() -> list[dict]:
    connections = [
        {"PowerKW": 49.5, "ConnectionType": {"Title": " ccs"}},
        {"PowerKW": None},
        None,
    ]
    address = {"Title": 'Kaj Å, "1"\n', "Latitude": 59.123455, "Longitude": 18}
    return [
        document(
            1,
            {
                "ID": 7,
                "AddressInfo": address,
                "Connections": connections,
                "Comment": "x" * 500,
            },
        ),
        document(
            2,
            {"ID": 7, "OperatorInfo": {"Title": " Later "}},
            fetched_at=FETCHED_AT - timedelta(days=1),
        ),
        document(3, {"ID": 8, "AddressInfo": None, "Connections": []}),
        document(
            4, {"ID": 8, "OperatorInfo": {"Title": ""}, "Connections": [{"PowerKW": 0}]}
        ),
        document(5, {"ID": 9}, city_key="nowhere"),
        *(
            document(10 + n, body)
            for n, body in enumerate([None, "", '{"ID": 1', "<html>", {}, [{"ID": 2}]])
        ),
    ]


def _make_billing_lines() -> list[dict]:
    return [
        *make_billing_file(
            "north/2026-01-02_sessions.csv",
            "N1,S1,aalby,2026-01-01 08:00:00,30,,-4.5,CCS,rfid card",
            'N2,S2,"",01/01/2026 09:00,+12.5,"3",1,"Type ""2"""," Fleet, invoiced"',
            "C0001,S1,aalby,2026-01-01 08:00:00,30,1,99,CCS,App",
            "N3,S1,aalby,soon,30,1,1,CCS,App",
            "N4,S1,aalby,2026-01-01 08:00:00,1e2,1,1,CCS,App",
            'N5,S1,aal"by,2026-01-01 08:00:00,30,1,1,CCS,App',
            "N6,S1,aalby",
            ",S1,aalby,2026-01-01 08:00:00,30,1,1,CCS,App",
            "",
            BILLING_HEADER,
        ),
        *make_billing_file(
            "east/2026-01-03_sessions.csv",
            "N1,S1,aalby,2026-01-01 08:00:00,30,,7,CCS,App",
            "N3,S1,aalby,2026-01-02 08:00:00,30,1,1,CCS,App",
            "N7,OCM-8,aalby,2024-03-04 08:00:00,30,,1,CCS,App",
        ),
        *make_billing_file(
            "east/2026-01-04_sessions.csv.tmp",
            "N8,S1,aalby,2026-01-03 08:00:00,30,1,1,CCS,App",
        ),
        *make_billing_file(
            "east/2026-02-30_sessions.csv",
            "N9,S1,aalby,2026-01-03 08:00:00,30,1,1,CCS,App",
        ),
    ]


def make_edge_case_network() -> dict[str, list[dict]]:
    """Build all ten raw extracts with nulls, duplicates, ties, invalid values and unmatched keys."""
    rng = random.Random(5)
    price_levels = [None, -12.35, 80.05, 95.125]
    counts = [None, 0, 7, 16]
    revised_days = [day(7), "soon", day(10), day(500)]
    traffic = [
        {
            "city_key": key,
            "date": day(n),
            "congestion_index": None if n % 17 == 0 else rng.uniform(0, 100),
        }
        for key in ("aalby", "brixa", "ghost")
        for n in range(20, 90)
    ]
    prices = [
        {
            "country_code": code,
            "date": day(n),
            "price_eur_per_mwh": rng.choice(price_levels),
        }
        for code in ("XA", "XZ")
        for n in range(45, 62)
    ]
    registrations = [
        {
            "country_code": code,
            "month": month,
            "ev_type": ev_type,
            "registrations": rng.choice(counts),
        }
        for code in ("XA", "XZ")
        for month in (
            "2023-12",
            "2024-01-01",
            "2024-01-15",
            "2024-02",
            "2024-04",
            "2024-13",
            "2025-02-30",
        )
        for ev_type in ("BEV", "PHEV", "bev", None)
    ]
    return {
        "cities_raw": [
            make_city("aalby"),
            make_city("brixa", city_name="Aalby", region="South", latitude=59.000005),
            make_city(
                "corvo",
                city_name=" Çorvo ",
                country_code="XB",
                population_millions=None,
            ),
            make_city("dunmor", population_millions=0.0),
            make_city("esk", population_millions=1e6),
        ],
        "stations_raw": _stations(rng),
        "charging_sessions_raw": _make_session_records(rng),
        "weather_raw": _make_weather_readings(rng),
        "traffic_raw": [*traffic, *traffic[:4], traffic[1] | {"date": "2024-02-31"}],
        "energy_prices_raw": [*prices, *prices[:4], prices[1] | {"date": "never"}],
        "ev_registrations_raw": [*registrations, *registrations[:6]],
        "poi_documents": _make_poi_documents(),
        "weather_responses": [
            make_weather_response(
                1, revised_days, [None, 1.0, 30.25, math.nan], [1.0, 1.0, None, 2.0]
            ),
            make_weather_response(2, [day(500), day(500)], [3.0, 4.0], [0.0, 0.0]),
            make_weather_response(3, [day(1)], [9.0, 9.0], [0.0]),
            make_weather_response(4, [], [], []),
            make_weather_response(5, [day(1)], None, [0.0]),
            make_weather_response(6, None, None, None, daily=None),
        ],
        "billing_export_lines": _make_billing_lines(),
    }
