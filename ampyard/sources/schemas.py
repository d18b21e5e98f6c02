"""Explicit schemas for the raw and cleaned sources. Schema inference is never used."""

from collections.abc import Collection
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BILLING_RECORD_SCHEMA = """session_id string, station_id string, city_key string, start_time string,
    duration_min double, energy_kwh double, cost_eur double, connector_type string, payment_method string"""

RAW_SCHEMAS = {
    "charging_sessions_raw": f"{BILLING_RECORD_SCHEMA}, ingested_at timestamp_ntz",
    "stations_raw": """station_id string, station_name string, city_key string, operator string,
        latitude double, longitude double, num_connectors int, connector_type string, power_kw int,
        source string, ingested_at timestamp_ntz""",
    "cities_raw": """city_key string, city_name string, country string, country_code string,
        latitude double, longitude double, population_millions double, region string""",
    "weather_raw": "date string, temp_avg_c double, precipitation_mm double, source string, city_key string",
    "traffic_raw": "city_key string, date string, congestion_index double",
    "energy_prices_raw": "country_code string, date string, price_eur_per_mwh double",
    "ev_registrations_raw": "country_code string, month string, ev_type string, registrations int",
    "poi_documents": "record_id bigint, city_key string, fetched_at timestamp_ntz, body string",
    "weather_responses": """response_id bigint, city_key string, fetched_at timestamp_ntz,
        daily struct<time: array<string>, temperature_2m_mean: array<double>,
                     precipitation_sum: array<double>>""",
    "billing_export_lines": "file_name string, line_no bigint, line string",
}

CLEAN_SCHEMAS = {
    "cities": """city_key string, city_name string, country string, country_code string,
        latitude decimal(9,5), longitude decimal(9,5), population_millions decimal(6,2), region string""",
    "stations": """station_id string, station_name string, city_key string, operator string,
        latitude decimal(9,5), longitude decimal(9,5), num_connectors int, connector_type string,
        power_kw int, data_source string""",
    "charging_sessions": """session_id string, station_id string, city_key string, start_time timestamp_ntz,
        session_date date, session_hour int, duration_min decimal(8,1), energy_kwh decimal(8,2),
        cost_eur decimal(8,2), connector_type string, payment_method string""",
    "weather": """city_key string, date date, temp_avg_c decimal(5,1), precipitation_mm decimal(6,1),
        data_source string""",
    "traffic": "city_key string, date date, congestion_index decimal(6,1)",
    "energy_prices": "country_code string, date date, price_eur_per_mwh decimal(8,2)",
    "ev_registrations": "country_code string, month date, ev_type string, registrations int",
}


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def as_struct(schema: str | StructType) -> StructType:
    return _parse_ddl(schema) if isinstance(schema, str) else schema


def conform_to_schema(
    df: DataFrame, schema: str | StructType, absent: Collection[str] = ()
) -> DataFrame:
    """Select, order and cast columns to match `schema`. Columns listed in `absent` are filled with nulls."""
    target_dtypes = [
        (field.name, field.dataType.simpleString()) for field in as_struct(schema)
    ]
    if df.dtypes == target_dtypes:
        return df
    cast_exprs = (
        f"cast({'null' if name in absent else name} as {dtype}) as {name}"
        for name, dtype in target_dtypes
    )
    return df.selectExpr(*cast_exprs)
