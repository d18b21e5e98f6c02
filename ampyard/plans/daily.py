"""Daily load: ingest to bronze, merge into silver, rebuild gold, and publish it only if all data tests pass."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from ampyard.cleaning.feeds import clean_energy_prices
from ampyard.cleaning.sources import CleanSources
from ampyard.operators.copies import deduplicate_keep_latest
from ampyard.plans import merges
from ampyard.plans.zones import Lake, newest_arrival
from ampyard.quality.suites import run_data_tests, signal_failures
from ampyard.session import (
    map_concurrently,
    run_concurrently,
    create_single_partition_df,
)
from ampyard.sources import billing
from ampyard.sources.raw import TableProvider
from ampyard.warehouse.build import build_models, row_counts
from ampyard.warehouse.models import Warehouse

logger = logging.getLogger(__name__)

INCREMENTAL_SOURCES = (
    "poi_documents",
    "weather_responses",
    "billing_export_lines",
    "energy_prices_raw",
)
REPORTED_MODELS = (
    "dim_station",
    "fct_charging_sessions",
    "station_utilization",
    "regional_demand_monthly",
    "city_daily_demand",
)


def _ingest_to_bronze(
    lake: Lake, raw: TableProvider, run_date: date
) -> dict[str, DataFrame]:
    """Ingest each incremental source and return all of its bronze rows for the affected dates."""

    def ingest_source(source: str) -> DataFrame:
        return lake.bronze.read(source, lake.bronze.land(source, raw[source], run_date))

    return map_concurrently(lake.spark, ingest_source, INCREMENTAL_SOURCES)


def _merge_to_silver(
    lake: Lake, bronze_tables: TableProvider, cities: DataFrame
) -> dict[str, DataFrame]:
    """Merge the bronze batches, stations before sessions, and return the updated silver tables."""
    silver = lake.silver
    billing_records, _, _ = run_concurrently(
        lake.spark,
        lambda: billing.land_records(
            bronze_tables["billing_export_lines"], lake.bronze.folder
        ),
        lambda: merges.merge_stations(silver, bronze_tables["poi_documents"], cities),
        lambda: merges.merge_weather(silver, bronze_tables["weather_responses"]),
    )
    merges.merge_billing_exports(silver, billing_records)
    tables = {
        "stations": silver.stations,
        "weather": silver.weather,
        "charging_sessions": silver.sessions,
    }
    return {name: table.read() for name, table in tables.items()}


def _load_context_sources(lake: Lake, raw: TableProvider) -> dict[str, DataFrame]:
    """Load the latest price per country and date from bronze, and the other feeds from full snapshots."""
    price_history = (
        lake.bronze.table("energy_prices_raw").read_or_empty().drop("delivery")
    )
    latest_prices = deduplicate_keep_latest(
        price_history, ["country_code", "date"], ["run_date"]
    )
    snapshots = CleanSources(raw)
    return {"energy_prices": clean_energy_prices(latest_prices)} | {
        name: snapshots[name] for name in ("cities", "traffic", "ev_registrations")
    }


def run_daily_load(
    lake: Lake,
    raw: TableProvider,
    run_date: date | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Load `raw` through bronze, silver and gold, and return run metrics as (stage, item, value) rows.

    `run_date` is assigned to rows without a delivery date and defaults to the latest delivery date.
    With `stop_on_failure`, a failed data test raises an error so that a scheduler can detect it.
    """
    bronze = _ingest_to_bronze(
        lake,
        raw,
        run_date or newest_arrival(*(raw[source] for source in INCREMENTAL_SOURCES)),
    )
    silver = _merge_to_silver(lake, bronze, raw["cities_raw"])
    staging_dir = lake.gold.draft()
    gold = build_models(
        Warehouse(lake.spark, silver | _load_context_sources(lake, raw)),
        staging_dir,
        by_date=True,
    )
    failure_count = signal_failures(run_data_tests(gold), stop_on_failure)
    if failure_count:
        logger.warning("Gold stays as it was; the rejected build is in %s", staging_dir)
    else:
        lake.gold.publish(staging_dir)

    stages = {
        "bronze": {source: raw[source] for source in INCREMENTAL_SOURCES},
        "silver": silver,
        "gold": {name: gold[name] for name in REPORTED_MODELS},
    }
    counts = row_counts(
        {
            (stage, name): stages[stage][name]
            for stage in stages
            for name in stages[stage]
        }
    )
    status_rows = [
        ("test", "failed", failure_count),
        ("publish", "published", int(not failure_count)),
    ]
    return create_single_partition_df(
        lake.spark, [*counts, *status_rows], "stage string, item string, value bigint"
    )
