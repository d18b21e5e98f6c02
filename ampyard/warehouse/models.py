"""Definitions of the nineteen warehouse models, including their dependencies and output schemas."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ampyard.cleaning.sessions import DetailLevel
from ampyard.cleaning.sources import CleanSources
from ampyard.functions.dates import reporting_period
from ampyard.session import map_concurrently, materialize
from ampyard.sources import files
from ampyard.sources.raw import TableProvider
from ampyard.sources.releases import Releases
from ampyard.sources.schemas import CLEAN_SCHEMAS, conform_to_schema
from ampyard.sources.tables import Table
from ampyard.warehouse import marts, star

# Subdirectories for a run's loaded sources, its built tables, and a data lake's gold releases of those tables.
SOURCES_FOLDER = "sources"
TABLES_FOLDER = "warehouse"
GOLD_FOLDER = "gold"


@dataclass(frozen=True)
class Model:
    """A warehouse model, computed by applying `build` to the dependencies in `reads`.

    Without `build`, the model is its single input conformed to `schema`.
    """

    name: str
    layer: str
    reads: tuple[str, ...]
    schema: str
    build: Callable[..., DataFrame] | None = None
    partition_by: str | None = None

    @property
    def materialized(self) -> str:
        return "view" if self.layer == "staging" else "table"

    def table(self, spark: SparkSession, folder: str) -> Table:
        return Table(
            spark, folder, self.name, self.schema, partition_by=self.partition_by
        )


_TOTALS_SCHEMA = "sessions_count bigint, total_energy_kwh decimal(18,2), total_revenue_eur decimal(18,2)"
_AMOUNT_DERIVED_COLUMNS = (
    "effective_price_eur_per_kwh",
    "total_energy_kwh",
    "total_revenue_eur",
    "avg_energy_kwh_per_session",
)

_MODELS = (
    *(
        Model(f"stg_{source}", "staging", (source,), schema)
        for source, schema in CLEAN_SCHEMAS.items()
    ),
    Model("dim_city", "marts", ("stg_cities",), CLEAN_SCHEMAS["cities"]),
    Model(
        "dim_station",
        "marts",
        ("stg_stations", "stg_cities"),
        """station_id string, station_name string, city_key string, city_name string, country string,
        country_code string, region string, operator string, latitude decimal(9,5), longitude decimal(9,5),
        num_connectors int, connector_type string, power_kw int, charger_class string, data_source string""",
        star.dim_station,
    ),
    Model(
        "dim_date",
        "marts",
        ("calendar",),
        """date_day date, year int, quarter int, month int, month_name string, iso_week int,
        day_of_week int, is_weekend boolean""",
    ),
    Model(
        "fct_charging_sessions",
        "marts",
        ("stg_charging_sessions", "dim_station", "fct_energy_prices"),
        """session_id string, station_id string, city_key string, country_code string, region string,
        operator string, charger_class string, session_date date, session_hour int, start_time timestamp_ntz,
        duration_min decimal(8,1), energy_kwh decimal(8,2), cost_eur decimal(8,2),
        effective_price_eur_per_kwh double, wholesale_price_eur_per_kwh double, connector_type string,
        payment_method string""",
        star.fct_charging_sessions,
        partition_by="session_date",
    ),
    Model(
        "fct_energy_prices",
        "marts",
        ("stg_energy_prices",),
        CLEAN_SCHEMAS["energy_prices"],
    ),
    Model("fct_weather_daily", "marts", ("stg_weather",), CLEAN_SCHEMAS["weather"]),
    Model("fct_traffic_daily", "marts", ("stg_traffic",), CLEAN_SCHEMAS["traffic"]),
    Model(
        "fct_ev_registrations",
        "marts",
        ("stg_ev_registrations",),
        CLEAN_SCHEMAS["ev_registrations"],
    ),
    Model(
        "station_utilization",
        "analytics",
        ("stg_charging_sessions", "dim_station"),
        f"""station_id string, city_key string, city_name string, country string, country_code string,
        charger_class string, session_date date, {_TOTALS_SCHEMA}, avg_duration_min double,
        utilization_rate double""",
        marts.station_utilization,
    ),
    Model(
        "regional_demand_monthly",
        "analytics",
        ("stg_charging_sessions", "dim_station"),
        f"""country_code string, city_key string, month date, {_TOTALS_SCHEMA}, avg_energy_kwh_per_session double,
        avg_duration_min double, active_stations bigint""",
        marts.regional_demand_monthly,
    ),
    Model(
        "ev_market_growth",
        "analytics",
        ("fct_ev_registrations",),
        """country_code string, month date, bev_registrations bigint, phev_registrations bigint,
        total_registrations bigint, cumulative_registrations bigint, mom_growth_pct double""",
        marts.ev_market_growth,
    ),
    Model(
        "city_daily_demand",
        "analytics",
        (
            "station_utilization",
            "dim_city",
            "dim_date",
            "fct_weather_daily",
            "fct_traffic_daily",
            "fct_energy_prices",
        ),
        f"""city_key string, city_name string, country string, country_code string, date date,
        day_of_week int, is_weekend boolean, {_TOTALS_SCHEMA}, temp_avg_c decimal(5,1),
        precipitation_mm decimal(6,1), congestion_index decimal(6,1), price_eur_per_mwh decimal(8,2)""",
        marts.city_daily_demand,
    ),
)

MODELS = {model.name: model for model in _MODELS}
TABLES = tuple(model.name for model in _MODELS if model.materialized == "table")
# Silver can change after gold is published, so a release uses these gold tables in place of the cleaned sources.
_SOURCE_TO_MODEL = {
    "cities": "dim_city",
    "stations": "dim_station",
    "charging_sessions": "fct_charging_sessions",
    "weather": "fct_weather_daily",
    "traffic": "fct_traffic_daily",
    "energy_prices": "fct_energy_prices",
    "ev_registrations": "fct_ev_registrations",
}


def read_loaded_sources(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the cleaned sources that a run loaded into its `output` directory."""
    return {
        name: Table(
            spark, f"{output}/{SOURCES_FOLDER}", name, CLEAN_SCHEMAS[name]
        ).read()
        for name in CLEAN_SCHEMAS
    }


class Warehouse:
    """Provides the warehouse models by name as lazy DataFrames.

    If `stored_in` is set, the twelve tables are read from a previous build in that directory. All other
    models are derived from the cleaned `sources`, unless overridden by assigning a stored table.
    """

    def __init__(
        self, spark: SparkSession, sources: TableProvider, stored_in: str | None = None
    ):
        self.spark = spark
        self.sources = sources
        self.stored_in = stored_in
        self.period = reporting_period(spark)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, source: str, detail: DetailLevel = DetailLevel.FULL
    ) -> "Warehouse":
        """Open a warehouse from an existing build, a published gold release or raw extracts in `source`."""
        if files.exists(spark, f"{source}/{TABLES_FOLDER}"):
            return cls(
                spark,
                read_loaded_sources(spark, source),
                stored_in=f"{source}/{TABLES_FOLDER}",
            )
        if release_dir := Releases(spark, f"{source}/{GOLD_FOLDER}").current():
            gold_sources = {
                name: MODELS[model].table(spark, release_dir).read()
                for name, model in _SOURCE_TO_MODEL.items()
            }
            return cls(spark, gold_sources, stored_in=release_dir)
        return cls(spark, CleanSources.over(spark, source, detail))

    def materialize(self, *names: str) -> "Warehouse":
        """Materialize the named models concurrently so that downstream jobs don't recompute them."""
        if not self.stored_in:
            model_dfs = {name: self[name] for name in names}
            self._frames |= map_concurrently(
                self.spark, lambda name: materialize(model_dfs[name]), names
            )
        return self

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._define(name)
        return self._frames[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._frames[name] = df

    def _define(self, name: str) -> DataFrame:
        if name == "calendar":
            return star.dim_date(self.spark, self.period)
        if name not in MODELS:
            return self.sources[name]
        model = MODELS[name]
        if self.stored_in and name in TABLES:
            return model.table(self.spark, self.stored_in).read()
        inputs = [self[dependency] for dependency in model.reads]
        return (
            model.build(*inputs)
            if model.build
            else conform_to_schema(inputs[0], model.schema)
        )


def load_models(
    spark: SparkSession,
    source: str,
    *names: str,
    detail: DetailLevel = DetailLevel.FULL,
) -> list[DataFrame]:
    """Load the named models from a directory containing raw extracts or a built warehouse.

    Lower `detail` levels read fewer billing fields and drop the columns derived from the omitted ones.
    """
    warehouse = Warehouse.over(spark, source, detail=detail)
    if detail is DetailLevel.FULL:
        return [warehouse[name] for name in names]
    sessions = warehouse.sources["charging_sessions"]
    warehouse["stg_charging_sessions"] = conform_to_schema(
        sessions, CLEAN_SCHEMAS["charging_sessions"], absent=detail.value
    )
    excluded_columns = [
        *detail.value,
        *(_AMOUNT_DERIVED_COLUMNS if detail is DetailLevel.TIMES else ()),
    ]
    return [warehouse[name].drop(*excluded_columns) for name in names]
