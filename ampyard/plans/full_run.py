"""End-to-end pipeline, from raw extracts to exports and reports."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ampyard.cleaning.sources import cleaned_csv_table, write_clean_sources
from ampyard.demand import pooled
from ampyard.demand.observations import city_panel, model_rows
from ampyard.demand.validation import validate_models
from ampyard.forecasting.backtest import save_backtest
from ampyard.forecasting.outlook import demand_forecast
from ampyard.quality import suites
from ampyard.reporting.explorer import write_explorer_document
from ampyard.reporting.insights import write_insights
from ampyard.reporting.utilization import station_demand_summary, utilization_anomalies
from ampyard.session import (
    map_concurrently,
    materialize,
    run_concurrently,
    create_single_partition_df,
)
from ampyard.siting import expansion
from ampyard.siting.hotspots import HotspotSearch
from ampyard.siting.maps import write_station_map
from ampyard.sources.raw import RawSources
from ampyard.sources.results import ResultStore
from ampyard.sources.schemas import CLEAN_SCHEMAS
from ampyard.warehouse import build
from ampyard.warehouse.models import (
    SOURCES_FOLDER,
    TABLES,
    TABLES_FOLDER,
    Warehouse,
    read_loaded_sources,
)

logger = logging.getLogger(__name__)

STAGES = (
    "clean",
    "load",
    "model",
    "test",
    "analysis",
    "validation",
    "export",
    "report",
)
SAVED_RESULTS = {
    "test": ("warehouse_data_tests", "warehouse_integrity_checks"),
    "analysis": (
        "demand_drivers_ols",
        "utilization_anomalies",
        "demand_forecast",
        "expansion_candidates",
    ),
    "validation": (
        "demand_model_validation",
        "forecast_backtest",
        "expansion_stress_test",
    ),
    "report": ("headline_insights",),
}


class Analyses:
    """Runs analyses on a warehouse. Each analysis method saves the result of the same name."""

    def __init__(self, warehouse: Warehouse, results: ResultStore):
        self._results = results
        self._demand = warehouse["city_daily_demand"]
        self._cities = warehouse["dim_city"]
        self._utilization = warehouse["station_utilization"]
        self._stations = materialize(
            station_demand_summary(warehouse["dim_station"], self._utilization)
        )
        self._search = HotspotSearch(self._stations)

    def save(self, *names: str) -> None:
        """Run the named analyses concurrently and save their results."""
        map_concurrently(self._results.spark, lambda name: getattr(self, name)(), names)

    def demand_drivers_ols(self) -> None:
        observations = model_rows(self._demand)
        fit = pooled.fit_pooled(observations)
        self._results.save(
            "demand_drivers_ols",
            pooled.coefficient_table(observations.sparkSession, fit),
        )
        self._results.save("demand_ols_summary", pooled.summary(observations, fit))

    def utilization_anomalies(self) -> None:
        self._results.save(
            "utilization_anomalies", utilization_anomalies(self._utilization)
        )

    def demand_forecast(self) -> None:
        self._results.save(
            "demand_forecast", demand_forecast(self._demand, self._cities)
        )

    def expansion_candidates(self) -> None:
        candidates = expansion.save_candidates(self._search, self._results)
        write_station_map(self._stations, candidates, self._results.folder)

    def demand_model_validation(self) -> None:
        validate_models(city_panel(model_rows(self._demand)), self._results)

    def forecast_backtest(self) -> None:
        save_backtest(self._demand, self._results)

    def expansion_stress_test(self) -> None:
        expansion.save_stress_test(
            self._search, self._stations, self._cities, self._results
        )


class StageFailed(Exception):
    """Raised when a pipeline stage fails. The run can be resumed from `stage`."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"The run stopped in stage '{stage}': {cause}")
        self.stage = stage


@dataclass
class FullRun:
    """A pipeline run in the `output` directory. Each stage reads upstream outputs and overwrites its own."""

    spark: SparkSession
    raw: RawSources
    output: str
    stop_on_failed_tests: bool = False

    def run(self, first_stage: str = STAGES[0]) -> DataFrame:
        """Run the stages starting at `first_stage`, then read back each output and return its row count."""
        steps = {
            "clean": self._clean,
            "load": self._load,
            "model": self._model,
            "test": self._test,
            "analysis": lambda: self._analyses.save(*SAVED_RESULTS["analysis"]),
            "validation": lambda: self._analyses.save(*SAVED_RESULTS["validation"]),
            "export": self._export,
            "report": self._report,
        }
        for stage in STAGES[STAGES.index(first_stage) :]:
            logger.info("Starting stage '%s'", stage)
            try:
                steps[stage]()
            except Exception as exc:
                raise StageFailed(stage, exc) from exc

        outputs = {("model", name): self._warehouse[name] for name in TABLES}
        for stage, names in SAVED_RESULTS.items():
            outputs |= {(stage, name): self._results[name] for name in names}
        counts = build.row_counts(outputs)
        return create_single_partition_df(
            self.spark, counts, "stage string, output string, row_count bigint"
        )

    @cached_property
    def _results(self) -> ResultStore:
        return ResultStore(self.spark, f"{self.output}/results")

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse.over(self.spark, self.output)

    @cached_property
    def _analyses(self) -> Analyses:
        return Analyses(self._warehouse, self._results)

    def _clean(self) -> None:
        write_clean_sources(
            self.spark, self.raw, f"{self.output}/cleaned", gzipped=True
        )

    def _load(self) -> None:
        cleaned = {
            name: cleaned_csv_table(self.spark, f"{self.output}/cleaned", name).read()
            for name in CLEAN_SCHEMAS
        }
        build.load_sources(self.spark, cleaned, f"{self.output}/{SOURCES_FOLDER}")

    def _model(self) -> None:
        warehouse = Warehouse(self.spark, read_loaded_sources(self.spark, self.output))
        build.build_models(warehouse, f"{self.output}/{TABLES_FOLDER}")

    def _test(self) -> None:
        warehouse = self._warehouse
        results = self._results
        reports = run_concurrently(
            self.spark,
            lambda: results.save(
                "warehouse_data_tests", suites.run_data_tests(warehouse)
            ),
            lambda: results.save(
                "warehouse_integrity_checks", suites.run_integrity_checks(warehouse)
            ),
        )
        for report in reports:
            suites.signal_failures(report, self.stop_on_failed_tests)

    def _export(self) -> None:
        build.export_tables(self._warehouse, f"{self.output}/exports")
        build.export_results(
            self._results.for_reporting_tool(), f"{self.output}/exports"
        )

    def _report(self) -> None:
        warehouse = self._warehouse
        results = self._results
        run_concurrently(
            self.spark,
            lambda: write_insights(
                warehouse["stg_charging_sessions"], warehouse["dim_station"], results
            ),
            lambda: write_explorer_document(warehouse, results),
        )
