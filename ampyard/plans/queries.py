"""Entry points for multi-stage jobs. Pass the same `output` to resume a previous run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.plans import merges
from ampyard.plans.daily import run_daily_load
from ampyard.plans.full_run import STAGES, Analyses, FullRun
from ampyard.session import map_concurrently, materialize, resolve_output_dir
from ampyard.sources import billing
from ampyard.sources.raw import RawSources
from ampyard.sources.results import ResultStore
from ampyard.warehouse.models import Warehouse, load_models


def end_to_end_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    stop_on_failure: bool = False,
    first_stage: str = STAGES[0],
) -> DataFrame:
    """Clean, load, model, test, analyse, validate, export and report; return each output's row count."""
    full_run = FullRun(
        spark,
        RawSources(spark, source),
        resolve_output_dir(spark, output),
        stop_on_failure,
    )
    return full_run.run(first_stage)
