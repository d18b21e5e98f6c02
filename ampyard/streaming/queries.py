"""Entry points that stream billing records from a directory of raw extracts.

Each processes the files that have arrived since its last run with the same `output`, then stops.
`files_per_batch` limits the micro-batch size, which matters when there is a backlog.
"""

from pyspark.sql import DataFrame, SparkSession

from ampyard.session import materialize, resolve_output_dir
from ampyard.sources.raw import RawSources
from ampyard.streaming import retries
from ampyard.warehouse.models import load_models


def _stations(spark: SparkSession, source: str, model_name: str) -> DataFrame:
    return materialize(*load_models(spark, source, model_name))
