"""Entry points that model daily demand from a folder of raw extracts or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ampyard.cleaning.sessions import DetailLevel
from ampyard.session import materialize, create_single_partition_df
from ampyard.sources.results import ResultStore
from ampyard.warehouse.models import load_models
