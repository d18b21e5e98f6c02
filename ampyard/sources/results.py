"""Storage for the analysis results consumed by reports and exports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ampyard.session import resolve_output_dir, create_single_partition_df
from ampyard.sources.tables import Table

# File format and schema of each saved result.
_RESULT_SPECS = {
    "warehouse_data_tests": (
        "csv",
        "model string, column_name string, test string, failures bigint, passed boolean",
    ),
    "warehouse_integrity_checks": (
        "csv",
        "check_name string, rows_checked bigint, violations bigint, passed boolean",
    ),
    "demand_drivers_ols": (
        "csv",
        "driver string, coefficient double, p_value double, significant_at_5pct boolean",
    ),
    "demand_ols_summary": (
        "json",
        """n bigint, r_squared double, adj_r_squared double, f_statistic double, log_likelihood double,
        aic double, bic double, skew double, kurtosis double, jarque_bera double, omnibus double,
        durbin_watson double, condition_number double""",
    ),
    "demand_poisson_drivers": (
        "csv",
        "driver string, coefficient_log_scale double, pct_effect double, std_error double, p_value double",
    ),
    "demand_poisson_city_effects": ("parquet", "city_key string, intercept double"),
    "demand_model_validation": (
        "csv",
        """driver string, truth double, estimate double, ci_low double, ci_high double, inside boolean,
        n_inside int""",
    ),
    "demand_model_diagnostics": (
        "json",
        """observations bigint, cities bigint, mean_sessions double, dispersion double, durbin_watson double,
        corr_congestion_weekend double, pooled_temp_effect_share double, effects_recovered boolean,
        dispersion_plausible boolean""",
    ),
    "utilization_anomalies": (
        "csv",
        """station_id string, city_name string, session_date date, utilization_rate double,
        z_utilization double""",
    ),
    "demand_forecast": (
        "csv",
        "city_key string, city_name string, date date, forecast_sessions double, type string",
    ),
    "forecast_backtest": (
        "csv",
        """city_key string, origin date, model string, abs_err double, actual_sum bigint, mae double,
        mase double""",
    ),
    "forecast_city_wape": (
        "csv",
        "city_key string, origins bigint, holt_winters double, weekday_mean_4w double",
    ),
    "expansion_candidates": (
        "csv",
        """city_key string, cluster_no int, city_name string, candidate_latitude double,
        candidate_longitude double, nearest_existing_station_km double, expansion_candidate boolean""",
    ),
    "expansion_stress_test": (
        "json",
        """centres bigint, observed bigint, null_counts array<bigint>, null_mean double, null_p5 double,
        null_p95 double, p_value double, pooled_rho double, pooled_p_value double,
        flagged_by_threshold_km map<string, bigint>, lowest_city_rho double, highest_city_rho double,
        flagged_by_seed array<bigint>, fewest_flagged bigint, most_flagged bigint""",
    ),
    "headline_insights": (
        "json",
        """sessions bigint, stations bigint, cities bigint, total_energy_kwh decimal(18,2),
        total_revenue_eur decimal(18,2), first_start timestamp_ntz, last_start timestamp_ntz,
        highest_city string, highest_utilization double, lowest_city string, lowest_utilization double""",
    ),
}

_EXPORTED_RESULTS = (
    "demand_forecast",
    "expansion_candidates",
    "utilization_anomalies",
    "demand_drivers_ols",
)


class ResultStore:
    """Reads and writes the results in one directory, which defaults to a new, empty one."""

    def __init__(self, spark: SparkSession, results_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, results_dir)

    def table(self, name: str) -> Table:
        file_format, schema = _RESULT_SPECS[name]
        return Table(self.spark, self.folder, name, schema, file_format)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the result `name` and return a DataFrame that reads the saved table."""
        self.table(name).replace(df)
        return self[name]

    def save_rows(self, name: str, rows: Iterable[Sequence]) -> DataFrame:
        """Like `save`, for a few rows given in the result's column order."""
        return self.save(
            name, create_single_partition_df(self.spark, rows, self.table(name).schema)
        )

    def for_reporting_tool(self) -> list[Table]:
        """Return the result tables that are exported with the warehouse tables."""
        return [self.table(name) for name in _EXPORTED_RESULTS]

    def __contains__(self, name: str) -> bool:
        return self.table(name).is_complete()

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()
