"""Tests for reports with no exact SQL definition: approximate aggregates, ad hoc groupings and documents."""

import math

import numpy as np
import pandas as pd
import pytest
from ampyard.reporting import measures, queries, sessions
from ampyard.session import temporary_settings
from ampyard.warehouse.models import load_models
from tests.support import assert_rows_equal, run_reference_query, collect_rows


@pytest.fixture(scope="module")
def busy_fact(spark):
    """Build a fact table with a hot station key, null group keys and too many distinct values for exact sketches."""
    return spark.range(300_000).selectExpr(
        "element_at(array('XA', 'XA', 'XB', null), int(id % 4) + 1) as country_code",
        "if(id % 4 = 3, null, if(id % 3 = 0, 'hot', string(pmod(hash(id), 90000)))) as station_id",
        "date_add(date '2024-01-01', int(id % 67)) as session_date",
        "if(id < 3, null, 'Fast') as charger_class",
        "cast(exp(pmod(hash(id, 1), 9000) / 1000) as decimal(8,1)) as duration_min",
        "cast(if(id < 3 or id % 5 = 0, null, id % 7) as decimal(8,2)) as energy_kwh",
        "sqrt(id) as effective_price_eur_per_kwh",
    )


def test_approx_station_counts_are_within_tolerance(busy_fact):
    group_exprs = [
        "ifnull(country_code, '') as country",
        "trunc(session_date, 'MM') as month",
    ]
    pdf = busy_fact.selectExpr(*group_exprs, "station_id").toPandas()
    estimates = sessions.approx_active_stations(busy_fact).collect()
    assert len(estimates) == 3 * (3 + 1)
    for country, month, session_count, station_count in estimates:
        group = pdf[
            (pdf["country"] == (country or ""))
            & (month is None or pdf["month"] == month)
        ]
        assert session_count == len(group) and station_count == pytest.approx(
            group["station_id"].nunique(), rel=0.03
        )


def test_approx_percentile_rank_error_is_within_half_a_percent(busy_fact):
    pdf = busy_fact.fillna("", "charger_class").toPandas()
    profiles = sessions.approx_session_percentiles(busy_fact).collect()
    assert len(profiles) == 5
    for profile in profiles:
        group = pdf[pdf["charger_class"] == (profile.charger_class or "")]
        values = np.sort(group[profile.measure].dropna().astype(float))
        assert profile.n == len(values)
        for name, q in sessions.QUANTILES.items():
            min_rank = math.floor((q - 0.005) * profile.n)
            max_rank = math.ceil((q + 0.005) * profile.n) + 1
            lower_bound, upper_bound = values[
                np.clip([min_rank, max_rank], 1, profile.n) - 1
            ]
            assert lower_bound <= profile[name] <= upper_bound


def test_measures_support_arbitrary_filters_and_groupings(spark, odd):
    (fact_df,) = load_models(spark, odd, "fct_charging_sessions")
    measures_df = measures.session_measures(
        fact_df.where("session_hour < 12"), ["session_date", "session_hour"]
    )
    morning_pdf = (
        run_reference_query("fct_charging_sessions", odd)
        .to_pandas()
        .query("session_hour < 12")
    )
    expected = morning_pdf.groupby(["session_date", "session_hour"])[
        ["session_id", "station_id"]
    ].nunique()
    actual_df = measures_df.select(
        "session_date", "session_hour", "total_sessions", "active_stations"
    )
    assert_rows_equal(actual_df, expected.reset_index().itertuples(index=False))


def test_year_over_year_supports_network_totals(spark, odd):
    network_df = measures.sessions_year_over_year(
        *load_models(spark, odd, "fct_charging_sessions")
    )
    cities_by_month = run_reference_query("sessions_year_over_year", odd).group_by(
        "month"
    )
    monthly_totals = cities_by_month.aggregate(
        [("sessions", "sum"), ("prior_year_sessions", "sum")]
    )
    assert_rows_equal(network_df.drop("yoy_change"), collect_rows(monthly_totals))


def test_anomalies_are_written_in_descending_z_score_order(spark, sample, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        anomalies_df = queries.utilization_anomalies(spark, sample, str(tmp_path))
    part_files = sorted((tmp_path / "utilization_anomalies").glob("part-*"))
    z_scores = pd.concat(map(pd.read_csv, part_files))["z_utilization"]
    assert (
        len(part_files) > 1
        and len(z_scores) == anomalies_df.count()
        and z_scores.is_monotonic_decreasing
    )
