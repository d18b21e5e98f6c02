"""Tests for the generic operators against brute-force implementations, with and without broadcast joins."""

import random
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, when

from ampyard.operators.copies import (
    deduplicate_keep_earliest,
    deduplicate_keep_latest,
    subtract_kept_rows,
)
from ampyard.operators.gaps import densify, interpolate, nearest_non_null
from ampyard.operators.joins import lookup_join, get_matching_history, upsert
from ampyard.operators.ranking import with_mean_rank, with_position
from ampyard.session import create_single_partition_df, temporary_settings
from tests.support import assert_rows_equal

DUPLICATE_RECORD_SCHEMA = "id string, label string, amount double, time int"


@pytest.fixture
def copies():
    rng = random.Random(2)
    choices = (
        "abcdefghij",
        [None, "", "B", "a", "é", "\uff21", "\U0001f50c"],
        [None, -1.0, 2.0],
        [1, 2],
    )
    return [tuple(map(rng.choice, choices)) for _ in range(90)]


@pytest.fixture
def many_ranges(either_spark):
    with temporary_settings(
        either_spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield either_spark


def test_deduplicate_keep_earliest_breaks_ties_by_code_point_with_nulls_last(
    spark, copies
):
    sorted_rows = sorted(
        copies,
        key=lambda row: (row[3], *((v is None, v) for v in row[1:3])),
        reverse=True,
    )
    earliest = {row[0]: row for row in sorted_rows}
    counts = Counter(row[0] for row in copies)
    df = create_single_partition_df(spark, copies, DUPLICATE_RECORD_SCHEMA).repartition(
        5
    )
    expected = [(*row, counts[key]) for key, row in earliest.items()]
    assert_rows_equal(deduplicate_keep_earliest(df, "id", "time", "copies"), expected)
    assert_rows_equal(
        deduplicate_keep_earliest(df.drop("amount"), "id", "time"),
        [(*r[:2], r[3]) for r in earliest.values()],
    )


def test_deduplicate_keep_latest_preserves_nulls_in_latest_record(spark):
    df = create_single_partition_df(
        spark,
        [("a", "old", 1.0, 1), ("a", None, None, 2), ("b", "only", 3.0, 1)],
        DUPLICATE_RECORD_SCHEMA,
    )
    assert_rows_equal(
        deduplicate_keep_latest(df, ["id"], ["time"]),
        [("a", None, None, 2), ("b", "only", 3.0, 1)],
    )


def test_subtract_kept_rows_returns_multiset_difference(spark, copies):
    rows = copies + copies[:1] * 20_001
    kept_rows = copies[::3]
    difference_df = subtract_kept_rows(
        create_single_partition_df(spark, rows, DUPLICATE_RECORD_SCHEMA),
        create_single_partition_df(spark, kept_rows, DUPLICATE_RECORD_SCHEMA),
    )
    assert_rows_equal(difference_df, (Counter(rows) - Counter(kept_rows)).elements())


@pytest.mark.parametrize(("spread_by", "salts"), [("id", 1), ("id", 8), (None, 8)])
def test_lookup_join_matches_left_join(either_spark, copies, spread_by, salts):
    names = {"": "blank", "a": "first", "unused": "none"}
    lookup_df = create_single_partition_df(
        either_spark, [*names.items(), (None, "never")], "label string, name string"
    )
    joined_df = lookup_join(
        create_single_partition_df(either_spark, copies, DUPLICATE_RECORD_SCHEMA),
        lookup_df,
        ["label"],
        spread_by,
        salts=salts,
    )
    assert_rows_equal(
        joined_df.select("id", "label", "name"),
        [(*row[:2], names.get(row[1])) for row in copies],
    )


def test_lookup_join_preserves_rows_not_requiring_lookup(either_spark, copies):
    lookup_df = create_single_partition_df(
        either_spark, [("a", 7)], "id string, code int"
    )
    needs_lookup = col("amount") > 0
    joined_df = lookup_join(
        create_single_partition_df(either_spark, copies, DUPLICATE_RECORD_SCHEMA),
        lookup_df,
        ["id"],
        spread_by="label",
        only=needs_lookup,
    )
    expected = [
        (key, 7 if (key, amount) == ("a", 2.0) else None)
        for key, _, amount, _ in copies
    ]
    assert_rows_equal(joined_df.select("id", when(needs_lookup, col("code"))), expected)


def test_get_matching_history_returns_distinct_matching_keys(either_spark):
    history_df = create_single_partition_df(either_spark, zip("aabcdz"), "id string")
    batch_df = create_single_partition_df(either_spark, zip("aacx"), "id string")
    assert_rows_equal(get_matching_history(history_df, batch_df, "id"), zip("ac"))
    assert_rows_equal(get_matching_history(history_df, batch_df.limit(0), "id"), [])


def test_upsert_replaces_whole_rows(spark):
    target_df = create_single_partition_df(
        spark, [("a", 1), ("b", 2), ("c", None)], "id string, value int"
    )
    updates_df = create_single_partition_df(
        spark, [("b", None), ("c", None), ("d", None)], "id string, value int"
    )
    expected = [
        ("a", 1, "kept"),
        ("b", None, "updated"),
        ("c", None, "updated"),
        ("d", None, "inserted"),
    ]
    assert_rows_equal(upsert(target_df, updates_df, ["id"]), expected)


def test_row_numbers_and_ranks_continue_across_range_partitions(many_ranges):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabc"), rng.choice([0, 0, 0, *range(12)]), row_id)
        for row_id in range(600)
    ]
    df = create_single_partition_df(
        many_ranges, rows, "team string, score int, id int"
    ).repartition(4)
    pdf = pd.DataFrame(rows, columns=df.columns)
    scores_by_team = pdf.groupby("team")["score"]

    global_position_df = with_position(df, [desc("score"), "id"]).select(
        "id", "position"
    )
    assert_rows_equal(
        global_position_df,
        enumerate(map(int, pdf["score"].rank(method="first", ascending=False))),
    )
    team_position_df = with_position(df, ["score", "id"], within=["team"]).select(
        "id", "position"
    )
    assert_rows_equal(
        team_position_df, enumerate(map(int, scores_by_team.rank(method="first")))
    )
    mean_rank_df = with_mean_rank(df, "score", "id", within=["team"]).select(
        "id", "rank"
    )
    assert_rows_equal(mean_rank_df, enumerate(scores_by_team.rank(method="average")))


def test_gaps_are_filled_by_position_within_each_series(spark):
    observed = {
        "a": [None, "0.0", None, None, None, "-0.1", None, "4.0", None],
        "b": [None, None],
        "c": ["9.9"],
    }
    interpolated = {
        "a": ["0.0", "0.0", "0.0", "-0.1", "-0.1", "-0.1", "2.0", "4.0", "4.0"],
        "c": ["9.9"],
    }
    filled = {
        "a": ["0.0", "0.0", "0.0", "0.0", "0.0", "-0.1", "-0.1", "4.0", "4.0"],
        "c": ["9.9"],
    }

    def to_rows(series):
        points = (
            (key, i, text) for key in series for i, text in enumerate(series[key])
        )
        return [(key, i * i, text and Decimal(text)) for key, i, text in points]

    df = create_single_partition_df(
        spark, reversed(to_rows(observed)), "series string, day int, value decimal(5,1)"
    )
    assert_rows_equal(
        interpolate(df, "value", "series", "day"), to_rows(observed | interpolated)
    )
    assert_rows_equal(
        df.withColumn("value", nearest_non_null("value", "series", "day")),
        to_rows(observed | filled),
    )


def test_densify_includes_series_with_null_key(spark):
    df = create_single_partition_df(
        spark, [(None, 1, 5), ("a", 9, 6)], "series string, step int, value int"
    )
    expected = [(None, 1, 5), (None, 2, None), ("a", 1, None), ("a", 2, None)]
    assert_rows_equal(densify(df, ["series"], "step", lit([1, 2])), expected)
