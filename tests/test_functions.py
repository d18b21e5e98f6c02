"""Tests for column expressions against hand-computed cases and pure Python equivalents."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ampyard.functions import dates
from ampyard.functions.numbers import rounded_quotient, to_decimal
from ampyard.functions.text import WHITE_SPACE, canonical_label
from ampyard.session import create_single_partition_df


def evaluate(spark, data_type, values, expression):
    df = create_single_partition_df(
        spark, [[value] for value in values], f"value {data_type}"
    )
    return df.select(expression).toArrow().column(0).to_pylist()


def test_billing_timestamps_are_parsed_strictly(spark_at_scale):
    cases = {
        "2024-03-04 10:00:59": datetime(2024, 3, 4, 10, 0, 59),
        "2024-03-31T02:30:00.123456789": datetime(2024, 3, 31, 2, 30, 0, 123456),
        "2024-03-04 10:00:00.5": datetime(2024, 3, 4, 10, 0, 0, 500000),
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
    }
    # Synthetic malformed timestamps.
    invalid = [
        "29/02/2023 10:00",
        "4/3/2024 10:00",
        "04/03/2024 10:00:00",
        "2024-03-04 24:00:00",
        "",
        None,
    ]
    invalid += [
        "2024-03-04",
        "2024-03-04 10:00",
        "2024-03-04 10:00:00Z",
        "2024-03-04 10:00:00\n",
        "now",
    ]
    invalid += [
        " 2024-03-04 10:00:00",
        "2024-03-04 10:00:60",
        "2024-03-04 10:00:00.",
        "0000-01-01 00:00:00",
    ]
    actual = evaluate(
        spark_at_scale, "string", [*cases, *invalid], dates.parse_billing_time("value")
    )
    assert actual == [*cases.values(), *[None] * len(invalid)]


def test_dates_and_months_are_parsed_strictly(spark):
    inputs = [
        "2024-02-29",
        "2024-02",
        "2024-2-9",
        "2023-02-29",
        "2024",
        "2024-02-29 10:00:00",
        None,
    ]
    value_col = col("value")
    assert (
        evaluate(spark, "string", inputs, dates.parse_day(value_col))
        == [date(2024, 2, 29)] + [None] * 6
    )
    assert (
        evaluate(spark, "string", inputs, dates.parse_month(value_col))
        == [date(2024, 2, 1)] * 2 + [None] * 5
    )


def test_formats_timestamps_in_both_billing_formats(spark_at_scale):
    timestamps = [datetime(2024, 3, 31, 2, 30), datetime(2025, 1, 2, 3, 4, 5, 60000)]
    formats = {
        dates.format_iso_time: "%Y-%m-%d %H:%M:%S.%f",
        dates.format_day_first_time: "%d/%m/%Y %H:%M",
    }
    for formatter, pattern in formats.items():
        actual = evaluate(
            spark_at_scale, "timestamp_ntz", timestamps, formatter(col("value"))
        )
        assert actual == [timestamp.strftime(pattern) for timestamp in timestamps]


def test_labels_are_trimmed_and_title_cased(spark):
    rng = random.Random(1)
    labels = [
        "".join(rng.choices("abCÉéñ -&2'\t\xa0\u3000", k=rng.randrange(9)))
        for _ in range(2000)
    ]
    tokenized = (
        [
            ("".join(chars))
            for _, chars in groupby(label.strip(WHITE_SPACE), str.isalpha)
        ]
        for label in labels
    )
    expected = ["".join(token.capitalize() for token in tokens) for tokens in tokenized]
    assert (
        evaluate(spark, "string", labels, canonical_label("value", ("CHAdeMO",)))
        == expected
    )


def test_canonical_spellings_apply_to_whole_labels_only(spark):
    labels = ["CHADEMO", "\xa0chademo\t", "chademo plug", None]
    actual = evaluate(spark, "string", labels, canonical_label("value", ("CHAdeMO",)))
    assert actual == ["CHAdeMO", "CHAdeMO", "Chademo Plug", None]


def test_to_decimal_rounds_shortest_decimal_representation(spark):
    numbers = [1.005, -2.675, 999_999.994, 999_999.995, math.nan, -math.inf, None]
    actual = evaluate(spark, "double", numbers, to_decimal("value", 8, 2))
    assert actual == [
        Decimal("1.01"),
        Decimal("-2.68"),
        Decimal("999999.99"),
        None,
        None,
        None,
        None,
    ]


def test_quotients_round_half_away_from_zero(spark):
    amounts = [Decimal(cents) / 100 for cents in range(-500, 500)]
    actual = evaluate(
        spark, "decimal(8,2)", amounts, rounded_quotient(col("value"), lit(40), 4)
    )
    assert actual == [
        (amount / 40).quantize(Decimal("0.0001"), ROUND_HALF_UP) for amount in amounts
    ]
    assert evaluate(
        spark, "int", [0, None], rounded_quotient(lit(1), col("value"), 2)
    ) == [None, None]
