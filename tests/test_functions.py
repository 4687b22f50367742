"""Tests for column expressions against expected values from plain Python."""

from datetime import datetime, timedelta
from math import inf, nan

import pandas as pd
from pyspark.sql import functions as F

from candlemill.functions import calendar
from candlemill.functions.json_values import json_number, json_string, parse_json_strict
from candlemill.functions.market import price_limit_side
from candlemill.functions.numbers import finite_or_null, is_finite_array
from candlemill.sources.stores import create_local_df


def evaluate(spark, schema, rows, column):
    return [
        value
        for (value,) in create_local_df(spark, schema, rows).select(column).collect()
    ]


def test_trading_time_skips_weekends_and_preserves_time_of_day(spark):
    cases = [
        (datetime(2025, 3, 1, 2, 30) + timedelta(days=day), days_ahead)
        for day in range(14)
        for days_ahead in range(1, 12)
    ]
    actual = evaluate(
        spark,
        "time timestamp_ntz, ahead int",
        cases,
        calendar.trading_time_after("time", F.col("ahead")),
    )
    assert actual == [time + pd.offsets.BDay(days_ahead) for time, days_ahead in cases]


def test_price_limit_side_has_one_cent_tolerance_and_prefers_lower_limit(spark):
    cases = {
        (106.995, 100.0): 1,
        (106.98, 100.0): 0,
        (93.005, 100.0): -1,
        (93.02, 100.0): 0,
    }
    cases |= {(0.1, 0.1): -1, (5.0, None): 0}
    assert evaluate(
        spark, "price double, base double", cases, price_limit_side("price", "base")
    ) == list(cases.values())


def test_finite_checks_reject_nan_infinity_and_null(spark):
    values = [1.5, nan, inf, -inf, None]
    assert evaluate(spark, "x double", zip(values), finite_or_null("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    arrays = [*([0.0, value] for value in values), [0.0], None]
    assert (
        evaluate(spark, "x array<double>", zip(arrays), is_finite_array("x", 2))
        == [True] + [False] * 6
    )


def test_json_extraction_returns_null_for_malformed_or_mistyped_values(spark):
    # Synthetic JSON inputs, most of them intentionally invalid.
    cases = {"1.5": (1.5, None), '"1.5"': (None, "1.5"), " 2 ": (2.0, None)}
    cases |= dict.fromkeys(
        ["true", "null", "[1]", "1 2", "1,2", "1]", "NaN", "1e999", "'a'", "", None],
        (None, None),
    )
    parsed = parse_json_strict("text")
    actual = evaluate(
        spark,
        "text string",
        zip(cases),
        F.struct(json_number(parsed), json_string(parsed)),
    )
    assert actual == list(cases.values())
