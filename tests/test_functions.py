"""Test column expressions on edge-case values."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from barloom.functions import dates, numbers, text
from tests.support import make_df


def apply_column_function(spark, data_type, column_fn, inputs):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(zip(inputs, df.select(column_fn(F.col("x"))).toArrow()[0].to_pylist()))


def test_session_date_keeps_local_date_and_rejects_invalid_input(spark):
    valid = {
        "2024-01-02T00:00:00+09:00": date(2024, 1, 2),
        "2024-02-29 23:00-05:00": date(2024, 2, 29),
    }
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "2024-1-2",
            "2024-01-2T",
            "2024",
            "0000-01-01",
            "٢٠٢٤-01-02",
            "",
            None,
        ]
    )
    assert (
        apply_column_function(spark, "STRING", dates.session_date, valid | invalid)
        == valid | invalid
    )


def test_hour_truncation_ignores_utc_offsets_and_dst(spark):
    string_cases = {
        "2024-03-10T02:30:00-05:00": datetime(2024, 3, 10, 2),
        "2024-03-10 02:30": None,
        "2024-03-10T24:00": None,
        "2024-03-10T02:60": None,
    }
    assert (
        apply_column_function(spark, "STRING", dates.wall_clock_hour, string_cases)
        == string_cases
    )
    timestamp_cases = {
        datetime(2024, 3, 10, 2, 59, 59, 999999): datetime(2024, 3, 10, 2)
    }
    assert (
        apply_column_function(spark, "TIMESTAMP_NTZ", dates.hour_start, timestamp_cases)
        == timestamp_cases
    )


def test_in_period_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="2wk"):
        dates.in_period("2wk", date(2024, 1, 1), F.col("date"))


def test_parse_number_accepts_only_plain_finite_decimals(spark):
    valid = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01}
    invalid = dict.fromkeys(
        [
            ".",
            " 1",
            "1\n",
            "1,000",
            "5%",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            "",
            None,
        ]
    )
    assert (
        apply_column_function(spark, "STRING", numbers.parse_number, valid | invalid)
        == valid | invalid
    )


def test_parse_integer(spark):
    cases = {"12": 12, "-1": -1, "1.0": None, "1e3": None, " 1": None, "9" * 20: None}
    assert apply_column_function(spark, "STRING", numbers.parse_integer, cases) == cases


def test_non_finite_numbers_become_null(spark):
    df = make_df(spark, "x DOUBLE", [(math.nan,), (math.inf,), (-math.inf,), (-1e308,)])
    assert numbers.nullify_non_finite(df).toArrow()["x"].to_pylist() == [
        None,
        None,
        None,
        -1e308,
    ]


def test_two_decimals_rounds_shortest_repr_half_away_from_zero(spark):
    cases = {
        2.675: "2.68",
        -1.005: "-1.01",
        1234567.0: "1234567.00",
        1e21: f"1{'0' * 21}.00",
        -0.0: "0.00",
    }
    assert apply_column_function(spark, "DOUBLE", text.two_decimals, cases) == cases


def test_chat_payload_round_trips(spark):
    message = 'a "quote", a \\, a\ttab, ü and 📉\n'
    (payload,) = apply_column_function(
        spark, "STRING", lambda x: text.chat_payload(x, "desk"), [message]
    ).values()
    assert json.loads(payload) == {"text": f":warning: *desk*\n{message}"}
