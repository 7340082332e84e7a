"""Test staging, marts and anomaly detection against hand-computed values, plus model publishing."""

import math
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from barloom.models import alerts, marts, staging
from barloom.operators.checks import QualityError
from barloom.plans import marts as jobs
from barloom.schemas import MARTS
from barloom.sources.catalog import Catalog
from barloom.warehouse.layout import CATALOG_PREFIX_SETTING
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    collect_rows,
    settings,
    write_tables,
)

pytestmark = pytest.mark.concurrent

MONDAY = date(2024, 1, 1)


def make_bars(closes, ticker="A", start=MONDAY):
    return [
        {
            "date": start + timedelta(days=n),
            "ticker": ticker,
            "high": 1.0,
            "low": 1.0,
            "close": float(close),
        }
        for n, close in enumerate(closes)
    ]


def make_returns_df(spark, **returns_by_ticker):
    rows = [
        (MONDAY + timedelta(days=n), ticker, value)
        for ticker, values in returns_by_ticker.items()
        for n, value in enumerate(values)
    ]
    return make_df(spark, "date DATE, ticker STRING, daily_return DOUBLE", rows)


def test_staging_normalizes_tickers_and_drops_only_invalid_bars(spark):
    (valid_bar,) = make_bars([1.0000005], " ibm\xa0 ")
    rows = [
        valid_bar,
        valid_bar | {"high": None},
        valid_bar | {"close": math.nan},
        valid_bar | {"low": -math.inf},
        valid_bar | {"low": 2.0},
    ]
    staged_df = staging.stage_prices(make_df(spark, "raw_prices", rows))
    assert collect_rows(staged_df, "ticker", "open", "close", "dividends") == [
        ("IBM\xa0", None, Decimal("1.000001"), 0)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_staging_raises_on_decimal_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="does not fit"
    ):
        staging.stage_prices(make_df(spark, "raw_prices", make_bars([1e12]))).collect()


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([100, 110, 99], [("0.1", "10"), ("-0.1", "-10")]),
        ([200, 200.000001], [("0.00000001", "0")]),
        ([200, 199.999999], [("-0.00000001", "0")]),
        ([1000, 1000.000499], [("0.0000005", "0")]),
        ([100, 0, 110], [("0.1", "10")]),
        ([1, 1e-7, 1], [("-1", "-100"), (None, None)]),
        ([1e-6, 999999999999], [("999999999998999999", "99999999999899999900")]),
    ],
)
def test_returns_are_rounded_once_half_away_from_zero(spark, closes, expected):
    returns = marts.daily_returns(
        staging.stage_prices(make_df(spark, "raw_prices", make_bars(closes)))
    )
    actual = [
        row[1:]
        for row in collect_rows(returns, "date", "daily_return", "daily_return_pct")
    ]
    assert actual == [tuple(text and Decimal(text) for text in row) for row in expected]


def test_volatility_requires_thirty_returns(spark):
    alternating = [0.01, -0.01] * 15
    returns = make_returns_df(
        spark,
        FULL=alternating,
        SHORT=alternating[1:],
        STEADY=[0.1] * 30,
        NULLS=[None] * 29 + [0.1],
    )
    assert [row[1:] for row in collect_rows(marts.volatility(returns))] == [
        ("FULL", Decimal("16.1459"), Decimal("1.017095"), 30),
        ("NULLS", None, None, 30),
        ("STEADY", 0, 0, 30),
    ]


def test_volatility_is_unaffected_by_outlier_outside_window(spark):
    volatility = marts.volatility(
        make_returns_df(spark, A=[1e12] + [0.01, -0.01] * 15 + [0.0] * 30)
    )
    values = [
        value
        for _, value in collect_rows(volatility, "date", "volatility_30d_daily_pct")
    ]
    assert (values[1], values[-1]) == (Decimal("1.017095"), 0)


def test_correlations(spark):
    alternating = [0.01, -0.01] * 15
    peer_returns = {
        "FLAT": [0.07] * 30,
        "GAPPY": [None, *alternating[1:]],
        "MIRROR": [-value for value in alternating],
        "SLOW": [0.01, 0.01, -0.01, -0.01] * 7 + [0.01, -0.01],
    }
    pairs = make_df(
        spark,
        "ticker_a STRING, ticker_b STRING",
        [("A", ticker) for ticker in peer_returns],
    )
    actual = marts.compute_rolling_correlations(
        marts.align_pair_returns(
            make_returns_df(spark, A=alternating, **peer_returns), pairs
        )
    )
    assert dict(collect_rows(actual, "ticker_b", "correlation_30d")) == {
        "FLAT": None,
        "GAPPY": 1,
        "MIRROR": -1,
        "SLOW": Decimal("0.0667"),
    }


def test_all_pairs_correlations_do_not_require_watchlists(spark, tmp_path):
    prices = [
        row
        for ticker in "ABCD"
        for row in make_bars([100 + n % 7 for n in range(31)], ticker)
    ]
    actual = jobs.fct_correlations(
        spark, write_tables(tmp_path, raw_prices=prices), all_pairs=True
    )
    assert collect_rows(actual, "ticker_a", "ticker_b") == list(combinations("ABCD", 2))


def test_anomaly_threshold_is_exclusive_and_uses_double_arithmetic(spark):
    rows = (
        make_bars([100, 110], "EXACT")
        + make_bars([100, 89], "FALL")
        + make_bars([1.0, 1.1], "JUST")
    )
    anomalies = alerts.find_recent_anomalies(
        make_df(spark, "raw_prices", rows), date(2024, 1, 3)
    )
    assert collect_rows(anomalies, "ticker", "return_pct") == [
        ("FALL", -11.0),
        ("JUST", 10.0),
    ]


def test_weekend_move_is_detected_only_with_lag_before_filter(spark):
    prices = make_df(
        spark,
        "raw_prices",
        make_bars([100], start=date(2024, 1, 5))
        + make_bars([120], start=date(2024, 1, 8)),
    )
    tuesday = date(2024, 1, 9)
    assert (
        collect_rows(alerts.digest(alerts.find_recent_anomalies(prices, tuesday))) == []
    )
    anomalies = alerts.find_recent_anomalies(prices, tuesday, lag_before_filter=True)
    assert collect_rows(alerts.digest(anomalies)) == [
        (
            1,
            "Price anomaly detected (1 event(s)):\n"
            "  A on 2024-01-08: 20.00% (close=120.00, prev=100.00)",
        )
    ]


def test_paginated_digest_contains_each_line_once_in_order(spark):
    rows = [row for ticker in "ABCDE" for row in make_bars([100, 150], ticker)]
    anomalies = alerts.find_recent_anomalies(
        make_df(spark, "raw_prices", rows), date(2024, 1, 3)
    )
    pages = collect_rows(alerts.paginate_digest(anomalies, lines_per_page=3))
    ((_, full_digest),) = collect_rows(alerts.digest(anomalies))
    assert [page[:2] for page in pages] == [(1, 2), (2, 2), (3, 1)]
    assert [
        line for page in pages for line in page[2].split("\n")[1:]
    ] == full_digest.split("\n")[1:]


def test_reads_input_table_partitioned_by_schema_column(spark, tmp_path):
    prices = make_df(spark, "raw_prices", make_bars([100, 110, 99]))
    prices.write.partitionBy("date").parquet(str(tmp_path / "raw_prices.parquet"))
    assert_same_rows(
        jobs.stg_prices(spark, str(tmp_path)).select("date"), prices.select("date")
    )
    assert collect_rows(
        jobs.fct_daily_returns(spark, str(tmp_path)), "daily_return"
    ) == [(-0.1,), (0.1,)]


def test_publish_table_does_not_replace_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE other_marts LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable("other_marts.fct_volatility")
    with pytest.raises(ValueError, match="would delete data"):
        Catalog(spark, str(tmp_path), "other_").publish_table(
            "fct_volatility", "elsewhere", "id INT"
        )
    assert spark.table("other_marts.fct_volatility").count() == 3


def test_refresh_publishes_views_tables_and_reports_idempotently(
    spark, awkward_dir, warehouse
):
    spark.conf.unset(CATALOG_PREFIX_SETTING)
    first_result = jobs.refresh_marts(spark, awkward_dir, warehouse.root).toArrow()
    assert {
        table.name: table.tableType for table in spark.catalog.listTables("staging")
    } == {
        "stg_prices": "VIEW",
        "stg_macro": "VIEW",
    }
    assert {table.name for table in spark.catalog.listTables("marts")} == set(MARTS)
    assert (
        dict(spark.table("staging.stg_prices").dtypes)["dividends"] == "decimal(18,6)"
    )
    assert (
        dict(spark.table("marts.fct_daily_returns").dtypes)["daily_return"]
        == "decimal(28,8)"
    )
    assert (
        spark.read.parquet(f"{warehouse.root}/reports/models").count()
        == 11 + 6 + 15 + 28
    )
    for path in list_data_files(warehouse.mart("fct_correlations").path):
        keys = pq.read_table(path, columns=["date", "ticker_a", "ticker_b"])
        assert [tuple(row.values()) for row in keys.to_pylist()] == collect_rows(keys)

    with pytest.raises(QualityError, match="stg_prices.unique_key"):
        jobs.refresh_marts(spark, awkward_dir, warehouse.root, strict=True)
    assert_same_rows(
        jobs.refresh_marts(spark, awkward_dir, warehouse.root), first_result
    )
