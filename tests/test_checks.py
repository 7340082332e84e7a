"""Tests for each data quality check on valid and invalid data, and for strict mode errors."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from barloom.cli import jobs
from barloom.models import suites
from barloom.operators import checks
from barloom.operators.checks import QualityError, Suite
from barloom.plans import deliveries, quality
from tests.support import make_df, collect_rows

SCHEMA = "id INT, ticker STRING, move DOUBLE"


@pytest.fixture
def declared(spark):
    return [
        *checks.not_null("ticker"),
        checks.in_set("listed", "ticker", ["A", "B"]),
        checks.in_set(
            "looked_up",
            "ticker",
            make_df(spark, "ticker STRING", [("A",), ("A",), ("B",), (None,)]),
        ),
        checks.between("bounded", "move", -1, 1),
        checks.between("positive", "move", 0, strict_low=True),
        checks.RowCheck("owner's rule", F.col("id") > 2),
        checks.UniqueCheck(("id", "ticker")),
        checks.UniqueCheck(("id",), "unique_id"),
        checks.RowCountCheck(),
        checks.QueryCheck(
            "lone_ids", "SELECT id FROM {table} GROUP BY id HAVING count(*) > 2"
        ),
    ]


def report(spark, suite_checks, rows):
    return checks.run_suites(
        {"moves": make_df(spark, SCHEMA, rows)}, [Suite("moves", "moves", suite_checks)]
    )


def test_valid_rows_pass_all_checks(spark, declared):
    report_df = report(spark, declared, [(1, "A", 1.0), (2, "B", None)])
    assert collect_rows(report_df, "element_count", "success") == [(2, True)] * len(
        declared
    )
    checks.raise_on_failures(report_df)


def test_reports_failure_count_per_check(spark, declared):
    rows = [
        (1, "Z", 1.00000001),
        (1, "Z", 0.0),
        (1, "Z", -1.0),
        (3, None, None),
        (3, "A", 0.5),
    ]
    assert dict(
        collect_rows(report(spark, declared, rows), "check_name", "unexpected_count")
    ) == {
        "not_null_ticker": 1,
        "listed": 3,
        "looked_up": 3,
        "bounded": 1,
        "positive": 2,
        "owner's rule": 2,
        "unique_key": 1,
        "unique_id": 2,
        "not_empty": 0,
        "lone_ids": 1,
    }


def test_empty_table_fails_only_row_count_check(spark, declared):
    with pytest.raises(QualityError, match=r"^moves: 1 failed check\(s\): not_empty$"):
        checks.raise_on_failures(report(spark, declared, []))


def test_uses_default_universe_without_instrument_table(spark):
    rows = [
        (date(2024, 1, 2), ticker, 1.0, 1.0, 1.0, 1.0, 1) for ticker in ("SPY", "ZZZ")
    ]
    failing_df = checks.get_failing_rows(
        make_df(spark, "raw_prices", rows),
        suites.raw_price_suite(date(2024, 1, 2)).checks,
    )
    assert collect_rows(failing_df, "ticker", "failed_checks") == [
        ("ZZZ", "known_ticker")
    ]


def test_strict_suite_writes_full_report_before_raising(spark, awkward_dir, warehouse):
    custom_checks = [checks.RowCheck("close_within_range", "close > high")]
    with pytest.raises(QualityError, match="close_within_range"):
        quality.suite_raw_prices(
            spark, awkward_dir, warehouse.root, strict=True, extra_checks=custom_checks
        )
    assert spark.read.parquet(f"{warehouse.root}/reports/raw_prices").count() == 14


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name",
    [
        "extract_prices_bulk",
        "import_history_files",
        "macro_series_parse",
        "manifest_check",
        "price_history_scan",
        "suite_failure_summary",
    ],
)
def test_strict_jobs_fail_on_dirty_tables(spark, awkward_dir, name):
    with pytest.raises(QualityError):
        jobs()[name](spark, awkward_dir, strict=True)


def test_strict_lookup_fails_on_ticker_without_bars(spark, awkward_dir):
    with pytest.raises(QualityError, match="No bars of 'NOWHERE'"):
        deliveries.price_history_scan(spark, awkward_dir, ticker="NOWHERE", strict=True)
