"""Jobs that run the data quality suites. With ``strict``, failures raise after all checks run."""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import SNAPSHOT_DATE
from barloom.functions.numbers import nullify_non_finite
from barloom.models import marts, suites
from barloom.operators.checks import (
    Check,
    Suite,
    raise_on_failures,
    get_failing_rows,
    summarize,
)
from barloom.plans import shared
from barloom.schemas import MARTS, OHLCV, PRICE_KEY
from barloom.sources.inputs import read_table, read_tables
from barloom.sources.scratch import materialize
from barloom.warehouse.layout import Warehouse
from barloom.warehouse.reporting import alerting_job, audit_marts, write_report


def _build_derived_models(
    spark: SparkSession, data_dir: str, names: set[str]
) -> dict[str, DataFrame]:
    """Build the named models from the stored tables, computing shared daily returns only once."""

    @cache
    def build_returns() -> DataFrame:
        returns = shared.daily_returns(spark, data_dir)
        return materialize(returns) if len(names & MARTS.keys()) > 1 else returns

    def build_correlations() -> DataFrame:
        pairs = shared.watched_pairs(spark, data_dir)
        return marts.compute_rolling_correlations(
            marts.align_pair_returns(build_returns(), pairs)
        )

    builders = {
        "raw_prices": lambda: nullify_non_finite(
            read_table(spark, data_dir, "raw_prices")
        ),
        "stg_prices": lambda: shared.staged_prices(spark, data_dir),
        "stg_macro": lambda: shared.staged_macro(spark, data_dir),
        "fct_daily_returns": build_returns,
        "fct_volatility": lambda: marts.volatility(build_returns()),
        "fct_correlations": build_correlations,
        "fct_macro_overlay": lambda: marts.macro_overlay(
            build_returns(), builders["stg_macro"]()
        ),
    }
    return {name: builders[name]() for name in names}


def _run_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    checks: Sequence[Suite],
    as_of: date,
    strict: bool,
) -> DataFrame:
    report_name = (
        checks[0].name if len({suite.name for suite in checks}) == 1 else "suites"
    )
    with alerting_job(spark, output_dir, f"check_{report_name}", as_of) as warehouse:
        tables = _build_derived_models(
            spark, data_dir, {suite.model for suite in checks}
        )
        report = write_report(warehouse, report_name, tables, checks, as_of)
        if strict:
            raise_on_failures(report)
    return report


def suite_raw_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    strict: bool = False,
    extra_checks: Sequence[Check] = (),
) -> DataFrame:
    """Run the thirteen built-in checks and any ``extra_checks`` on the stored prices."""
    suite = suites.raw_price_suite(
        as_of, read_table(spark, data_dir, "instruments"), extra_checks
    )
    report = _run_quality_report(spark, data_dir, output_dir, [suite], as_of, strict)
    return report.drop("suite_name", "model_name")


def suite_daily_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Run the eleven checks on the daily returns."""
    suite = suites.daily_return_suite(read_table(spark, data_dir, "instruments"))
    report = _run_quality_report(spark, data_dir, output_dir, [suite], as_of, strict)
    return report.drop("suite_name", "model_name")


def suite_volatility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Run the six checks on the rolling volatility."""
    suite = suites.volatility_suite()
    report = _run_quality_report(spark, data_dir, output_dir, [suite], as_of, strict)
    return report.drop("suite_name", "model_name")


def staging_model_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Run the fifteen key, not-null and accepted-value tests on the staging models."""
    tests = suites.staging_tests(
        *read_tables(spark, data_dir, "instruments", "macro_series")
    )
    return _run_quality_report(spark, data_dir, output_dir, tests, as_of, strict).drop(
        "suite_name"
    )


def mart_model_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Run the twenty-eight key, not-null and accepted-value tests on the marts."""
    tests = suites.mart_tests(read_table(spark, data_dir, "instruments"))
    return _run_quality_report(spark, data_dir, output_dir, tests, as_of, strict).drop(
        "suite_name"
    )


def published_mart_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date = SNAPSHOT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Audit the marts stored in ``output_dir`` for corruption introduced after publishing.

    Runs all mart suites and tests, and reconciles the rows per date with what was published.
    Only the instruments table is read from ``data_dir``, and no mart is rebuilt.
    """
    with alerting_job(spark, output_dir, "published_mart_audit", as_of) as warehouse:
        report = audit_marts(
            warehouse, read_table(spark, data_dir, "instruments"), as_of
        )
        if strict:
            raise_on_failures(report)
    return report


def suite_failure_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Summarize the status and failed checks of the raw price, returns and volatility suites."""
    tickers = read_table(spark, data_dir, "instruments")
    checks = [
        suites.raw_price_suite(as_of, tickers),
        suites.daily_return_suite(tickers),
        suites.volatility_suite(),
    ]
    return summarize(
        _run_quality_report(spark, data_dir, output_dir, checks, as_of, strict)
    )


def raw_price_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Copy invalid stored price rows to a quarantine table, with the names of the failed checks."""
    suite = suites.raw_price_suite(as_of, read_table(spark, data_dir, "instruments"))
    prices = nullify_non_finite(read_table(spark, data_dir, "raw_prices"))
    failing_rows = get_failing_rows(prices.select(*PRICE_KEY, *OHLCV), suite.checks)
    return Warehouse.at(spark, output_dir).save(
        f"quarantine/raw_prices/run_date={as_of}", failing_rows
    )
