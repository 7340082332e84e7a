"""Audit jobs for load volumes, row count reconciliation, completeness and freshness."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import SNAPSHOT_DATE
from barloom.models import audits, operations
from barloom.operators.checks import QualityError
from barloom.plans import shared
from barloom.sources.inputs import read_table, read_tables
from barloom.warehouse.layout import Warehouse


def manifest_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find tickers with no upload in a run's manifest. If ``strict``, raise when any are found."""
    gaps = audits.find_manifest_gaps(
        *read_tables(spark, data_dir, "landing_manifest", "instruments")
    )
    if strict and (gap := gaps.first()):
        raise QualityError(
            f"The run of {gap.run_date} has no upload of {gap.ticker!r}: {gap.problem}"
        )
    return gaps


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's deliveries, empty deliveries and rows per symbol, per run and overall."""
    return audits.delivery_counts(
        *read_tables(
            spark, data_dir, "price_fetches", "delivered_bars", "macro_payloads"
        )
    )


def nightly_health_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a nightly report of ticker coverage, recoveries, macro outcomes and task failures."""
    read = partial(read_table, spark, data_dir)
    instruments = read("instruments")
    report = operations.nightly_health(
        instruments,
        operations.ticker_outcomes(
            read("price_fetches"), read("delivered_bars"), instruments
        ),
        operations.series_outcomes(read("macro_payloads"), read("macro_series")),
        operations.task_outcomes(read("task_failures")),
    )
    return Warehouse.at(spark, output_dir).save("reports/nightly_health", report)


def staging_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that collide after ticker normalization, with the raw spellings to fix."""
    return audits.find_key_collisions(read_table(spark, data_dir, "raw_prices"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per ticker across the raw, staging and mart layers."""
    return audits.layer_counts(read_table(spark, data_dir, "raw_prices"))


def session_gaps(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find ranges of missing trading days to backfill in each ticker's history."""
    return audits.find_missing_sessions(
        *read_tables(spark, data_dir, "raw_prices", "instruments", "exchanges"), as_of
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Plan one vendor request per ticker with gaps, using the shortest period that covers them."""
    calendar_tables = read_tables(spark, data_dir, "instruments", "exchanges")
    return audits.build_refetch_requests(
        session_gaps(spark, data_dir, as_of), *calendar_tables, as_of
    )


def flat_price_runs(
    spark: SparkSession, data_dir: str, min_sessions: int = 5
) -> DataFrame:
    """Find runs of unchanged closes (halted or stale tickers), which cause zero volatility."""
    return audits.find_flat_runs(shared.unique_prices(spark, data_dir), min_sessions)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Report data volume and freshness for every tracked ticker and configured series."""
    price_tables = read_tables(spark, data_dir, "raw_prices", "instruments")
    macro_tables = read_tables(spark, data_dir, "raw_macro", "macro_series")
    return audits.compute_freshness(
        "prices", *price_tables, "ticker", "close", as_of
    ).unionByName(
        audits.compute_freshness("macro", *macro_tables, "series_id", "value", as_of)
    )
