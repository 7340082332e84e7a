"""Streaming jobs. Each processes the files that arrived since its last run, then returns its table.

When restarted with the same ``output_dir``, a job resumes from its checkpoint. ``files_per_batch``
limits the micro-batch size; by default all pending files are processed in a single micro-batch.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import ANOMALY_THRESHOLD, LATEST_RUN_DATE
from barloom.sources.inputs import read_table, stream_table
from barloom.streaming import closes, failures, feed, ingest
from barloom.warehouse import loading
from barloom.warehouse.layout import Warehouse
from barloom.warehouse.reporting import alerting_job


def stream_price_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = LATEST_RUN_DATE,
) -> DataFrame:
    """Upsert price deliveries into the stored table as they arrive.

    A fetch must not span files. Bars are buffered until their ``price_fetches`` row arrives.
    Failure alerts use ``as_of`` as the run date.
    """
    read = partial(read_table, spark, data_dir)
    with alerting_job(spark, output_dir, "stream_price_ingest", as_of) as warehouse:
        loading.init_price_table(warehouse, lambda: read("raw_prices"))
        prices = ingest.StoredPrices(warehouse, lambda: read("price_fetches"))
        return prices.catch_up(
            stream_table(spark, data_dir, "delivered_bars", files_per_batch)
        )


def stream_macro_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = LATEST_RUN_DATE,
) -> DataFrame:
    """Upsert macro payloads and their revisions into the stored table as they arrive.

    Failure alerts use ``as_of`` as the run date.
    """
    read = partial(read_table, spark, data_dir)
    with alerting_job(spark, output_dir, "stream_macro_ingest", as_of) as warehouse:
        loading.init_macro_table(warehouse, lambda: read("raw_macro"))
        macro = ingest.StoredMacro(warehouse, lambda: read("macro_series"))
        return macro.catch_up(
            stream_table(spark, data_dir, "macro_payloads", files_per_batch)
        )


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Maintain a live table of large price moves, retracting those invalidated by corrections."""
    alerts = closes.ActiveAlerts(Warehouse.at(spark, output_dir), threshold)
    return alerts.catch_up(
        stream_table(spark, data_dir, "delivered_bars", files_per_batch)
    )


def stream_latest_volatility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each ticker's 30-session volatility as bars and corrections arrive."""
    volatility = closes.LatestVolatility(Warehouse.at(spark, output_dir))
    return volatility.catch_up(
        stream_table(spark, data_dir, "delivered_bars", files_per_batch)
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count invalid bars per extraction hour as deliveries arrive, to detect vendor failures."""
    monitor = feed.QualityMonitor(Warehouse.at(spark, output_dir))
    return monitor.catch_up(
        stream_table(spark, data_dir, "delivered_bars", files_per_batch)
    )


def stream_new_bar_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate the price feed, emitting each distinct version of a bar once."""
    versions = feed.BarVersions(Warehouse.at(spark, output_dir))
    return versions.catch_up(
        stream_table(spark, data_dir, "delivered_bars", files_per_batch)
    )


def stream_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate minute-level bars into hourly bars, handling redeliveries and revisions."""
    warehouse = Warehouse.at(spark, output_dir)
    hourly = feed.HourlyBars(
        warehouse, lambda: read_table(spark, data_dir, "price_fetches")
    )
    return hourly.catch_up(
        stream_table(spark, data_dir, "delivered_bars", files_per_batch)
    )


def stream_macro_overlay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join delivered closes to the six macro indicators, updating the result from both streams."""
    overlay = closes.LiveOverlay(
        Warehouse.at(spark, output_dir),
        read_table(spark, data_dir, "raw_macro"),
        lambda: read_table(spark, data_dir, "macro_series"),
    )
    return overlay.catch_up(
        stream_table(spark, data_dir, "delivered_bars", files_per_batch),
        stream_table(spark, data_dir, "macro_payloads", files_per_batch),
    )


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Queue an alert as soon as a task's last retry fails, instead of at the next nightly run."""
    outbox = failures.FailureOutbox(Warehouse.at(spark, output_dir))
    return outbox.catch_up(
        stream_table(spark, data_dir, "task_failures", files_per_batch)
    )
