"""Jobs that detect large price moves and build alerts. A webhook relay handles delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import (
    ALERT_PAGE_LINES,
    ANOMALY_LOOKBACK_DAYS,
    ANOMALY_THRESHOLD,
    SNAPSHOT_DATE,
    TASK_RETRIES,
)
from barloom.models import alerts
from barloom.plans import quality
from barloom.sources.inputs import read_table
from barloom.warehouse.layout import Warehouse
from barloom.warehouse.reporting import queue_alerts


def price_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    threshold: float = ANOMALY_THRESHOLD,
    lookback_days: int = ANOMALY_LOOKBACK_DAYS,
    lag_before_filter: bool = False,
) -> DataFrame:
    """Flag recent raw price moves above the threshold, numbered newest first."""
    prices = read_table(spark, data_dir, "raw_prices")
    anomalies = alerts.find_recent_anomalies(
        prices, as_of, threshold, lookback_days, lag_before_filter
    )
    return alerts.with_alert_number(anomalies)


def anomaly_digest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Build a single digest message listing all recent price anomalies, if there are any."""
    prices = read_table(spark, data_dir, "raw_prices")
    return alerts.digest(alerts.find_recent_anomalies(prices, as_of, threshold))


def anomaly_digest_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    lines_per_page: int = ALERT_PAGE_LINES,
) -> DataFrame:
    """Paginate the digest of recent price anomalies to fit a chat webhook's message size limit."""
    anomalies = alerts.find_recent_anomalies(
        read_table(spark, data_dir, "raw_prices"), as_of
    )
    return alerts.paginate_digest(anomalies, lines_per_page)


def anomaly_schedule_replay(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ANOMALY_THRESHOLD,
    lookback_days: int = ANOMALY_LOOKBACK_DAYS,
) -> DataFrame:
    """Find every large historical price move and count the nightly runs that would alert on it.

    This reveals missed alerts, such as weekend moves, and duplicate alerts for a given lookback.
    """
    moves = alerts.find_large_moves(
        read_table(spark, data_dir, "raw_prices"), threshold
    )
    return alerts.with_alert_count(moves, lookback_days)


def failure_alerts(
    spark: SparkSession, data_dir: str, retries: int = TASK_RETRIES
) -> DataFrame:
    """Build an alert for every scheduled task that failed after exhausting its retries."""
    return alerts.final_failures(read_table(spark, data_dir, "task_failures"), retries)


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Queue deduplicated anomaly, failed check and failed task alerts as JSON; return the outbox."""
    warehouse = Warehouse.at(spark, output_dir)
    anomalies = alerts.find_recent_anomalies(
        read_table(spark, data_dir, "raw_prices"), as_of
    )
    suite_failures = quality.suite_failure_summary(
        spark, data_dir, warehouse.root, as_of
    )
    queue_alerts(
        warehouse,
        alerts.anomaly_alerts(anomalies, as_of),
        alerts.check_alerts(suite_failures, as_of),
        alerts.task_alerts(read_table(spark, data_dir, "task_failures")),
    )
    return warehouse.outbox.read()
