"""Price anomaly detection, and alert messages for anomalies, failed tasks and failed checks."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.defaults import (
    ALERT_PAGE_LINES,
    ANOMALY_LINE,
    ANOMALY_LOOKBACK_DAYS,
    ANOMALY_MESSAGE,
    ANOMALY_PAGE,
    ANOMALY_THRESHOLD,
    CHECK_MESSAGE,
    RUN_WEEKDAYS,
    TASK_MESSAGE,
    TASK_RETRIES,
    WORKFLOW_NAME,
)
from barloom.functions.numbers import relative_change, nullify_non_finite
from barloom.functions.text import chat_payload, two_decimals
from barloom.operators.ranking import with_global_row_number
from barloom.operators.series import with_previous
from barloom.schemas import PRICE_KEY


def find_large_moves(
    closes: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return rows where a ticker's raw close-to-close return exceeds ``threshold`` in magnitude."""
    closes = nullify_non_finite(closes.select(*PRICE_KEY, "close"))
    return (
        with_previous(closes, ["ticker"], ["date"], "date", "close")
        .withColumn("price_move", relative_change(F.col("close"), F.col("prev_close")))
        .filter(F.abs("price_move") > threshold)
        .select("ticker", "date", "prev_date", "close", "prev_close", "price_move")
    )


def find_recent_anomalies(
    raw_prices: DataFrame,
    as_of: date,
    threshold: float = ANOMALY_THRESHOLD,
    lookback_days: int = ANOMALY_LOOKBACK_DAYS,
    lag_before_filter: bool = False,
) -> DataFrame:
    """Return large moves in the lookback window, with ``return_pct`` rounded to two decimals.

    By default both closes must fall in the window, so only those dates are read, but the nightly
    schedule then misses Friday-to-Monday moves. Set ``lag_before_filter`` to include them.
    """
    is_recent = F.col("date") >= as_of - timedelta(days=lookback_days)
    moves = find_large_moves(
        raw_prices if lag_before_filter else raw_prices.filter(is_recent), threshold
    )
    return moves.filter(is_recent).selectExpr(
        "ticker",
        "date",
        "close",
        "prev_close",
        "round(price_move * 100, 2) AS return_pct",
    )


def with_alert_number(anomalies: DataFrame) -> DataFrame:
    """Add ``alert_no``, a row number ordered by date descending and then by ticker."""
    return with_global_row_number(anomalies, [F.desc("date"), "ticker"], "alert_no")


def with_alert_count(
    moves: DataFrame, lookback_days: int = ANOMALY_LOOKBACK_DAYS
) -> DataFrame:
    """Count the nightly runs whose lookback window covers both dates of a move."""
    runs_expr = f"""
        filter(sequence(date + 1, date + {lookback_days}),
               run -> run <= prev_date + {lookback_days} AND weekday(run) IN {RUN_WEEKDAYS})"""
    return moves.withColumn("alert_count", F.size(F.expr(runs_expr)))


def _digest_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's ``event_count`` and ``lines``, newest first."""
    numbers = map(two_decimals, ("return_pct", "close", "prev_close"))
    line = F.format_string(
        ANOMALY_LINE, "ticker", F.col("date").cast("string"), *numbers
    )
    entry = F.struct(-F.unix_date("date"), "ticker", line.alias("line"))
    ordered = F.sort_array(F.collect_list(entry))
    return [
        F.count("*").alias("event_count"),
        F.array_join(ordered["line"], "\n").alias("lines"),
    ]


def digest(anomalies: DataFrame) -> DataFrame:
    """Build one message listing the anomalies, newest first. Return no rows if there are none.

    The message is a single string and must fit in one task, so use :func:`paginate_digest` if a run
    can produce millions of anomalies.
    """
    message = F.format_string(ANOMALY_MESSAGE, "event_count", "lines").alias("message")
    return (
        anomalies.agg(*_digest_aggregates())
        .filter("event_count > 0")
        .select("event_count", message)
    )


def paginate_digest(
    anomalies: DataFrame, lines_per_page: int = ALERT_PAGE_LINES
) -> DataFrame:
    """Split the digest into messages of at most ``lines_per_page`` lines.

    The first line of each message is a header with the total count and the page number.
    """
    if lines_per_page < 2:
        raise ValueError("A page needs a line for its heading and one for an anomaly")
    numbered = with_alert_number(anomalies)
    page_size = lines_per_page - 1
    total = numbered.count()
    header_args = F.lit(total), "page_no", F.lit(-(-total // page_size))
    return (
        numbered.groupBy(F.expr(f"(alert_no - 1) div {page_size} + 1 AS page_no"))
        .agg(*_digest_aggregates())
        .withColumn("message", F.format_string(ANOMALY_PAGE, *header_args, "lines"))
        .drop("lines")
    )


def _failure_message() -> Column:
    error = F.expr("coalesce(error_text, 'unknown error')")
    return F.format_string(TASK_MESSAGE, "dag_id", "task_id", "run_id", error)


def final_failures(
    task_failures: DataFrame, max_retries: int = TASK_RETRIES
) -> DataFrame:
    """Return one message per task failure with no retries remaining."""
    return (
        task_failures.filter(F.col("try_number") > max_retries)
        .withColumn("message", _failure_message())
        .select("failure_id", "dag_id", "task_id", "run_id", "failed_at", "message")
        .distinct()
    )


def anomaly_alerts(anomalies: DataFrame, run_date: date) -> DataFrame:
    """Return the run's anomaly digest as an alert."""
    return digest(anomalies).selectExpr(
        "'anomaly' AS kind",
        "'raw_prices' AS subject",
        f"DATE '{run_date}' AS run_date",
        "message",
    )


def paged_anomaly_alerts(anomalies: DataFrame, run_date: date) -> DataFrame:
    """Return one alert per page of the run's anomaly digest."""
    return paginate_digest(anomalies).selectExpr(
        "'anomaly' AS kind",
        "concat('raw_prices/', page_no) AS subject",
        f"DATE '{run_date}' AS run_date",
        "message",
    )


def check_alerts(summary: DataFrame, run_date: date) -> DataFrame:
    """Return one alert per failed data quality suite."""
    message = F.format_string(CHECK_MESSAGE, "suite_name", "failed_checks")
    failed = summary.filter("NOT success").withColumn("message", message)
    return failed.selectExpr(
        "'check' AS kind",
        "suite_name AS subject",
        f"DATE '{run_date}' AS run_date",
        "message",
    )


def task_alerts(task_failures: DataFrame, max_retries: int = TASK_RETRIES) -> DataFrame:
    """Return one alert per task failure with no retries remaining."""
    return final_failures(task_failures, max_retries).selectExpr(
        "'task' AS kind",
        "string(failure_id) AS subject",
        "date(failed_at) AS run_date",
        "message",
    )


def step_alert(
    spark: SparkSession, step: str, run_date: date, error: Exception
) -> DataFrame:
    """Return the alert for a step in this library's nightly pipeline that raised ``error``."""
    fields = {
        "dag_id": WORKFLOW_NAME,
        "task_id": step,
        "run_id": run_date,
        "error_text": error,
    }
    failure = spark.range(1).withColumns(
        {name: F.lit(str(val)) for name, val in fields.items()}
    )
    return failure.withColumn("message", _failure_message()).selectExpr(
        "'task' AS kind", "task_id AS subject", "date(run_id) AS run_date", "message"
    )


def with_payloads(*alerts: DataFrame, sender: str = WORKFLOW_NAME) -> DataFrame:
    """Union alerts of any kind and add the JSON ``payload`` to post for each."""
    combined = reduce(DataFrame.unionByName, alerts)
    return combined.withColumn("payload", chat_payload(F.col("message"), sender))
