"""Operational health metrics for the nightly warehouse runs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.defaults import DAILY_INTERVAL, TASK_RETRIES
from barloom.functions.text import OK
from barloom.models.bars import validate_fetches
from barloom.models.payloads import validate_payloads

_TICKER_OUTCOMES = ("tickers_ok", "tickers_recovered", "tickers_failed")
_OTHER_OUTCOMES = ("series_ok", "series_failed", "tasks_failed", "tasks_retried")
_PASSED_SQL = f"verdict = '{OK}'"


def ticker_outcomes(
    fetches: DataFrame, bars: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Classify each tracked ticker per run as ok, recovered or failed.

    A ticker is ok if its first daily fetch passed validation, and recovered if only a retry did.
    """
    daily_fetches = fetches.filter(F.col("bar_interval") == DAILY_INTERVAL)
    outcome = f"""CASE WHEN min_by({_PASSED_SQL}, struct(extracted_at, fetch_id)) THEN 'tickers_ok'
        WHEN bool_or({_PASSED_SQL}) THEN 'tickers_recovered' ELSE 'tickers_failed' END AS outcome"""
    validated = validate_fetches(
        daily_fetches.join(instruments, "ticker", "semi"), bars
    )
    return validated.groupBy("run_date", "ticker").agg(F.expr(outcome))


def series_outcomes(payloads: DataFrame, series: DataFrame) -> DataFrame:
    """Classify each configured series per run by whether any payload passed validation."""
    outcome = f"IF(bool_or({_PASSED_SQL}), 'series_ok', 'series_failed') AS outcome"
    validated = validate_payloads(payloads.join(series, "series_id", "semi"))
    return validated.groupBy("run_date", "series_id").agg(F.expr(outcome))


def task_outcomes(
    task_failures: DataFrame, max_retries: int = TASK_RETRIES
) -> DataFrame:
    """Classify each day's failed tasks by whether they exhausted their retries."""
    outcome = f"IF(max(try_number) > {max_retries}, 'tasks_failed', 'tasks_retried') AS outcome"
    run_date = F.to_date("failed_at").alias("run_date")
    return task_failures.groupBy(run_date, "dag_id", "run_id", "task_id").agg(
        F.expr(outcome)
    )


def nightly_health(instruments: DataFrame, *outcomes: DataFrame) -> DataFrame:
    """Count each run's outcomes and the tracked tickers it skipped."""

    def count_outcomes(names: tuple[str, ...]) -> list:
        return [F.count_if(F.col("outcome") == name).alias(name) for name in names]

    rows = reduce(
        DataFrame.unionAll, (df.select("run_date", "outcome") for df in outcomes)
    )
    skipped = instruments.agg(F.count("*")).scalar() - F.expr(
        " + ".join(_TICKER_OUTCOMES)
    )
    return (
        rows.groupBy("run_date")
        .agg(*count_outcomes(_TICKER_OUTCOMES + _OTHER_OUTCOMES))
        .select(
            "run_date",
            *_TICKER_OUTCOMES,
            skipped.alias("tickers_skipped"),
            *_OTHER_OUTCOMES,
        )
    )
