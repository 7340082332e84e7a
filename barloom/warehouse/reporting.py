"""Data quality reports and the alert outbox."""

import logging
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.models import alerts, suites
from barloom.operators.checks import Suite, for_stored_table, run_suites
from barloom.schemas import MARTS
from barloom.warehouse.layout import Warehouse

logger = logging.getLogger(__name__)

# Serializes outbox writes from concurrent steps, since a table supports only one writer at a time.
_OUTBOX_LOCK = threading.Lock()


def write_report(
    warehouse: Warehouse,
    name: str,
    tables: Mapping[str, DataFrame],
    checks: Iterable[Suite],
    as_of: date,
) -> DataFrame:
    """Run the check suites, save the report under the run date and read it back."""
    return warehouse.save(
        f"reports/{name}/run_date={as_of}", run_suites(tables, checks)
    )


def check_published_models(
    warehouse: Warehouse, tickers: suites.Universe, series: suites.Universe, as_of: date
) -> DataFrame:
    """Run all suites and tests on the published staging views and marts, and save the report."""
    checks = [
        *suites.staging_tests(tickers, series),
        *suites.mart_tests(tickers),
        suites.daily_return_suite(tickers),
        suites.volatility_suite(),
    ]
    tables = {
        model: warehouse.catalog.table(model)
        for model in {suite.model for suite in checks}
    }
    checks = [for_stored_table(suite, tables[suite.model]) for suite in checks]
    return write_report(warehouse, "models", tables, checks, as_of)


def audit_marts(
    warehouse: Warehouse, tickers: suites.Universe, as_of: date
) -> DataFrame:
    """Check the stored marts, reconcile them with the published row counts, and save the report."""
    published_counts = {name: warehouse.published_counts(name) for name in MARTS}
    if missing := [
        name for name, counts in published_counts.items() if not counts.is_created()
    ]:
        raise FileNotFoundError(
            f"Never published in {warehouse.root}: {', '.join(missing)}"
        )
    checks = [
        replace(suites.daily_return_suite(tickers), name="suite_daily_returns"),
        replace(suites.volatility_suite(), name="suite_volatility"),
        *(
            replace(tests, name="mart_model_tests")
            for tests in suites.mart_tests(tickers)
        ),
        *(
            suites.publication_suite(name, counts.read())
            for name, counts in published_counts.items()
        ),
    ]
    tables = {name: warehouse.mart(name).read() for name in MARTS}
    checks = [for_stored_table(suite, tables[suite.model]) for suite in checks]
    return write_report(warehouse, "mart_audit", tables, checks, as_of)


def queue_alerts(warehouse: Warehouse, *batches: DataFrame) -> None:
    """Append alerts to the outbox unless already queued for that run date. Nothing is sent."""
    with _OUTBOX_LOCK:
        warehouse.outbox.append_new(
            alerts.with_payloads(*batches), ["run_date", "kind", "subject"]
        )


@contextmanager
def alerting_step(warehouse: Warehouse, step: str, run_date: date) -> Iterator[None]:
    """Queue an alert if the block fails, then re-raise the exception."""
    logger.info("Run %s: %s", run_date, step)
    try:
        yield
    except Exception as error:
        try:
            queue_alerts(
                warehouse, alerts.step_alert(warehouse.spark, step, run_date, error)
            )
        except Exception:
            logger.exception("Could not queue the alert for %s", step)
        raise


@contextmanager
def alerting_job(
    spark: SparkSession, output_dir: str | None, job: str, run_date: date
) -> Iterator[Warehouse]:
    """Yield the job's warehouse and queue one alert in its outbox if the block fails."""
    warehouse = Warehouse.at(spark, output_dir)
    with alerting_step(warehouse, job, run_date):
        yield warehouse
