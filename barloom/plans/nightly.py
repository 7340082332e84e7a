"""The end-to-end nightly pipeline, to be scheduled once per run date."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import ANOMALY_LOOKBACK_DAYS, LATEST_RUN_DATE
from barloom.functions.numbers import cast_decimals_to_double
from barloom.models import alerts, audits, staging, suites
from barloom.operators.checks import raise_on_failures, summarize
from barloom.plans import shared
from barloom.session import run_concurrently
from barloom.sources.inputs import read_table
from barloom.warehouse import loading, publishing, reporting
from barloom.warehouse.layout import Warehouse


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = LATEST_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Land, merge and validate both feeds, queue alerts, and rebuild and validate the marts.

    Only unprocessed deliveries are loaded. Rejected deliveries and the resulting missing tickers
    are recorded. Alerts for large price moves are paginated. Failed checks are reported and trigger
    alerts; if ``strict`` they also fail the run, so invalid stored prices never reach the marts.
    Every step is idempotent, so an interrupted run can be resumed by rerunning it. Returns the
    published macro overlay.
    """
    warehouse = Warehouse.at(spark, output_dir)
    read = partial(read_table, spark, data_dir)

    def handle_check_results(report: DataFrame, *extra_alerts: DataFrame) -> None:
        reporting.queue_alerts(
            warehouse, alerts.check_alerts(summarize(report), as_of), *extra_alerts
        )
        if strict:
            raise_on_failures(report)

    @reporting.alerting_step(warehouse, "check_stored_prices", as_of)
    def check_stored_prices() -> None:
        tables = {"raw_prices": warehouse.prices.read()}
        checks = [suites.raw_price_suite(as_of, tickers)]
        gaps = audits.find_manifest_gaps(warehouse.manifest.read(), tickers)
        recent_prices = warehouse.prices.read_from(
            as_of - timedelta(days=ANOMALY_LOOKBACK_DAYS)
        )
        report, anomaly_alerts, _ = run_concurrently(
            spark,
            lambda: reporting.write_report(
                warehouse, "raw_prices", tables, checks, as_of
            ),
            lambda: alerts.paged_anomaly_alerts(
                alerts.find_recent_anomalies(recent_prices, as_of), as_of
            ),
            lambda: warehouse.save("reports/manifest_gaps", gaps),
        )
        handle_check_results(report, anomaly_alerts)

    @reporting.alerting_step(warehouse, "publish_models", as_of)
    def publish_models() -> None:
        prices = publishing.publish_staging(
            warehouse, staging.PRICES, warehouse.prices.path
        )
        macro = publishing.publish_staging(
            warehouse, staging.MACRO, warehouse.macro.path
        )
        publishing.rebuild_marts(warehouse, prices, macro, pairs)

    with reporting.alerting_step(warehouse, "load_deliveries", as_of):
        fetches, bars, payloads = map(
            read, ["price_fetches", "delivered_bars", "macro_payloads"]
        )
        tickers = read("instruments")
        series = read("macro_series")
        pairs, *_ = run_concurrently(
            spark,
            lambda: shared.watched_pairs(spark, data_dir),
            lambda: loading.load_prices(
                warehouse, fetches, bars, lambda: read("raw_prices")
            ),
            lambda: loading.load_macro(
                warehouse, payloads, series, lambda: read("raw_macro")
            ),
        )

    if strict:
        check_stored_prices()
        publish_models()
    else:
        run_concurrently(spark, check_stored_prices, publish_models)

    with reporting.alerting_step(warehouse, "check_models", as_of):
        handle_check_results(
            reporting.check_published_models(warehouse, tickers, series, as_of)
        )

    return cast_decimals_to_double(warehouse.catalog.table("fct_macro_overlay"))
