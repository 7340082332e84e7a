"""Jobs that validate, extract and import vendor deliveries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.defaults import (
    DAILY_INTERVAL,
    LATEST_RUN_DATE,
    LOOKUP_TICKER,
    OBSERVATION_END,
    OBSERVATION_START,
)
from barloom.models import bars, history_files, payloads
from barloom.operators.checks import QualityError
from barloom.operators.rows import filter_by_ids
from barloom.operators.skew import lookup_join
from barloom.schemas import MACRO_COLUMNS
from barloom.sources import vendor
from barloom.sources.inputs import read_table, read_tables
from barloom.sources.scratch import materialize, materialized
from barloom.warehouse import gates
from barloom.warehouse.layout import Warehouse


def _filter_allowed_values(df: DataFrame, **allowed_values: Sequence[str]) -> DataFrame:
    """Filter rows by each column's allowed values. An empty sequence applies no filter."""
    for column, values in allowed_values.items():
        df = df.filter(F.col(column).isin(*values)) if values else df
    return df


def ohlcv_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each price fetch as a whole and report the first rule it violates, if any."""
    validated = bars.validate_fetches(
        *read_tables(spark, data_dir, "price_fetches", "delivered_bars")
    )
    return validated.select("fetch_id", "ticker", "bar_count", "verdict")


def extract_prices_bulk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    tickers: tuple[str, ...] = (),
    periods: tuple[str, ...] = (),
    intervals: tuple[str, ...] = (),
) -> DataFrame:
    """Normalize bars from valid fetches. Invalid fetches are recorded without affecting the rest.

    If ``tickers`` is set, only their fetches and bars are read. ``periods`` and ``intervals``
    filter the fetches by their vendor request parameters.
    """
    fetches, delivered_bars = read_tables(
        spark, data_dir, "price_fetches", "delivered_bars"
    )
    fetches = _filter_allowed_values(
        fetches, ticker=tickers, fetch_period=periods, bar_interval=intervals
    )
    delivered_bars = _filter_allowed_values(delivered_bars, ticker=tickers)
    validated = materialize(
        bars.validate_fetches(fetches, delivered_bars).drop("bar_count")
    )
    gates.record_rejections(
        Warehouse.at(spark, output_dir), "price_fetches", validated, strict
    )
    accepted_ids = bars.filter_accepted(validated).select("fetch_id")
    normalized = bars.normalize_bars(delivered_bars)
    return (
        normalized.distinct().join(accepted_ids, "fetch_id").select(*normalized.columns)
    )


def price_history_scan(
    spark: SparkSession,
    data_dir: str,
    ticker: str = LOOKUP_TICKER,
    period: str = "1mo",
    interval: str = DAILY_INTERVAL,
    as_of: date = LATEST_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Return one ticker's latest accepted bar for each session in a trailing period.

    If ``strict``, raise ``QualityError`` on an invalid fetch for the ticker or an empty result.
    """
    fetches, delivered_bars = read_tables(
        spark, data_dir, "price_fetches", "delivered_bars"
    )
    ticker_fetches = materialize(
        bars.get_ticker_fetches(fetches, delivered_bars, ticker, interval)
    )
    delivered_bars = materialize(
        filter_by_ids(delivered_bars, ticker_fetches, "fetch_id")
    )
    validated = bars.validate_fetches(ticker_fetches, delivered_bars)
    ticker_bars = bars.normalize_bars(delivered_bars.filter(F.col("ticker") == ticker))
    accepted = lookup_join(
        ticker_bars, bars.filter_accepted(validated).select("fetch_id"), "fetch_id"
    )
    history = bars.trailing_history(accepted, period, as_of)
    if strict and (invalid := bars.filter_rejected(validated).first()):
        raise QualityError(
            f"Fetch {invalid.fetch_id} of {ticker!r} is invalid: {invalid.verdict}"
        )
    if strict and history.isEmpty():
        raise QualityError(f"No bars of {ticker!r} in the {period} up to {as_of}")
    return history


def dividend_history(
    spark: SparkSession, data_dir: str, tickers: tuple[str, ...] = ()
) -> DataFrame:
    """List every dividend in the stored or delivered bars, with its latest amount.

    If ``tickers`` is set, only their bars are read.
    """
    tables = read_tables(spark, data_dir, "raw_prices", "delivered_bars")
    return bars.dividend_events(
        *(_filter_allowed_values(table, ticker=tickers) for table in tables)
    )


def intraday_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample intraday bars to daily bars, since the upsert would keep only each day's last bar."""
    return bars.resample_intraday_to_daily(
        *read_tables(spark, data_dir, "price_fetches", "delivered_bars")
    )


def import_history_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    from_files: bool = False,
) -> DataFrame:
    """Import downloaded CSV histories into the stored price schema, skipping invalid files entirely.

    With ``from_files``, ``data_dir`` contains the raw ``TICKER.csv`` files.
    """
    warehouse = Warehouse.at(spark, output_dir)
    raw_files = (vendor.read_files if from_files else read_table)(
        spark, data_dir, "history_files"
    )
    with materialized(history_files.validate_files(raw_files)) as validated:
        gates.record_rejections(warehouse, "history_files", validated, strict)
        key_columns = ["file_id", "line_no", "ticker", "extracted_at"]
        warehouse.imported_bars.append_new(
            history_files.imported_bars(validated), key_columns
        )
    return warehouse.imported_bars.read()


def macro_payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each macro JSON payload as a whole and count its entries."""
    return payloads.validate_payloads(
        read_table(spark, data_dir, "macro_payloads")
    ).selectExpr(
        "payload_id",
        "series_id",
        "verdict",
        "coalesce(array_size(entries), 0L) AS entry_count",
        "coalesce(array_size(array_remove(entries.missing, false)), 0L) AS missing_count",
    )


def macro_series_parse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    observation_start: date = OBSERVATION_START,
    observation_end: date | None = OBSERVATION_END,
    strict: bool = False,
    from_files: bool = False,
    series: tuple[str, ...] = (),
) -> DataFrame:
    """Parse all valid macro payloads into typed observations within an inclusive date range.

    With ``from_files``, ``data_dir`` contains the raw ``SERIES.json`` files. If ``series`` is set,
    only their payloads are parsed.
    """
    raw_payloads = (vendor.read_files if from_files else read_table)(
        spark, data_dir, "macro_payloads"
    )
    validated = materialize(
        payloads.validate_payloads(
            _filter_allowed_values(raw_payloads, series_id=series)
        )
    )
    gates.record_rejections(
        Warehouse.at(spark, output_dir), "macro_payloads", validated, strict
    )
    return payloads.explode_observations(
        validated, observation_start, observation_end
    ).select("payload_id", "entry_no", "date", "value", "series_id", "extracted_at")


def macro_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    observation_start: date = OBSERVATION_START,
) -> DataFrame:
    """Combine each configured series' latest valid payload into one table with metric names.

    Series with no valid payload are recorded and skipped; the job fails only if every series does.
    """
    raw_payloads, series = read_tables(
        spark, data_dir, "macro_payloads", "macro_series"
    )
    validated = materialize(
        payloads.validate_payloads(payloads.with_metric_name(raw_payloads, series))
    )
    missing_series = series.join(
        bars.filter_accepted(validated).select("series_id").distinct(),
        "series_id",
        "left_anti",
    )
    failed_series = Warehouse.at(spark, output_dir).save(
        "reports/failed_series", missing_series
    )
    if bars.filter_accepted(validated).isEmpty() and not failed_series.isEmpty():
        raise QualityError("Every configured macro series failed")
    latest_payloads = payloads.get_latest_accepted(validated, ["series_id"])
    return payloads.explode_observations(latest_payloads, observation_start).select(
        *MACRO_COLUMNS
    )
