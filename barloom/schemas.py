"""Explicit table schemas. The library never infers a schema from files."""

from functools import cache

from pyspark.sql.types import StructType

from barloom.defaults import OVERLAY_COLUMNS

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
ACTIONS = ("dividends", "stock_splits")

PRICE_KEY = ("date", "ticker")
MACRO_KEY = ("date", "series_id")
PAIR = ("ticker_a", "ticker_b")

PRICE_COLUMNS = (*PRICE_KEY, *OHLCV, *ACTIONS, "extracted_at")
MACRO_COLUMNS = (*MACRO_KEY, "metric_name", "value", "extracted_at")

OHLCV_FIELDS = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"

RAW_PRICES = (
    f"date DATE, ticker STRING, {OHLCV_FIELDS}, dividends DOUBLE, stock_splits DOUBLE, "
    "extracted_at TIMESTAMP_NTZ"
)
RAW_MACRO = "date DATE, series_id STRING, metric_name STRING, value DOUBLE, extracted_at TIMESTAMP_NTZ"

_RETURN_FIELDS = "daily_return DECIMAL(28, 8), daily_return_pct DECIMAL(28, 4)"

MARTS = {
    "fct_daily_returns": (
        f"date DATE, ticker STRING, close DECIMAL(18, 6), prev_close DECIMAL(18, 6), {_RETURN_FIELDS}, "
        "volume BIGINT, extracted_at TIMESTAMP_NTZ"
    ),
    "fct_volatility": (
        "date DATE, ticker STRING, volatility_30d_annualized_pct DECIMAL(28, 4), "
        "volatility_30d_daily_pct DECIMAL(28, 6), obs_count BIGINT"
    ),
    "fct_correlations": (
        "date DATE, ticker_a STRING, ticker_b STRING, correlation_30d DECIMAL(5, 4), "
        "obs_count BIGINT"
    ),
    "fct_macro_overlay": (
        f"date DATE, ticker STRING, close DECIMAL(18, 6), {_RETURN_FIELDS}, volume BIGINT, "
        + ", ".join(f"{name} DECIMAL(18, 6)" for name in OVERLAY_COLUMNS.values())
    ),
}

INPUT_TABLES = {
    "raw_prices": RAW_PRICES,
    "raw_macro": RAW_MACRO,
    "delivered_bars": (
        f"bar_id BIGINT, fetch_id BIGINT, ticker STRING, bar_time STRING, {OHLCV_FIELDS}, "
        "dividends DOUBLE, stock_splits DOUBLE, extracted_at TIMESTAMP_NTZ"
    ),
    "price_fetches": (
        "fetch_id BIGINT, ticker STRING, fetch_period STRING, bar_interval STRING, "
        "column_names ARRAY<STRING>, extracted_at TIMESTAMP_NTZ"
    ),
    "history_files": "file_id BIGINT, ticker STRING, content STRING, extracted_at TIMESTAMP_NTZ",
    "macro_payloads": (
        "payload_id BIGINT, series_id STRING, payload STRING, extracted_at TIMESTAMP_NTZ"
    ),
    "instruments": (
        "ticker STRING, description STRING, asset_class STRING, sector STRING, "
        "exchange_code STRING, series_id STRING"
    ),
    "watchlists": "watchlist_id BIGINT, ticker STRING",
    "macro_series": "series_id STRING, metric_name STRING, cadence STRING",
    "exchanges": "exchange_code STRING, trades_weekends BOOLEAN, holidays ARRAY<DATE>",
    "landing_manifest": "run_date DATE, ticker STRING, path STRING",
    "task_failures": (
        "failure_id BIGINT, dag_id STRING, task_id STRING, run_id STRING, try_number INT, "
        "failed_at TIMESTAMP_NTZ, error_text STRING"
    ),
    "bar_labels": (
        f"label_id BIGINT, date DATE, ticker STRING, {OHLCV_FIELDS}, dividends DOUBLE, "
        "stock_splits DOUBLE, cause STRING"
    ),
}


@cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema string, in order."""
    return tuple(StructType.fromDDL(schema).names)
