"""Business constants and default job parameters."""

from datetime import date

# Tickers to track when no instrument table is provided.
TICKERS = ("AAPL", "MSFT", "GOOGL", "SPY", "BTC-USD")

# Macro series to track when no series table is provided, mapped to their friendly names.
MACRO_SERIES = {
    "FEDFUNDS": "fed_funds_rate",
    "CPIAUCSL": "cpi_all_items",
    "T10Y2Y": "yield_curve_10y2y",
    "UNRATE": "unemployment_rate",
    "GDP": "gdp_quarterly",
    "DGS10": "treasury_10y_yield",
}

# Output column for each series in the macro overlay.
OVERLAY_COLUMNS = {
    "FEDFUNDS": "fed_funds_rate",
    "CPIAUCSL": "cpi",
    "T10Y2Y": "yield_curve_spread",
    "UNRATE": "unemployment_rate",
    "GDP": "gdp",
    "DGS10": "treasury_10y_yield",
}

# Price vendor column names: bar timestamp, required OHLCV fields and optional corporate actions.
VENDOR_TIME_COLUMNS = ("Date", "Datetime")
VENDOR_OHLCV_COLUMNS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
}
VENDOR_ACTION_COLUMNS = {"Dividends": "dividends", "Stock Splits": "stock_splits"}

# Trailing periods for which a price history can be requested.
PERIODS = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")

# Logical key templates for landed objects, formatted with the ticker and run date (yyyy/MM/dd).
PRICE_LANDING_KEY = "prices/%s/%s/%s.parquet"
MACRO_LANDING_KEY = "macro/%s/macro_bundle.parquet"

# Alert message templates.
ANOMALY_MESSAGE = "Price anomaly detected (%d event(s)):\n%s"
ANOMALY_PAGE = "Price anomaly detected (%d event(s)), page %d of %d:\n%s"
ANOMALY_LINE = "  %s on %s: %s%% (close=%s, prev=%s)"
TASK_MESSAGE = "Task failed\n  DAG: %s\n  Task: %s\n  Run: %s\n  Error: %s"
CHECK_MESSAGE = "%s validation failed: %s"
CHAT_TEXT = ":warning: *%s*\n%s"

DAILY_INTERVAL = "1d"
MAX_TICKER_LENGTH = 20
MISSING_VALUE_MARKER = "."
OBSERVATION_START = date(2020, 1, 1)

ROLLING_WINDOW = 30
SESSIONS_PER_YEAR = 252

ANOMALY_THRESHOLD = 0.10
ANOMALY_LOOKBACK_DAYS = 3
ALERT_PAGE_LINES = 50
TASK_RETRIES = 3
WORKFLOW_NAME = "nightly-ingest"

# Weekdays of the nightly run: Tuesday to Saturday (Monday = 0).
RUN_WEEKDAYS = (1, 2, 3, 4, 5)

# Jobs never read the system clock, so reruns are deterministic. These defaults apply when the
# scheduler does not pass its own dates and symbols.
SNAPSHOT_DATE = date(2024, 9, 28)
LATEST_RUN_DATE = date(2024, 12, 7)
# The last two nightly runs, plus a retry of the latest.
LOAD_STARTS = (date(2024, 12, 6), LATEST_RUN_DATE, LATEST_RUN_DATE)
RESTORE_POINT = date(2024, 10, 31)
OBSERVATION_END = date(2024, 9, 30)
OBSERVATION_CUTOFF = date(2024, 6, 30)
FORECAST_CUTOFF = date(2024, 8, 30)
LARGE_MOVE_CUTOFF = date(2024, 6, 30)
BENCHMARK = "MAININDEX"
LOOKUP_TICKER = "MAINCOIN-USD"
