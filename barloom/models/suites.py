"""Built-in data-quality suites for the raw, staging and mart layers.

``tickers`` and ``series`` are tables with a ``ticker`` or ``series_id`` column, or plain lists.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from barloom.defaults import MACRO_SERIES, ROLLING_WINDOW, TICKERS
from barloom.operators.checks import (
    Check,
    QueryCheck,
    RowCheck,
    RowCountCheck,
    Suite,
    UniqueCheck,
    between,
    in_set,
    not_null,
)
from barloom.schemas import MACRO_KEY, OHLCV, PAIR, PRICE_KEY

Universe = DataFrame | Iterable[str]

_RETURN_MEASURES = ("close", "prev_close", "daily_return", "daily_return_pct", "volume")
_ANNUALIZED_VOLATILITY_COLUMN = "volatility_30d_annualized_pct"


def _known_ticker_check(tickers: Universe) -> Check:
    return in_set("known_ticker", "ticker", tickers)


def _key_and_not_null_checks(
    key: tuple[str, ...], *required_columns: str
) -> list[Check]:
    return [UniqueCheck(key), *not_null(*key, *required_columns)]


def raw_price_suite(
    as_of: date, tickers: Universe = TICKERS, extra: Sequence[Check] = ()
) -> Suite:
    """Build a suite of 13 checks for the raw prices, followed by any ``extra`` checks."""
    checks = [
        *not_null(*PRICE_KEY, *OHLCV),
        _known_ticker_check(tickers),
        between("positive_close", "close", 0, strict_low=True),
        between("positive_open", "open", 0, strict_low=True),
        between("non_negative_volume", "volume", 0),
        RowCheck("high_not_below_low", "high < low"),
        RowCheck("no_future_date", f"date > DATE '{as_of}'"),
    ]
    return Suite("raw_prices", "raw_prices", [*checks, *extra])


def daily_return_suite(tickers: Universe = TICKERS) -> Suite:
    """Build a suite of 11 checks for the daily returns mart."""
    checks = [
        *not_null(*PRICE_KEY, *_RETURN_MEASURES),
        _known_ticker_check(tickers),
        between("positive_close", "close", 0, strict_low=True),
        between("return_in_range", "daily_return", -1, 1),
        RowCountCheck(),
    ]
    return Suite("fct_daily_returns", "fct_daily_returns", checks)


def volatility_suite() -> Suite:
    """Build a suite of 6 checks for the volatility mart.

    Zero volatility fails because it indicates a stale price.
    """
    checks = [
        *not_null(*PRICE_KEY, _ANNUALIZED_VOLATILITY_COLUMN, "obs_count"),
        between(
            "positive_volatility", _ANNUALIZED_VOLATILITY_COLUMN, 0, strict_low=True
        ),
        RowCheck("full_window", f"obs_count != {ROLLING_WINDOW}"),
    ]
    return Suite("fct_volatility", "fct_volatility", checks)


def staging_tests(
    tickers: Universe = TICKERS, series: Universe = tuple(MACRO_SERIES)
) -> list[Suite]:
    """Build the 15 uniqueness, not-null and accepted-value tests for the staging views."""
    tests = {
        "stg_prices": [
            *_key_and_not_null_checks(PRICE_KEY, *OHLCV),
            _known_ticker_check(tickers),
        ],
        "stg_macro": [
            *_key_and_not_null_checks(MACRO_KEY, "metric_name", "value"),
            in_set("known_series", "series_id", series),
        ],
    }
    return [Suite("staging_models", model, checks) for model, checks in tests.items()]


def mart_tests(tickers: Universe = TICKERS) -> list[Suite]:
    """Build the 28 uniqueness, not-null and accepted-value tests for the marts."""
    tests = {
        "fct_daily_returns": [
            *_key_and_not_null_checks(PRICE_KEY, *_RETURN_MEASURES),
            _known_ticker_check(tickers),
        ],
        "fct_volatility": [
            *_key_and_not_null_checks(
                PRICE_KEY,
                _ANNUALIZED_VOLATILITY_COLUMN,
                "volatility_30d_daily_pct",
                "obs_count",
            ),
            _known_ticker_check(tickers),
        ],
        "fct_correlations": _key_and_not_null_checks(
            ("date", *PAIR), "correlation_30d", "obs_count"
        ),
        "fct_macro_overlay": _key_and_not_null_checks(
            PRICE_KEY, "close", "daily_return", "daily_return_pct"
        ),
    }
    return [Suite("mart_models", model, checks) for model, checks in tests.items()]


def publication_suite(mart: str, published_counts: DataFrame) -> Suite:
    """Build a suite that fails once per date where the mart and published row counts differ."""
    mismatch_sql = """SELECT date
        FROM (SELECT date, 1 AS n FROM {table} UNION ALL SELECT date, -row_count FROM {published})
        GROUP BY date HAVING sum(n) != 0"""
    check = QueryCheck("rows_per_date", mismatch_sql, {"published": published_counts})
    return Suite("publication", mart, [check])
