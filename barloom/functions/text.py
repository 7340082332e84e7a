"""Ticker normalization, validation statuses, landing keys and message formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.defaults import (
    CHAT_TEXT,
    MACRO_LANDING_KEY,
    MAX_TICKER_LENGTH,
    PRICE_LANDING_KEY,
)

OK = "ok"

# Only U+0020 is trimmed. "i" is replaced explicitly because its uppercase form is locale-dependent.
CLEAN_TICKER_SQL = (
    f"substring(upper(replace(trim(ticker), 'i', 'I')), 1, {MAX_TICKER_LENGTH})"
)


def verdict(error_conditions: Mapping[str, Column | str]) -> Column:
    """Return the name of the first error condition that is true, or ``ok`` if none is."""
    errors = [
        F.when(as_column(condition), name)
        for name, condition in error_conditions.items()
    ]
    return F.coalesce(*errors, F.lit(OK))


def as_column(expression: Column | str) -> Column:
    """Convert a SQL expression string to a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def price_landing_key(ticker_col: str, run_date_col: str) -> Column:
    """Build the logical landing key for a ticker's bars on a run date."""
    date_path = F.date_format(run_date_col, "yyyy/MM/dd")
    return F.format_string(PRICE_LANDING_KEY, ticker_col, date_path, ticker_col)


def macro_landing_key(run_date_col: str) -> Column:
    """Build the logical landing key for the macro bundle on a run date."""
    return F.format_string(MACRO_LANDING_KEY, F.date_format(run_date_col, "yyyy/MM/dd"))


def two_decimals(value: Column | str) -> Column:
    """Format to two decimal places, rounding half away from zero, with no grouping or exponent."""
    return F.format_string("%.2f", F.round(value, 2))


def chat_payload(message: Column, sender: str) -> Column:
    """Build the JSON payload for sending a warning to a chat webhook."""
    text = F.format_string(CHAT_TEXT, F.lit(sender), message)
    return F.to_json(F.struct(text.alias("text")))
