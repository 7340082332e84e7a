"""Cleaning, parsing, rounding and scaling of numbers."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.defaults import SESSIONS_PER_YEAR

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def finite_sql(col_name: str) -> str:
    """Build SQL that replaces NaN and infinities with null. Spark orders NaN above infinity."""
    return f"IF(abs({col_name}) < double('Infinity'), {col_name}, NULL)"


def is_finite_sql(col_name: str) -> str:
    """Build a SQL predicate for finite values that can be pushed down to a Parquet scan."""
    return f"{col_name} > double('-Infinity') AND {col_name} < double('Infinity')"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: F.expr(finite_sql(f"`{name}`")) for name in double_cols}
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for clients without a decimal type."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: F.expr(f"double(`{name}`)") for name in decimal_cols})


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign and exponent; null for spaces, units or ``NaN``."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < math.inf, text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, returning null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base``, or null if ``base`` is zero."""
    return F.try_divide(value - base, base)


def decimal_change(value: Column, base: Column) -> Column:
    """Compute the relative change of scale-6 decimals so that it rounds correctly to 8 places.

    Spark rounds the quotient to 19 places, which can cause a double-rounding error when the base is
    100,000 or more. In that case, integer division truncates the quotient to 9 places instead.
    """
    billionths = F.call_function("div", (value - base) * 10**9, base)
    truncated = (billionths * Decimal("0.000000001")).cast("decimal(38, 19)")
    return F.when(base >= 100_000, truncated).otherwise(relative_change(value, base))


def to_measure(value: Column, scale: int) -> Column:
    """Cast a mart measure to a decimal with the given scale, rounding half away from zero."""
    return value.cast(f"decimal(28, {scale})")


def annualized_pct(
    stddev: Column, sessions_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Annualize a per-session standard deviation and express it as a percentage."""
    return stddev * math.sqrt(sessions_per_year) * 100
