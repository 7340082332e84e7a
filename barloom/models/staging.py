"""Staging models that clean and cast the raw tables for the marts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.numbers import finite_sql, is_finite_sql
from barloom.functions.text import CLEAN_TICKER_SQL
from barloom.operators.series import exclude_duplicate_dates
from barloom.schemas import ACTIONS, OHLC

VALID_CLOSE = "close > 0 AND close < double('Infinity')"
VALID_RANGE = f"high >= low AND {is_finite_sql('high')} AND {is_finite_sql('low')}"


def to_decimal_sql(column: str) -> str:
    """Return SQL that casts a finite double to decimal, failing on overflow even with ANSI off."""
    overflow = f"raise_error(concat('{column} does not fit decimal(18,6): ', {column}))"
    return (
        f"IF({finite_sql(column)} IS NULL, NULL, "
        f"coalesce(try_cast({column} AS DECIMAL(18, 6)), {overflow}))"
    )


@dataclass(frozen=True)
class StagingModel:
    """A filter and projection on a raw table, defined in SQL so it can also be a catalog view."""

    name: str
    source: str
    keep: str
    columns: tuple[str, ...]

    def apply(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Apply the filter and projection to a raw DataFrame."""
        return raw_df.filter(self.keep).selectExpr(*self.columns, *extra_columns)

    def query(self, source_table: str) -> str:
        """Return the equivalent SQL query against a catalog table."""
        return f"SELECT {', '.join(self.columns)} FROM {source_table} WHERE {self.keep}"


PRICES = StagingModel(
    name="stg_prices",
    source="raw_prices",
    keep=f"date IS NOT NULL AND ticker IS NOT NULL AND {VALID_CLOSE} AND {VALID_RANGE}",
    columns=(
        "date",
        f"{CLEAN_TICKER_SQL} AS ticker",
        *(f"{to_decimal_sql(name)} AS {name}" for name in OHLC),
        "volume",
        *(f"coalesce({to_decimal_sql(name)}, 0) AS {name}" for name in ACTIONS),
        "extracted_at",
    ),
)

MACRO = StagingModel(
    name="stg_macro",
    source="raw_macro",
    keep=f"date IS NOT NULL AND series_id IS NOT NULL AND {is_finite_sql('value')}",
    columns=(
        "date",
        "series_id",
        "metric_name",
        f"{to_decimal_sql('value')} AS value",
        "extracted_at",
    ),
)


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """Keep bars with a positive close and valid range, clean tickers and cast prices to decimal.

    Duplicate keys created by ticker normalization are retained; the quality checks report them.
    """
    return PRICES.apply(raw_prices)


def stage_macro(raw_macro: DataFrame) -> DataFrame:
    """Keep observations with a finite value and cast it to decimal. Series ids are unchanged."""
    return MACRO.apply(raw_macro)


def stage_unique_prices(raw_prices: DataFrame) -> DataFrame:
    """Stage prices and drop all rows that share a date and normalized ticker with another row."""
    return exclude_duplicate_dates(stage_prices(raw_prices), ["ticker"])
