"""Shared job inputs derived from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import marts, staging
from barloom.schemas import PRICE_KEY
from barloom.session import run_concurrently
from barloom.sources.inputs import read_table
from barloom.sources.scratch import materialize


def staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``stg_prices`` from the raw prices."""
    return staging.stage_prices(read_table(spark, data_dir, "raw_prices"))


def staged_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``stg_macro`` from the raw macro observations."""
    return staging.stage_macro(read_table(spark, data_dir, "raw_macro"))


def unique_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged bars deduplicated by date and ticker."""
    return staging.stage_unique_prices(read_table(spark, data_dir, "raw_prices"))


def daily_returns(
    spark: SparkSession,
    data_dir: str,
    carried: tuple[str, ...] = ("volume", "extracted_at"),
) -> DataFrame:
    """Build ``fct_daily_returns`` with only the passthrough columns listed in ``carried``."""
    return marts.daily_returns(staged_prices(spark, data_dir), carried)


def usable_returns(
    spark: SparkSession, data_dir: str, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Compute non-null returns with one row per date and ticker."""
    return marts.usable_returns(staged_prices(spark, data_dir), carried)


def watched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the pairs of tickers that share a watchlist."""
    return materialize(
        marts.get_watchlist_pairs(read_table(spark, data_dir, "watchlists"))
    )


def returns_and_pairs(
    spark: SparkSession, data_dir: str, all_pairs: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Materialize returns without extra columns, and either the watchlist pairs or all pairs."""

    def build_returns() -> DataFrame:
        df = daily_returns(spark, data_dir, carried=())
        return materialize(
            df.selectExpr(*PRICE_KEY, "double(daily_return) AS daily_return")
        )

    if all_pairs:
        returns = build_returns()
        return returns, materialize(
            marts.get_watchlist_pairs(marts.build_universe_watchlist(returns))
        )
    return tuple(
        run_concurrently(spark, build_returns, lambda: watched_pairs(spark, data_dir))
    )
