"""Reports on prices and returns: per ticker, cross-sectional, and against macro data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import OBSERVATION_CUTOFF, SNAPSHOT_DATE
from barloom.models import cross_section, macro_links, marts, performance
from barloom.plans import shared
from barloom.sources.inputs import read_table


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily log returns, which are additive over time."""
    return marts.log_returns(shared.staged_prices(spark, data_dir))


def trailing_period_returns(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute each ticker's price return over the eleven trailing periods from ``1d`` to ``max``."""
    return performance.period_returns(shared.unique_prices(spark, data_dir), as_of)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to calendar weeks and months."""
    return performance.resample_prices(shared.unique_prices(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices and volumes for splits, since the five-day reload misses older bars."""
    return performance.adjust_for_splits(shared.unique_prices(spark, data_dir))


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns adjusted for dividends and splits, so splits do not appear as losses."""
    return performance.compute_total_returns(read_table(spark, data_dir, "raw_prices"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return performance.compute_max_drawdowns(shared.unique_prices(spark, data_dir))


def dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 365-day dividend yield at each close."""
    return performance.trailing_yields(shared.unique_prices(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List each day's biggest gainers and losers."""
    return cross_section.biggest_movers(shared.usable_returns(spark, data_dir), count)


def sector_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's breadth and mean and median return, per sector and for the market."""
    instruments = read_table(spark, data_dir, "instruments")
    return cross_section.sector_breadth(
        shared.usable_returns(spark, data_dir), instruments
    )


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ticker's volatility against all tickers that day and against its own past year."""
    volatility = marts.volatility(shared.daily_returns(spark, data_dir, carried=()))
    return cross_section.volatility_percentiles(volatility)


def latest_observation(
    spark: SparkSession, data_dir: str, cutoff: date = OBSERVATION_CUTOFF
) -> DataFrame:
    """Return the latest value of each macro series as of the cutoff date."""
    return macro_links.get_latest_values(shared.staged_macro(spark, data_dir), cutoff)


def macro_growth_rates(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Resample macro series to monthly and compute year-over-year changes, such as inflation."""
    return macro_links.year_over_year_changes(
        shared.staged_macro(spark, data_dir), as_of
    )


def linked_series_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each price to the latest value of the macro series linked to its ticker."""
    return macro_links.with_linked_series(
        shared.unique_prices(spark, data_dir),
        read_table(spark, data_dir, "instruments"),
        shared.staged_macro(spark, data_dir),
        price_dates=read_table(spark, data_dir, "raw_prices"),
    )


def macro_regime_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's returns between inverted and non-inverted yield curve regimes."""
    return macro_links.regime_statistics(
        shared.usable_returns(spark, data_dir),
        shared.staged_macro(spark, data_dir),
        price_dates=read_table(spark, data_dir, "raw_prices"),
    )
