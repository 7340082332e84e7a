"""Approximate jobs that accept a stated error to run in one pass with small, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import sketches
from barloom.plans import shared
from barloom.sources.inputs import read_table


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles and medians of returns per asset class and month, for value at risk."""
    instruments = read_table(spark, data_dir, "instruments")
    return sketches.return_quantiles(
        shared.usable_returns(spark, data_dir), instruments
    )


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of tickers and price keys, to size merges."""
    return sketches.estimate_distinct_keys(
        read_table(spark, data_dir, "delivered_bars")
    )


def heavy_tickers_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in the price feed: tickers with more than ``share`` of a run's rows."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "delivered_bars"), share
    )
