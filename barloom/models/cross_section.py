"""Daily cross-sectional statistics, computed without shuffling a whole day into one task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import ANOMALY_THRESHOLD, SESSIONS_PER_YEAR
from barloom.operators.histories import map_histories
from barloom.operators.ranking import exact_medians, rank_values
from barloom.operators.series import exclude_duplicate_dates
from barloom.schemas import PRICE_KEY
from barloom.sources.scratch import materialize


def with_instrument_attribute(
    df: DataFrame, instruments: DataFrame, attribute: str
) -> DataFrame:
    """Add a column from the instrument table, or ``unknown`` if the ticker or value is missing."""
    joined = df.join(instruments.select("ticker", attribute), "ticker", "left")
    return joined.fillna("unknown", [attribute])


def biggest_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task applies ``top_n`` before the shuffle."""
    rank_window = Window.partitionBy("date", "direction").orderBy(
        F.abs("daily_return").desc(), "ticker"
    )
    return (
        returns.filter("daily_return != 0")
        .withColumn("direction", F.expr("IF(daily_return > 0, 'gain', 'loss')"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("date", "direction", "rank_no", "ticker", "close", "daily_return")
    )


def sector_breadth(
    returns: DataFrame, instruments: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute daily breadth, mean return and exact median return, per sector and market-wide."""
    group_cols = ["date", "grain", "sector"]
    sector_returns = with_instrument_attribute(returns, instruments, "sector")
    stacked = materialize(
        sector_returns.select("date", "sector", "daily_return")
    ).selectExpr(
        "date",
        "daily_return",
        "stack(2, 'sector', sector, 'market', 'all') AS (grain, sector)",
    )
    breadth = stacked.groupBy(*group_cols).agg(
        F.count("*").alias("ticker_count"),
        F.expr("count_if(daily_return > 0) AS advancers"),
        F.expr("count_if(daily_return < 0) AS decliners"),
        F.count_if(F.abs("daily_return") > threshold).alias("large_moves"),
        F.avg("daily_return").alias("mean_return"),
    )
    return breadth.join(
        exact_medians(stacked, group_cols, "daily_return", "median_return"), group_cols
    )


def _rolling_percent_rank(values: np.ndarray, lookback: int) -> np.ndarray:
    """For each value, return the fraction of up to ``lookback`` preceding values that are lower."""
    padded = np.concatenate([np.full(lookback, np.inf), values[:-1]])
    num_lower = np.count_nonzero(
        sliding_window_view(padded, lookback) < values[:, None], axis=1
    )
    num_prior = np.minimum(np.arange(len(values)), lookback)
    return np.divide(
        num_lower, num_prior, out=np.full(len(values), np.nan), where=num_prior > 0
    )


def volatility_percentiles(
    volatility: DataFrame, lookback: int = SESSIONS_PER_YEAR
) -> DataFrame:
    """Compute volatility percentile ranks across each day's tickers and within ticker history."""
    value_col = "volatility_30d_annualized_pct"
    df = volatility.selectExpr(*PRICE_KEY, f"double({value_col}) AS {value_col}")
    df = exclude_duplicate_dates(df, ["ticker"]).filter(f"{value_col} IS NOT NULL")
    df = map_histories(
        df,
        value_col,
        "own_percentile",
        lambda values: _rolling_percent_rank(values, lookback),
    )
    df = materialize(df.drop("obs_count"))
    return df.join(
        rank_values(df, ["date"], value_col), ["date", value_col]
    ).selectExpr(
        *PRICE_KEY,
        value_col,
        "try_divide(below, total - 1) AS market_percentile",
        "own_percentile",
    )
