"""Jobs that measure and forecast the risk of tickers and watchlists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.defaults import (
    BENCHMARK,
    FORECAST_CUTOFF,
    LARGE_MOVE_CUTOFF,
    SNAPSHOT_DATE,
)
from barloom.models import (
    bad_bars,
    learning,
    macro_links,
    marts,
    portfolios,
    risk,
    similarity,
)
from barloom.plans import shared
from barloom.sources.inputs import read_table, read_tables


def rolling_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each ticker's rolling 30-session beta and correlation against the benchmark."""
    return risk.rolling_betas(shared.usable_returns(spark, data_dir), benchmark)


def macro_sensitivity(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Fit each ticker's sensitivity to the market and to changes in the ten-year yield."""
    returns = shared.usable_returns(spark, data_dir)
    macro = shared.staged_macro(spark, data_dir)
    return macro_links.fit_sensitivities(returns, macro, benchmark)


def ewma_volatility(
    spark: SparkSession, data_dir: str, decay: float = 0.94
) -> DataFrame:
    """Compute exponentially weighted volatility, which reacts faster than the 30-session window."""
    return risk.exponential_volatility(shared.usable_returns(spark, data_dir), decay)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each ticker with at least 100 returns and forecast its next session."""
    return risk.fit_garch_models(shared.usable_returns(spark, data_dir))


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, growth and volatility of each watchlist as an equal-weight portfolio."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return portfolios.equal_weight_performance(
        shared.usable_returns(spark, data_dir), watchlists
    )


def risk_parity_weights(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute equal risk contribution weights for each watchlist over the last 30 weekdays."""
    vectors = similarity.return_vectors(shared.staged_prices(spark, data_dir), as_of)
    return portfolios.risk_parity(vectors, read_table(spark, data_dir, "watchlists"))


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Train on returns up to the cutoff and forecast volatility for the next four weeks."""
    training_prices = shared.staged_prices(spark, data_dir).filter(
        F.col("date") <= cutoff
    )
    return learning.forecast_volatility(marts.usable_returns(training_prices), cutoff)


def large_move_risk(
    spark: SparkSession, data_dir: str, cutoff: date = LARGE_MOVE_CUTOFF
) -> DataFrame:
    """Train on sessions up to the cutoff and predict the alert probability of later sessions."""
    return learning.predict_large_moves(shared.usable_returns(spark, data_dir), cutoff)


def ticker_risk_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster tickers by move size, trading volume and jump frequency."""
    return learning.risk_segments(
        shared.usable_returns(spark, data_dir, carried=("volume",)), segments
    )


def bad_bar_scores(
    spark: SparkSession, data_dir: str, cutoff: date = LARGE_MOVE_CUTOFF
) -> DataFrame:
    """Score how likely each large move is to be a vendor error, such as a price in the wrong unit.

    The model is trained on labeled sessions up to the cutoff; later sessions form a holdout set.
    """
    tables = read_tables(
        spark, data_dir, "raw_prices", "price_fetches", "delivered_bars", "bar_labels"
    )
    return bad_bars.score_bar_errors(*tables, cutoff)
