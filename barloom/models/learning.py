"""Models trained across all tickers: volatility forecasts, large moves and risk segments."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import ANOMALY_THRESHOLD, ROLLING_WINDOW
from barloom.functions.numbers import annualized_pct
from barloom.operators.fitting import fit_probability, fit_ridge, with_segments
from barloom.schemas import PRICE_KEY
from barloom.sources.scratch import materialize

# Larger moves are mostly splits and vendor errors, which have no predictive value.
_MAX_PLAUSIBLE_MOVE = 0.25
_CLIPPED_MOVE = f"least(abs(daily_return), {_MAX_PLAUSIBLE_MOVE}D)"

# Epsilon that avoids log(0) when a price history is flat.
_MIN_MOVE = 1e-4
_TYPICAL_DEVIATION = 0.02


def forecast_volatility(
    returns: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    min_sessions: int = ROLLING_WINDOW,
) -> DataFrame:
    """Forecast each ticker's volatility over the ``horizon_days`` after the cutoff.

    History is split into blocks of that length. A regression pooled over all tickers and blocks
    predicts a block's log standard deviation from the log mean absolute return of the previous
    block, the previous three and all previous blocks (after Corsi, 2009). It fits the residuals of
    a baseline of 1.25 times the mean absolute return, which assumes normally distributed returns,
    so forecasts stay close to that baseline when training data is limited.
    """
    blocks = (
        returns.filter(F.col("date") <= cutoff)
        .groupBy(
            "ticker",
            F.expr(f"datediff(DATE '{cutoff}', date) div {horizon_days} AS age"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.expr("count_if(daily_return != 0) AS moves"),
            F.expr(f"sum({_CLIPPED_MOVE}) AS moved"),
            F.stddev_samp("daily_return").alias("deviation"),
            F.expr("max(abs(daily_return)) AS largest"),
        )
    )
    window = Window.partitionBy("ticker").orderBy(F.desc("age"))
    long_run_mean = F.coalesce(
        F.try_divide(F.sum("moved").over(window), F.sum("moves").over(window)), F.lit(0)
    )
    baseline = F.ln(1.25 * (long_run_mean + _MIN_MOVE))
    features = {"long_run": baseline - math.log(_TYPICAL_DEVIATION)}
    for name, num_blocks in (("last_block", 1), ("last_quarter", 3)):
        frame = window.rowsBetween(1 - num_blocks, 0)
        # Smooth with three pseudo-observations at the long-run mean, so that a month of halted
        # trading is not mistaken for low volatility.
        mean_move = (F.sum("moved").over(frame) + 3 * long_run_mean) / (
            F.sum("moves").over(frame) + 3
        )
        features[name] = F.ln(1.25 * (mean_move + _MIN_MOVE)) - baseline
    log_stddev = F.expr(
        f"IF(moves >= {horizon_days // 2} AND largest <= {_MAX_PLAUSIBLE_MOVE}, ln(deviation), NULL)"
    )
    label = F.when(
        F.lead("age").over(window) == F.col("age") - 1, F.lead(log_stddev).over(window)
    )
    samples = blocks.withColumns(features).select(
        "ticker",
        *features,
        baseline.alias("rule"),
        (label - baseline).alias("label"),
        F.sum("sessions").over(window).alias("train_count"),
        F.lead("age").over(window).isNull().alias("is_latest"),
    )
    samples = materialize(samples.filter(F.col("train_count") >= min_sessions))
    stddev = F.exp(
        F.col("rule") + fit_ridge(samples.dropna(subset="label"), list(features))
    )
    return samples.filter("is_latest").select(
        "ticker", "train_count", annualized_pct(stddev).alias("forecast_pct")
    )


def predict_large_moves(
    returns: DataFrame,
    cutoff: date,
    threshold: float = ANOMALY_THRESHOLD,
    min_sessions: int = ROLLING_WINDOW,
) -> DataFrame:
    """Predict the large-move probability of each return after the cutoff from earlier rows only."""
    ticker_window = Window.partitionBy("ticker").orderBy("date")

    def lagged_cumsum(expression: str, lag: int) -> Column:
        frame = ticker_window.rowsBetween(Window.unboundedPreceding, -lag)
        return F.coalesce(F.expr(f"sum({expression})").over(frame), F.lit(0))

    num_prior = F.row_number().over(ticker_window) - 1
    running_totals = returns.withColumn(
        "label", F.abs("daily_return") > threshold
    ).select(
        *PRICE_KEY,
        "label",
        num_prior.alias("earlier"),
        lagged_cumsum("int(label)", 1).alias("large"),
        lagged_cumsum(_CLIPPED_MOVE, 1).alias("moved"),
        lagged_cumsum(_CLIPPED_MOVE, 6).alias("moved_before_week"),
        lagged_cumsum(_CLIPPED_MOVE, 21).alias("moved_before_month"),
        F.lag("daily_return").over(ticker_window).alias("previous"),
    )
    features = {
        "long_run": f"ln(moved / earlier + {_MIN_MOVE})",
        "last_month": f"ln((moved - moved_before_month + moved / earlier) / 21 + {_MIN_MOVE})",
        "last_week": f"ln((moved - moved_before_week + moved / earlier) / 6 + {_MIN_MOVE})",
        "large_share": "ln((large + 0.5D) / (earlier + 50))",
        # A tenfold price increase is usually a data error that reverts the next day.
        "after_spike": "double(previous > 9)",
    }
    samples = materialize(
        running_totals.filter(F.col("earlier") >= min_sessions).selectExpr(
            *PRICE_KEY, "label", *(f"{sql} AS {name}" for name, sql in features.items())
        )
    )
    probability = fit_probability(
        samples.filter(F.col("date") <= cutoff), list(features)
    )
    return samples.filter(F.col("date") > cutoff).select(
        *PRICE_KEY, probability.alias("probability"), F.col("label").alias("is_large")
    )


def risk_segments(
    returns: DataFrame,
    num_segments: int = 5,
    threshold: float = ANOMALY_THRESHOLD,
    min_sessions: int = ROLLING_WINDOW,
) -> DataFrame:
    """Cluster tickers by median absolute return, trading volume and jump frequency."""
    features = {
        "log_move": "ln(0.001D + median(abs(daily_return)))",
        "log_volume": "coalesce(ln(1 + avg(IF(volume >= 0, volume, NULL))), 0)",
        "jump_share": f"count_if(abs(daily_return) > {threshold}D) / count(*)",
    }
    ticker_features = (
        returns.groupBy("ticker")
        .agg(
            F.count("*").alias("sessions"),
            *(F.expr(sql).alias(name) for name, sql in features.items()),
        )
        .filter(F.col("sessions") >= min_sessions)
        .drop("sessions")
    )
    return with_segments(materialize(ticker_features), list(features), num_segments)
