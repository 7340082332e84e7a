"""Per-ticker risk measures: rolling beta, EWMA volatility and GARCH forecasts."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import ROLLING_WINDOW
from barloom.functions.numbers import annualized_pct
from barloom.operators.histories import reduce_histories
from barloom.operators.rolling import rolling_correlation
from barloom.schemas import PRICE_KEY

_MAX_PERSISTENCE = 0.999


def rolling_betas(
    returns: DataFrame, benchmark: str, window: int = ROLLING_WINDOW
) -> DataFrame:
    """Compute rolling beta and correlation against the benchmark over common trading dates.

    The broadcast side has only one row per benchmark session.
    """
    is_benchmark = F.col("ticker") == benchmark
    market = returns.filter(is_benchmark).selectExpr(
        "date", "daily_return AS market_return"
    )
    aligned = returns.filter(~is_benchmark).join(F.broadcast(market), "date")
    stats = rolling_correlation(
        aligned, ["ticker"], ["date"], window, "market_return", "daily_return"
    )
    full_windows = stats.filter(f"obs_count = {window}")
    return full_windows.selectExpr(*PRICE_KEY, "slope AS beta", "correlation")


def exponential_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility from squared returns over each ticker's full history.

    The recurrence becomes a running sum once each squared return is divided by ``decay`` raised to
    its row index. Histories are split into blocks to prevent overflow, and the decayed totals of
    earlier blocks are carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_size = max(int(-100 / math.log10(decay)), 1)
    date_asc = Window.partitionBy("ticker").orderBy("date")
    block_id = F.expr(f"(obs_count - 1) div {block_size}")
    block_window = Window.partitionBy("ticker", block_id).orderBy("date")
    decay_factor = F.pow(decay, (F.col("obs_count") - 1) % block_size)
    weighted_square = F.expr(
        f"IF(obs_count = 1, 1, 1 - {decay}D) * daily_return * daily_return"
    )
    block_sums = F.expr(f"collect_list(IF(obs_count % {block_size} = 0, so_far, NULL))")
    carryover = F.aggregate(
        "earlier", F.lit(0.0), lambda acc, x: (acc + x) * decay**block_size
    )
    volatility = annualized_pct(F.sqrt((carryover + F.col("so_far")) * decay_factor))
    return (
        returns.withColumn("obs_count", F.row_number().over(date_asc).cast("long"))
        .withColumn("so_far", F.sum(weighted_square / decay_factor).over(block_window))
        .withColumn(
            "earlier",
            block_sums.over(date_asc.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(*PRICE_KEY, "obs_count", volatility.alias("ewma_annualized_pct"))
    )


def fit_garch_models(returns: DataFrame, min_sessions: int = 100) -> DataFrame:
    """Fit a variance-targeted GARCH(1,1) per ticker (Bollerslev, 1986), with a one-day forecast."""
    fits = reduce_histories(
        returns,
        "daily_return",
        ("alpha", "beta", "loss", "variance"),
        _fit_garch,
        where=f"size(values) >= {min_sessions} AND exists(values, value -> value != 0)",
    )
    return fits.withColumn("forecast_pct", annualized_pct(F.sqrt("variance"))).drop(
        "variance"
    )


def _fit_garch(history: np.ndarray) -> tuple[float, float, float, float]:
    """Grid search in steps of 0.05, since the loss can have local minima, then refine twice."""
    squared_returns = history**2
    alphas = betas = np.arange(0, 1000, 50)
    for next_step in (10, 2, 0):
        losses, forecasts = _garch_losses(squared_returns, alphas / 1000, betas / 1000)
        row, column = np.unravel_index(np.argmin(losses), losses.shape)
        alpha, beta = alphas[row], betas[column]
        offsets = next_step * np.arange(-4, 5)
        alphas = np.clip(alpha + offsets, 0, 999)
        betas = np.clip(beta + offsets, 0, 999)
    return alpha / 1000, beta / 1000, losses[row, column], forecasts[row, column]


def _garch_losses(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean loss and final variance per (alpha, beta); loss is infinite if infeasible.

    The variance is ``target_variance + alpha * excess``, where the excess depends only on beta.
    """
    target_variance = squared_returns.mean()
    excess = np.zeros((len(squared_returns) + 1, len(betas)))
    excess[1:] = (squared_returns - target_variance)[:, None]
    # Solve excess[t] += beta * excess[t - 1] by recursive doubling, in log(n) array operations.
    for lag in 2 ** np.arange(len(squared_returns).bit_length()):
        excess[lag:] += betas**lag * excess[:-lag]
    is_feasible = alphas[:, None] + betas <= _MAX_PERSISTENCE
    alpha_grid = alphas[:, None] * is_feasible
    losses = np.zeros(is_feasible.shape)
    for row, alpha in enumerate(alpha_grid):
        variances = target_variance + alpha * excess[:-1]
        losses[row] = np.mean(
            np.log(variances) + squared_returns[:, None] / variances, axis=0
        )
    return (
        np.where(is_feasible, losses, np.inf),
        target_variance + alpha_grid * excess[-1],
    )
