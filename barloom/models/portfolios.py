"""Equal-weight and risk parity portfolios built from watchlists."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import ROLLING_WINDOW
from barloom.functions.numbers import annualized_pct
from barloom.models.marts import watchlist_members
from barloom.operators.rolling import rolling_deviation
from barloom.operators.skew import fan_out_join, lookup_join
from barloom.schemas import PRICE_KEY, column_names
from barloom.sources.scratch import Scratch, materialize

_MAX_NEWTON_STEPS = 500

# Solver state per watchlist: the candidate exposure (trial), the Newton step and step size (share)
# that produced it, the last accepted residual norm (gap) and a convergence flag (settled).
_SOLVER_STATE_SCHEMA = (
    "watchlist_id BIGINT, trial ARRAY<DOUBLE>, step ARRAY<DOUBLE>, share DOUBLE, gap DOUBLE, "
    "settled BOOLEAN"
)


def equal_weight_performance(
    returns: DataFrame, watchlists: DataFrame, window: int = ROLLING_WINDOW
) -> DataFrame:
    """Compute each watchlist's equal-weight daily return, cumulative growth and volatility.

    Each day's return is the mean over the members that traded that day.
    """
    ticker_returns = returns.select(*PRICE_KEY, "daily_return")
    daily = (
        fan_out_join(watchlist_members(watchlists), ticker_returns, "ticker")
        .groupBy("watchlist_id", "date")
        .agg(
            F.count("*").alias("member_count"),
            F.avg("daily_return").alias("daily_return"),
        )
    )
    date_asc = Window.partitionBy("watchlist_id").orderBy("date")
    volatility = F.when(
        F.col("obs_count") == window, annualized_pct(F.col("deviation"))
    )
    return rolling_deviation(
        daily, ["watchlist_id"], ["date"], window, "daily_return"
    ).select(
        *daily.columns,
        F.product(F.expr("1 + daily_return")).over(date_asc).alias("growth"),
        volatility.alias(f"volatility_{window}d_annualized_pct"),
    )


def risk_parity(
    vectors: DataFrame,
    watchlists: DataFrame,
    shrinkage: float = 0.1,
    part_members: int = 16_384,
) -> DataFrame:
    """Compute weights such that all members of a watchlist contribute equally to its variance.

    Covariances between members are shrunk by ``shrinkage``. The covariance matrix is never built:
    given the portfolio's return vector, its *exposure*, each weight solves a quadratic equation.
    Newton's method therefore runs on that one short vector, using sums over the members.

    Watchlists are hashed into chunks of about ``part_members`` members. The initial guess is the
    mean of the per-chunk solutions, each treating its chunk as representative of the watchlist.
    All watchlists then iterate together, one Spark job per step, until all have converged.
    """

    def estimate_exposure(matrix: np.ndarray, part: dict) -> np.ndarray:
        size = matrix.shape[1]
        return _minimize(
            lambda x: part["parts"] * _newton_terms(matrix, x, shrinkage), size
        )

    def compute_terms(matrix: np.ndarray, part: dict) -> np.ndarray:
        return _newton_terms(matrix, part["trial"], shrinkage)

    def compute_weights(matrix: np.ndarray, part: dict) -> np.ndarray:
        return _solve_weights(matrix, part["trial"], shrinkage) / part["lengths"]

    with Scratch(vectors.sparkSession) as scratch:
        chunks = scratch.save(_chunk_watchlists(vectors, watchlists, part_members))
        states = [
            scratch.save(
                _reduce_by_watchlist(
                    _map_chunks(chunks, estimate_exposure), _initial_solver_state
                )
            )
        ]
        while not (unconverged := states[-1].where("NOT settled")).isEmpty():
            if len(states) > _MAX_NEWTON_STEPS:
                raise ArithmeticError("Risk parity weights did not converge")
            terms = _map_chunks(
                lookup_join(chunks, unconverged, "watchlist_id"), compute_terms
            )
            states.append(scratch.save(_reduce_by_watchlist(terms, _next_solver_state)))
        converged = reduce(DataFrame.unionAll, states).where("settled")
        raw_weights = scratch.save(
            _map_chunks(lookup_join(chunks, converged, "watchlist_id"), compute_weights)
        )
        members = raw_weights.selectExpr(
            "watchlist_id", "inline(arrays_zip(tickers, result)) AS (ticker, stake)"
        )
        totals = members.groupBy("watchlist_id").agg(F.sum("stake").alias("total"))
        joined = lookup_join(members, totals, "watchlist_id")
        return materialize(
            joined.selectExpr("watchlist_id", "ticker", "stake / total AS weight")
        )


def _chunk_watchlists(
    vectors: DataFrame, watchlists: DataFrame, part_members: int
) -> DataFrame:
    """Return one row per watchlist chunk, with its ``tickers``, ``lengths`` and ``vectors``."""
    holdings = lookup_join(watchlist_members(watchlists), vectors, "ticker")
    sizes = holdings.groupBy("watchlist_id").agg(
        F.ceil(F.count("*") / part_members).alias("parts")
    )
    return (
        lookup_join(holdings, sizes, "watchlist_id")
        .groupBy("watchlist_id", "parts", F.pmod(F.xxhash64("ticker"), "parts"))
        .agg(F.expr("sort_array(collect_list(struct(ticker, length, vector))) AS held"))
        .selectExpr(
            "watchlist_id",
            "parts",
            "held.ticker AS tickers",
            "held.length AS lengths",
            "flatten(held.vector) AS vectors",
        )
    )


def _map_chunks(
    chunks: DataFrame, map_fn: Callable[[np.ndarray, dict], np.ndarray]
) -> DataFrame:
    """Replace each chunk's ``vectors`` with the ``result`` of ``map_fn(vector_matrix, row)``."""

    @F.pandas_udf("array<double>")
    def map_batch(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            map_fn(chunk["vectors"].reshape(len(chunk["lengths"]), -1), chunk)
            for chunk in batch.to_dict("records")
        )

    row = F.struct(*chunks.drop("tickers").columns)
    return chunks.withColumn("result", map_batch(row)).drop("vectors", "lengths")


def _reduce_by_watchlist(
    results: DataFrame, update_fn: Callable[[dict, np.ndarray], dict]
) -> DataFrame:
    """Update each watchlist's solver state from the sum of its chunks' results."""
    columns = column_names(_SOLVER_STATE_SCHEMA)

    def update_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.to_dict("records"))
        states = (
            update_fn(
                first := next(group),
                sum((row["result"] for row in group), first["result"]),
            )
            for _, group in groupby(rows, itemgetter("watchlist_id"))
        )
        while state_batch := list(islice(states, 4096)):
            yield pd.DataFrame(state_batch, columns=columns)

    partitioned = results.drop("tickers").repartition("watchlist_id")
    return partitioned.sortWithinPartitions("watchlist_id").mapInPandas(
        update_states, _SOLVER_STATE_SCHEMA
    )


def _initial_solver_state(part: dict, guesses: np.ndarray) -> dict:
    start = guesses / part["parts"]
    return part | {
        "trial": start,
        "step": 0 * start,
        "gap": np.inf,
        "share": 1.0,
        "settled": False,
    }


def _next_solver_state(search: dict, sums: np.ndarray) -> dict:
    """Take a Newton step if the residual decreased enough; otherwise backtrack by half a step."""
    trial = search["trial"]
    step = search["step"]
    step_size = search["share"]
    residual = sums[: len(trial)] - trial
    neg_jacobian = sums[len(trial) :].reshape(len(trial), -1)
    if np.linalg.norm(residual) > (1 - step_size / 4) * search["gap"]:
        return search | {"trial": trial - step_size / 2 * step, "share": step_size / 2}
    step = np.linalg.solve(np.eye(len(trial)) + neg_jacobian, residual)
    converged = np.linalg.norm(step) <= 1e-9 * (1 + np.linalg.norm(trial))
    updates = {
        "trial": trial + step,
        "step": step,
        "gap": np.linalg.norm(residual),
        "share": 1.0,
    }
    return search | updates | {"settled": converged}


def _solve_weights(
    vectors: np.ndarray, exposure: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Solve ``x * (cov_term + shrinkage * x) = 1`` (unit risk) for each member's positive x."""
    cov_term = (1 - shrinkage) * vectors @ exposure
    stable_sum = np.sqrt(cov_term**2 + 4 * shrinkage) + np.abs(cov_term)
    return np.where(cov_term > 0, 2 / stable_sum, stable_sum / (2 * shrinkage))


def _newton_terms(
    vectors: np.ndarray, exposure: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Return the exposure implied by the weights and its negative Jacobian, as one flat array."""
    weights = _solve_weights(vectors, exposure, shrinkage)
    sensitivity = (1 - shrinkage) * weights**2 / (1 + shrinkage * weights**2)
    return np.concatenate(
        [weights @ vectors, ((vectors.T * sensitivity) @ vectors).ravel()]
    )


def _minimize(terms_fn: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Solve locally for the fixed-point exposure of members that are all in memory."""
    state = _initial_solver_state({"parts": 1}, np.zeros(size))
    for _ in range(_MAX_NEWTON_STEPS):
        if (state := _next_solver_state(state, terms_fn(state["trial"])))["settled"]:
            break
    return state["trial"]
