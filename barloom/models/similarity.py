"""Similarity of recent returns across all tickers in the universe."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.defaults import ROLLING_WINDOW
from barloom.models.marts import usable_returns
from barloom.operators import neighbours
from barloom.operators.rows import with_column_once
from barloom.operators.vectors import sum_over_vectors
from barloom.schemas import PRICE_KEY
from barloom.sources.scratch import materialize

# Factors with less than this fraction of the largest factor's variance are rounding noise.
_RANK_TOLERANCE = 1e-12


def return_vectors(
    staged_prices: DataFrame,
    as_of: date,
    weekdays: int = ROLLING_WINDOW,
    min_obs: int = 25,
) -> DataFrame:
    """Build each ticker's return vector over the last ``weekdays`` weekdays up to ``as_of``.

    Missing returns are filled with 0. ``vector`` is centred and L2-normalized, so a dot product is
    a Pearson correlation; ``length`` is its norm before scaling. Constant and sparse histories are
    excluded. Of the rows before the window, only each ticker's last close is shuffled.
    """
    days = np.busday_offset(as_of, np.arange(1 - weekdays, 1), roll="backward").tolist()
    closes = staged_prices.select(*PRICE_KEY, "close")
    prior_closes = (
        closes.filter(F.col("date") < days[0])
        .groupBy("ticker")
        .agg(F.expr("max(struct(date, close)) AS last"))
        .select("ticker", "last.*")
    )
    recent = closes.filter(F.col("date").between(days[0], days[-1])).unionByName(
        prior_closes
    )
    pivot_sql = ", ".join(
        f"sum(IF(date = DATE '{day}', daily_return, 0))" for day in days
    )
    pivoted = (
        usable_returns(recent)
        .filter("weekday(date) < 5")
        .groupBy("ticker")
        .agg(
            F.expr(f"array({pivot_sql}) AS returns"),
            F.expr(f"sum(daily_return) / {weekdays} AS mean"),
            F.count("*").alias("present"),
        )
        .filter(f"present >= {min_obs} AND array_min(returns) < array_max(returns)")
    )
    return (
        with_column_once(
            pivoted, "centred", F.expr("transform(returns, value -> value - mean)")
        )
        .withColumn(
            "length",
            F.expr("sqrt(aggregate(centred, 0D, (sum, value) -> sum + value * value))"),
        )
        .selectExpr(
            "ticker", "transform(centred, value -> value / length) AS vector", "length"
        )
    )


def find_top_peers(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Find each ticker's ``k`` most correlated peers using an exact search."""
    indexed = materialize(vectors.selectExpr("ticker AS id", "vector"))
    peers = neighbours.find_nearest_neighbours(indexed, k, places=4)
    return peers.toDF("ticker", "rank_no", "peer", "correlation")


def find_correlated_pairs(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Find ticker pairs with a correlation of at least ``threshold``.

    The search is approximate: it may miss a few pairs but returns no false positives.
    """
    indexed = materialize(vectors.selectExpr("ticker AS id", "vector"))
    return neighbours.find_similar_pairs(indexed, threshold).toDF(
        "ticker_a", "ticker_b", "correlation"
    )


def factor_loadings(
    vectors: DataFrame, num_factors: int = 3, weekdays: int = ROLLING_WINDOW
) -> DataFrame:
    """Compute each ticker's factor loadings and the share of its variance they explain.

    The factors are the leading right singular vectors. Executors aggregate the day-by-day Gram
    matrix; only that small matrix is decomposed on the driver.
    """
    vectors = materialize(vectors.select("ticker", "vector"))
    sums = sum_over_vectors(
        vectors,
        lambda batch: np.vstack([batch.T @ batch, batch.sum(axis=0)]).ravel(),
        weekdays * (weekdays + 1),
    ).reshape(-1, weekdays)
    gram, vector_sum = sums[:-1], sums[-1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    loadings = {}
    for i in range(1, num_factors + 1):
        component = eigenvectors[:, -i] * (
            eigenvalues[-i] > _RANK_TOLERANCE * eigenvalues[-1]
        )
        weights = component if component @ vector_sum >= 0 else -component
        products = (
            f"vector[{day}] * {weight!r}D"
            for day, weight in enumerate(weights.tolist())
        )
        loadings[f"loading_{i}"] = F.expr(" + ".join(["0D", *products]))
    explained_sql = " + ".join(f"{name} * {name}" for name in loadings)
    return vectors.withColumns(loadings).selectExpr(
        "ticker", *loadings, f"least({explained_sql}, 1D) AS explained_share"
    )
