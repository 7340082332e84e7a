"""Correlation network of watchlist tickers, built from their latest correlations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import ROLLING_WINDOW
from barloom.models.marts import (
    compute_rolling_correlations,
    align_pair_returns_in_months,
)
from barloom.operators.graph import connected_components, spanning_forest
from barloom.operators.incremental import build_calendar, build_pair_calendar
from barloom.operators.skew import lookup_join
from barloom.schemas import PAIR
from barloom.sources.scratch import materialize


def current_correlations(
    returns: DataFrame, pairs: DataFrame, window: int = ROLLING_WINDOW
) -> DataFrame:
    """Return each pair's ``correlation`` on its latest date, taking the maximum on ties.

    The tickers' calendars are used to prune the join to the months covering a pair's last window.
    """
    month_desc = Window.partitionBy(*PAIR).orderBy(F.desc("month"))
    later_count = F.sum(F.bit_count("days")).over(month_desc) - F.bit_count("days")
    months = build_pair_calendar(build_calendar(returns), pairs).withColumn(
        "later_dates", later_count
    )
    aligned = align_pair_returns_in_months(
        returns, materialize(months.filter(F.col("later_dates") < window))
    )
    recency = F.dense_rank().over(Window.partitionBy(*PAIR).orderBy(F.desc("date")))
    recent = aligned.withColumn("recency", recency).filter(F.col("recency") <= window)
    latest_sql = f"double(max(struct(date, correlation_{window}d AS value)).value) AS correlation"
    return (
        compute_rolling_correlations(recent, window)
        .groupBy(*PAIR)
        .agg(F.expr(latest_sql))
        .dropna()
    )


def find_correlation_clusters(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Cluster tickers into connected components over edges with ``correlation >= threshold``."""
    pairs = materialize(pairs)
    components = connected_components(
        pairs.filter(F.col("correlation") >= threshold), PAIR
    )
    members = materialize(
        pairs.selectExpr("explode(array(ticker_a, ticker_b)) AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS ticker", "coalesce(root, node) AS cluster_ticker")
    )
    sizes = members.groupBy("cluster_ticker").agg(F.count("*").alias("cluster_size"))
    with_sizes = lookup_join(members, sizes, "cluster_ticker")
    return with_sizes.select("ticker", "cluster_ticker", "cluster_size")


def build_maximum_spanning_forest(pairs: DataFrame) -> DataFrame:
    """Build the maximum spanning forest, using correlation as the edge weight."""
    return spanning_forest(pairs, PAIR, cost="0 - correlation")
