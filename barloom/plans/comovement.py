"""Jobs that analyse return correlations between tickers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import SNAPSHOT_DATE
from barloom.models import network, similarity
from barloom.plans import shared


def _load_return_vectors(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return similarity.return_vectors(shared.staged_prices(spark, data_dir), as_of)


def top_correlated_peers(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE, count: int = 5
) -> DataFrame:
    """Find each ticker's most correlated peers in the full universe over the last 30 weekdays."""
    return similarity.find_top_peers(
        _load_return_vectors(spark, data_dir, as_of), count
    )


def correlated_pairs_approx(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    threshold: float = 0.95,
) -> DataFrame:
    """Find highly correlated pairs without an all-pairs comparison. A few may be missed."""
    return similarity.find_correlated_pairs(
        _load_return_vectors(spark, data_dir, as_of), threshold
    )


def return_factors(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE, factors: int = 3
) -> DataFrame:
    """Estimate each ticker's loadings on the top common factors over the last 30 weekdays."""
    return similarity.factor_loadings(
        _load_return_vectors(spark, data_dir, as_of), factors
    )


def correlation_clusters(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Cluster tickers across watchlists into connected components of strong latest correlations."""
    correlations = network.current_correlations(
        *shared.returns_and_pairs(spark, data_dir)
    )
    return network.find_correlation_clusters(correlations, threshold)


def correlation_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of the latest correlation graph."""
    correlations = network.current_correlations(
        *shared.returns_and_pairs(spark, data_dir)
    )
    return network.build_maximum_spanning_forest(correlations)
