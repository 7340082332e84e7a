"""Helpers for scan pruning, parallelism and avoiding repeated evaluation of costly expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, evaluating it only once per row.

    Predicate pushdown inlines a column's expression into every filter that references it. These
    filters cannot be pushed through a generator, so a single-element ``explode`` prevents that.
    """
    return frame.withColumn(name, F.explode(F.array(value)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def id_range_predicate(ids_df: DataFrame, id_col: str) -> Column:
    """Build a predicate for ids between the minimum and maximum in ``ids_df``, inclusive.

    Ids increase in arrival order, so a scan can skip files from other nightly loads.
    """
    return F.col(id_col).between(*ids_df.agg(F.min(id_col), F.max(id_col)).first())


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Keep rows whose id is in ``ids_df``, pruning the scan with :func:`id_range_predicate`."""
    in_range_df = df.filter(id_range_predicate(ids_df, id_col))
    return in_range_df.join(ids_df.select(id_col), id_col, "semi").select(*df.columns)
