"""Exact ranks, medians and row numbers over groups that are too large for one task.

Each group is bucketed into narrow value ranges (bands). Only the per-band counts are shuffled to
a single task. Equal values are aggregated first, then each band is ranked independently.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.sources.scratch import materialize


def _with_band(df: DataFrame, value_col: str) -> DataFrame:
    """Add a log-scale ``_band`` column.

    A band's width is about 1/8 of its values' magnitude, so a few hundred cover any typical range.
    """
    band_sql = f"int(signum({value_col}) * floor(8 * log1p(abs({value_col}) * 1e4)))"
    return df.withColumn("_band", F.expr(band_sql))


def _band_offsets(banded_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows in each band (``_rows``), lower bands (``_offset``) and the group (``total``)."""
    group_window = Window.partitionBy(*group_cols)
    running_count = F.sum("_rows").over(group_window.orderBy("_band"))
    return (
        banded_df.groupBy(*group_cols, "_band")
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_offset": running_count - F.col("_rows"),
                "total": F.sum("_rows").over(group_window),
            }
        )
    )


def _rank_within_bands(
    banded_df: DataFrame,
    band_offsets: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    running_count = F.sum("ties").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    return (
        banded_df.groupBy(*group_cols, "_band", value_col)
        .agg(F.count("*").alias("ties"))
        .join(band_offsets, [*group_cols, "_band"])
        .withColumn("below", F.col("_offset") + running_count - F.col("ties"))
        .select(*group_cols, value_col, "ties", "below", "total")
    )


def rank_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rank each distinct value of a non-null column within its group. Scans ``df`` twice.

    Returns the group and value columns with ``ties`` (rows with that value), ``below`` (rows with
    a lower value) and ``total`` (rows in the group).
    """
    banded_df = _with_band(df, value_col)
    return _rank_within_bands(
        banded_df, _band_offsets(banded_df, group_cols), group_cols, value_col
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a non-null column for each group.

    Avoids the per-group buffer of Spark's ``median``: a first pass over ``df`` finds the bands
    containing the middle values, and only those bands are ranked.
    """
    banded_df = _with_band(df, value_col)
    low_idx = "(total - 1) div 2"
    high_idx = "total div 2"
    band_offsets = _band_offsets(banded_df, group_cols)
    median_bands = materialize(
        band_offsets.filter(f"_offset <= {high_idx} AND _offset + _rows > {low_idx}")
    )
    candidates = banded_df.join(median_bands, [*group_cols, "_band"], "left_semi")
    middle_sum_sql = " + ".join(
        f"max(IF(below <= {idx}, {value_col}, NULL))" for idx in (low_idx, high_idx)
    )
    ranked_df = _rank_within_bands(candidates, median_bands, group_cols, value_col)
    return ranked_df.groupBy(*group_cols).agg(
        F.expr(f"({middle_sum_sql}) / 2").alias(output_col)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without shuffling all rows to a single partition.

    Rows are range-sorted and materialized with their position in the partition, so recomputation
    cannot renumber them. One count per partition is collected to compute the offsets.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_id, _), start in zip(partition_stats, starts):
        offsets[partition_id] = start - first_id
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return indexed_df.withColumn(output_col, F.expr(f"_id + {offset_sql}")).drop(
        "_part", "_id"
    )
