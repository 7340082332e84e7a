"""Build a version history (SCD Type 2) from repeated records for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.sources.scratch import materialize

# Skew is detected per hash bucket of keys, which caps the list collected to the driver.
_BUCKETS = 1 << 13


def value_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    block_rows: int = 1 << 22,
) -> DataFrame:
    """Keep each key's first row and every row whose ``value_cols`` differ from the previous row.

    Adds a 1-based ``version_no``, ``previous`` (a struct of the replaced values) and
    ``replaced_at`` (the next version's ``order_col``). ``order_col`` must be an integer, and rows
    of a key that share it must be duplicates. Rows with a null key or ``order_col`` are dropped.
    ``df`` is scanned more than once.

    A key that may exceed ``block_rows`` rows is split into ``order_col`` ranges of at most that
    width, which caps the block size for any distribution. Blocks are processed in separate tasks
    and merged using one summary row each. All other keys need one shuffle and no merge step.
    """
    output_cols = [*df.columns, "version_no", "previous", "replaced_at"]
    df = df.dropna(subset=[*keys, order_col])
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    hot_bucket_counts = df.groupBy(bucket).count().filter(F.col("count") > block_rows)
    hot_buckets = [bucket_id for bucket_id, _ in hot_bucket_counts.collect()]
    unskewed_versions = _versions_within_blocks(
        df.filter(~bucket.isin(hot_buckets)), keys, order_col, value_cols
    )
    if not hot_buckets:
        return unskewed_versions.selectExpr(*output_cols)
    block_id = F.shiftright(order_col, block_rows.bit_length() - 1)
    skewed_df = (
        df.filter(bucket.isin(hot_buckets)).distinct().withColumn("_block", block_id)
    )
    block_versions = materialize(
        _versions_within_blocks(skewed_df, [*keys, "_block"], order_col, value_cols)
    )
    return unskewed_versions.selectExpr(*output_cols).unionByName(
        _merge_block_versions(block_versions, keys, order_col).selectExpr(*output_cols)
    )


def _versions_within_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    return (
        df.repartition(*keys)
        .withColumn("_values", F.struct(*value_cols))
        .withColumn("previous", F.lag("_values").over(window))
        .filter("NOT _values <=> previous")
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "replaced_at": F.lead(order_col).over(window),
            }
        )
    )


def _merge_block_versions(
    versions: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge per-block versions, dropping a block's first if unchanged from the previous block."""
    asc_window = Window.partitionBy(*keys).orderBy("_block")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("_block"))
    later_blocks_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    running_version_count = F.expr("sum(_count - int(_continues))").over(asc_window)
    first_change_at = F.expr(f"IF(_continues, _first.replaced_at, _first.{order_col})")
    block_boundaries = (
        versions.groupBy(*keys, "_block")
        .agg(
            F.count("*").alias("_count"),
            F.min_by(F.struct(order_col, "replaced_at", "_values"), order_col).alias(
                "_first"
            ),
            F.max_by("_values", order_col).alias("_last"),
        )
        .withColumn("_carried", F.lag("_last").over(asc_window))
        .withColumn("_continues", F.expr("_first._values <=> _carried"))
        .select(
            *keys,
            "_block",
            "_carried",
            "_continues",
            (running_version_count - F.col("_count")).alias("_shift"),
            F.min(first_change_at).over(later_blocks_window).alias("_next"),
        )
    )
    return (
        versions.join(block_boundaries, [*keys, "_block"])
        .filter("version_no > 1 OR NOT _continues")
        .withColumns(
            {
                "version_no": F.expr("int(version_no + _shift)"),
                "previous": F.coalesce("previous", "_carried"),
                "replaced_at": F.coalesce("replaced_at", "_next"),
            }
        )
    )
