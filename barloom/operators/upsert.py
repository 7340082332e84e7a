"""Deduplication and upserts with last-write-wins semantics.

These are plain aggregations, so duplicates and hot keys are reduced before the shuffle, and the
result is the same regardless of how rows are ordered, batched or replayed.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.series import repartition_by_series
from barloom.operators.sieve import split_candidates


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    insert_only: Collection[str] = (),
    insert_order: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``, including its nulls.

    ``insert_only`` columns instead come from the row with the lowest ``insert_order`` (default:
    ``order_by``). Both orderings are SQL expressions; rows that tie must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    dtypes = [dtype for _, dtype in df.selectExpr(order_by, *value_cols).dtypes]
    # Each aggregate shuffles its own copy of the ordering value; a struct lets columns share one.
    # Structs disable hash aggregation, so use one only when these types have disabled it already.
    use_struct = any(dtype.startswith(("string", "struct")) for dtype in dtypes)

    def build_agg_expr(name: str) -> str:
        is_insert_only = name in insert_only
        agg_func, order_sql = (
            ("min_by", insert_order or order_by)
            if is_insert_only
            else ("max_by", order_by)
        )
        if not use_struct:
            return f"{agg_func}({name}, {order_sql}) AS {name}"
        struct_fields = ", ".join(
            column for column in value_cols if (column in insert_only) == is_insert_only
        )
        return f"{agg_func}(struct({struct_fields}), {order_sql}).{name} AS {name}"

    return df.groupBy(*keys).agg(*(F.expr(build_agg_expr(name)) for name in value_cols))


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    insert_only: Collection[str] = (),
    insert_order: str | None = None,
) -> DataFrame:
    """Insert new keys from ``batch_df`` and update existing ones using :func:`keep_latest`."""
    combined_df = target_df.unionByName(batch_df.selectExpr(*target_df.columns))
    return keep_latest(combined_df, keys, order_by, insert_only, insert_order)


def upsert_series(
    target_df: DataFrame,
    batch_df: DataFrame,
    series_key: str,
    order_by: str,
    insert_only: Collection[str] = (),
    insert_order: str | None = None,
    long_runs: bool = False,
    max_rows: int = 8192,
) -> DataFrame:
    """Upsert on ``date`` and ``series_key``, using one shuffle that partitions by series.

    Merge semantics match :func:`upsert`. A series with more than ``max_rows`` rows in the batch is
    first deduplicated by date to bound its size. Set ``long_runs`` if the input has long runs of
    rows from the same series, to shuffle them as arrays.
    """
    dedup_args = ["date", series_key], order_by, insert_only, insert_order
    batch_df = batch_df.selectExpr(*target_df.columns)
    hot_keys = batch_df.groupBy(series_key).count().filter(F.col("count") > max_rows)
    skewed_df, unskewed_df = split_candidates(batch_df, hot_keys, [series_key])
    combined_df = target_df.unionByName(unskewed_df).unionByName(
        keep_latest(skewed_df, *dedup_args)
    )
    return keep_latest(
        (
            repartition_by_series(combined_df, [series_key])
            if long_runs
            else combined_df.repartition(series_key)
        ),
        *dedup_args,
    )


def replace_keys(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the rows of ``updates_df``, replacing all target rows that have the same key."""
    return target_df.join(updates_df, list(keys), "left_anti").unionByName(updates_df)
