"""Joins for skewed data, where one key may account for a large share of the input or output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str | list[str]
) -> DataFrame:
    """Inner join ``df``, which may have hot keys, to a derived lookup with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from
    a shuffle, and a lookup already grouped or joined by the key would have none. The rebalance
    hint adds one. It also exposes the lookup's size, so AQE can broadcast it if it is small.
    """
    return df.join(lookup_df.hint("rebalance"), join_key)


def salt_join_inputs(
    requests: DataFrame,
    df: DataFrame,
    join_key: str,
    slice_size: int,
    max_slices: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """Salt each key's requests into slices of about ``slice_size`` and replicate ``df`` per slice.

    Both results have a ``_slice`` salt column. Rows of ``df`` with no matching request are dropped.
    """
    slice_counts = requests.groupBy(join_key).agg(
        F.expr(f"least(ceil(count(*) / {slice_size}), {max_slices}) AS _slices")
    )
    # Requests with a null join key never match, so they can go to any slice.
    salt = F.pmod(
        F.xxhash64(*requests.columns), F.coalesce("_slices", F.lit(max_slices))
    )
    salted_df = requests.join(
        slice_counts.hint("rebalance"), join_key, "left"
    ).withColumn("_slice", salt)
    replicated_df = lookup_join(df, slice_counts, join_key).withColumn(
        "_slice", F.expr("explode(sequence(0, _slices - 1))")
    )
    return salted_df.drop("_slices"), replicated_df.drop("_slices")


def fan_out_join(
    requests: DataFrame,
    df: DataFrame,
    join_key: str,
    slice_size: int = 64,
    max_slices: int = 4096,
) -> DataFrame:
    """Inner join each request to all rows of ``df`` with the same key, salting hot keys.

    AQE detects skew from input bytes and would leave a hot key's entire output to one task. Its
    requests are therefore salted into slices of about ``slice_size``, and its rows are replicated
    once per slice. Rows with no matching request are dropped before the shuffle.
    """
    salted_df, replicated_df = salt_join_inputs(
        requests, df, join_key, slice_size, max_slices
    )
    # A shuffle join reuses this partitioning; a broadcast join needs it to distribute the slices.
    left, right = (
        side.repartition(join_key, "_slice") for side in (replicated_df, salted_df)
    )
    return left.join(right, [join_key, "_slice"]).drop("_slice")
