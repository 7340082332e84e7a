"""Window operations over daily time series.

A daily series has about one row per date, so the number of dates bounds each window partition
regardless of table size. Feeds with unbounded duplicates per date are aggregated by date first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition rows by series key. Supports numeric, string, date and timestamp columns.

    Each task packs its part of a series into one array per column, greatly reducing shuffle size.
    """
    value_cols = [name for name in df.columns if name not in keys]
    # collect_list drops nulls, so fill them with a placeholder that casts to every supported type.
    filled_cols = (
        F.coalesce(name, F.lit("1970").cast(df.schema[name].dataType))
        for name in value_cols
    )
    cols_to_pack = dict(zip(value_cols, filled_cols)) | {
        f"_has_{name}": F.isnotnull(name) for name in value_cols
    }
    return (
        df.groupBy(*keys)
        .agg(
            *(
                F.collect_list(column).alias(name)
                for name, column in cols_to_pack.items()
            )
        )
        .withColumn("_at", F.expr(f"explode(sequence(0, size({value_cols[0]}) - 1))"))
        .withColumns(
            {
                name: F.expr(f"IF(_has_{name}[_at], {name}[_at], NULL)")
                for name in value_cols
            }
        )
        .select(*df.columns)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *value_cols: str
) -> DataFrame:
    """Add ``prev_<name>`` columns from the previous row in the series, regardless of date gaps."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {f"prev_{name}": F.lag(name).over(window) for name in value_cols}
    )


def exclude_duplicate_dates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows whose date occurs exactly once in their series.

    Comparing adjacent rows, instead of counting per date, reuses the shuffle and sort of other
    windows over the series.
    """
    window = Window.partitionBy(*keys).orderBy("date")
    adjacent_dates = {
        "_before": F.lag("date").over(window),
        "_after": F.lead("date").over(window),
    }
    return (
        df.withColumns(adjacent_dates)
        .filter("NOT (date <=> _before OR date <=> _after)")
        .drop(*adjacent_dates)
    )
