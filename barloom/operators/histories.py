"""Recursive calculations over a ticker's full history, which window frames cannot express.

Each history is collected into one array, bounded in size by the number of dates. Each Arrow batch
passes many histories to NumPy. Input that is already partitioned by ticker is not shuffled again.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _collect_histories(df: DataFrame, value_column: str) -> DataFrame:
    history_sql = f"sort_array(collect_list(struct(date, {value_column}))) AS history"
    return df.groupBy("ticker").agg(F.expr(history_sql))


def map_histories(
    df: DataFrame,
    value_column: str,
    output_column: str,
    func: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply ``func`` to each ticker's date-ordered values, producing one result per value.

    Returns ``date``, ``ticker``, ``value_column``, the 1-based position as ``obs_count``, and
    ``output_column``. NaN results become null.
    """

    @F.pandas_udf("array<double>")
    def map_batch(histories: pd.Series) -> pd.Series:
        return histories.map(func)

    return (
        _collect_histories(df, value_column)
        .withColumn("result", map_batch(f"history.{value_column}"))
        .selectExpr("ticker", "posexplode(arrays_zip(history, result)) AS (place, row)")
        .selectExpr(
            "row.history.date",
            "ticker",
            f"row.history.{value_column}",
            "place + 1L AS obs_count",
            f"nanvl(row.result, NULL) AS {output_column}",
        )
    )


def reduce_histories(
    df: DataFrame,
    value_column: str,
    output_columns: Sequence[str],
    func: Callable[[np.ndarray], Sequence[float]],
    where: str = "true",
) -> DataFrame:
    """Reduce each ticker's date-ordered values to a single row using ``func``.

    ``where`` is a SQL condition on the ``values`` array that filters the tickers. Returns
    ``ticker``, ``obs_count`` and ``output_columns``.
    """

    @F.pandas_udf(", ".join(f"{name} DOUBLE" for name in output_columns))
    def reduce_batch(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(func, histories), columns=list(output_columns), dtype=float
        )

    return (
        _collect_histories(df, value_column)
        .selectExpr("ticker", f"history.{value_column} AS values")
        .where(where)
        .withColumn("result", reduce_batch("values"))
        .selectExpr("ticker", "bigint(size(values)) AS obs_count", "result.*")
    )
