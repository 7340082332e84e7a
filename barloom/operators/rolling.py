"""Rolling standard deviation and correlation over the last ``window_size`` rows of a daily series.

Spark recomputes a sliding window frame for every row, which dominates job runtime for a 30-row
correlation. Instead, each row stores the moments of a short block, and each window merges a few
blocks fetched with ``lag`` (Chan, Golub and LeVeque, 1979). Nothing is subtracted from a running
total, so outliers leave no residual rounding error and a constant window gives exactly 0.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

# Maps moment names to SQL expressions: the count ``n``, the means ``x`` and ``y``, and the sums
# of products of deviations ``xx``, ``xy`` and ``yy``. The sums are omitted for a single row.
Moments = dict[str, str]


def rolling_deviation(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    value_col: str,
) -> DataFrame:
    """Add the window's row count (``obs_count``) and sample standard ``deviation``."""
    return _window_moments(
        df, keys, order_by, window_size, {"x": value_col}
    ).selectExpr(
        *df.columns,
        "obs_count",
        "IF(_all_n > 1, sqrt(_all_xx / (_all_n - 1)), NULL) AS deviation",
    )


def rolling_correlation(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    x: str,
    y: str,
) -> DataFrame:
    """Add ``obs_count``, the Pearson ``correlation`` of two columns and the ``slope`` of y on x.

    A row with a null in either column counts toward the window size but is excluded from the
    statistics. The correlation is null if either column is constant.
    """
    return _window_moments(
        df, keys, order_by, window_size, {"x": x, "y": y}
    ).selectExpr(
        *df.columns,
        "obs_count",
        "try_divide(_all_xy, sqrt(_all_xx * _all_yy)) AS correlation",
        "try_divide(_all_xy, _all_xx) AS slope",
    )


def _window_moments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    value_cols: dict[str, str],
) -> DataFrame:
    over_clause = (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    )
    not_null_sql = " AND ".join(
        f"{column} IS NOT NULL" for column in value_cols.values()
    )
    row_moments = {name: f"_row_{name}" for name in ("n", *value_cols)}
    df = df.selectExpr(
        "*",
        f"IF({not_null_sql}, 1D, 0D) AS _row_n",
        *(
            f"coalesce({column}, 0D) AS _row_{name}"
            for name, column in value_cols.items()
        ),
    ).selectExpr(
        "*", f"bigint(least(row_number() {over_clause}, {window_size})) AS obs_count"
    )

    block_size = math.isqrt(window_size)
    covered_rows = window_size - window_size % block_size
    df, block_moments = _merge_moments(
        df,
        over_clause,
        list(value_cols),
        dict.fromkeys(range(block_size), row_moments),
        "_block",
    )
    moments_by_lag = dict.fromkeys(range(0, covered_rows, block_size), block_moments)
    moments_by_lag |= dict.fromkeys(range(covered_rows, window_size), row_moments)
    return _merge_moments(df, over_clause, list(value_cols), moments_by_lag, "_all")[0]


def _merge_moments(
    df: DataFrame,
    over_clause: str,
    axes: list[str],
    moments_by_lag: dict[int, Moments],
    prefix: str,
) -> tuple[DataFrame, Moments]:
    """Merge the partial moments at the given lags into columns that start with ``prefix``."""
    parts = [
        {name: f"{prefix}{lag}_{name}" for name in moments}
        for lag, moments in moments_by_lag.items()
    ]
    lag_exprs = [
        (
            f"lag({column}, {lag}, 0D) {over_clause} AS {part[name]}"
            if lag
            else f"{column} AS {part[name]}"
        )
        for part, (lag, moments) in zip(parts, moments_by_lag.items())
        for name, column in moments.items()
    ]

    def build_reference_mean(axis: str) -> str:
        """Build SQL for the latest non-empty part's mean. Centring on it keeps constants exact."""
        cases = " ".join(f"WHEN {part['n']} > 0 THEN {part[axis]}" for part in parts)
        return f"CASE {cases} ELSE 0D END AS {prefix}_from_{axis}"

    def build_weighted_sum(*factors: str) -> str:
        return " + ".join(
            " * ".join(
                [
                    part["n"],
                    *(f"({part[axis]} - {prefix}_from_{axis})" for axis in factors),
                ]
            )
            for part in parts
        )

    def build_comoment(a: str, b: str) -> str:
        within_part_sql = "".join(
            f" + {part[a + b]}" for part in parts if a + b in part
        )
        return f"{build_weighted_sum(a, b)} - {prefix}_n * {prefix}_by_{a} * {prefix}_by_{b}{within_part_sql}"

    merged_moments = {
        axis: f"{prefix}_from_{axis} + {prefix}_by_{axis}" for axis in axes
    }
    merged_moments |= {
        a + b: build_comoment(a, b) for a, b in combinations_with_replacement(axes, 2)
    }
    count_sql = f"{' + '.join(part['n'] for part in parts)} AS {prefix}_n"
    mean_offset_exprs = [
        f"({build_weighted_sum(axis)}) / greatest({prefix}_n, 1D) AS {prefix}_by_{axis}"
        for axis in axes
    ]
    df = (
        df.selectExpr("*", *lag_exprs)
        .selectExpr("*", count_sql, *map(build_reference_mean, axes))
        .selectExpr("*", *mean_offset_exprs)
        .selectExpr(
            "*", *(f"{sql} AS {prefix}_{name}" for name, sql in merged_moments.items())
        )
    )
    return df, {name: f"{prefix}_{name}" for name in ("n", *merged_moments)}
