"""One-pass estimates from mergeable sketches; only fixed-size summaries are shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.models.bars import dated_bars
from barloom.models.cross_section import with_instrument_attribute

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The rank error is at most 1 / 5000 of the group size.
_QUANTILE_ACCURACY = 5_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_BITS = 14

# This many counters keep the frequency error below 0.05% of the row count.
_FREQUENCY_COUNTERS = 6_000
_FREQUENCY_ERROR = 0.0005


def return_quantiles(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per asset class and month."""
    estimates = F.percentile_approx(
        "daily_return", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_instrument_attribute(returns, instruments, "asset_class")
        .groupBy("asset_class", F.trunc("date", "month").alias("month_start"))
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
        .selectExpr(
            "asset_class",
            "month_start",
            "return_count",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_distinct_keys(bars: DataFrame) -> DataFrame:
    """Estimate distinct tickers, distinct price keys and cumulative distinct keys per run."""
    run_sketches = (
        dated_bars(bars)
        .filter("date IS NOT NULL")
        .groupBy(F.to_date("extracted_at").alias("run_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _DISTINCT_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("date", "ticker"), _DISTINCT_BITS).alias(
                "keys"
            ),
        )
    )
    # An unpartitioned window is safe here: there is one sketch of a few kilobytes per day.
    cumulative_keys = F.hll_union_agg("keys").over(Window.orderBy("run_date"))
    return run_sketches.select(
        "run_date",
        "row_count",
        F.hll_sketch_estimate("tickers").alias("ticker_estimate"),
        F.hll_sketch_estimate("keys").alias("key_estimate"),
        F.hll_sketch_estimate(cumulative_keys).alias("cumulative_key_estimate"),
    )


def find_heavy_hitters(bars: DataFrame, share: float = 0.01) -> DataFrame:
    """Find tickers that account for more than ``share`` of a run's rows.

    Tickers up to 0.1 percentage points below ``share`` may also be included.
    """
    threshold = share - _FREQUENCY_ERROR
    if threshold < _FREQUENCY_ERROR:
        raise ValueError(f"share must be at least {2 * _FREQUENCY_ERROR}")
    top_k_sql = f"approx_top_k(ticker, {_FREQUENCY_COUNTERS}, {_FREQUENCY_COUNTERS})"
    return (
        bars.groupBy(F.to_date("extracted_at").alias("run_date"))
        .agg(F.count("*").alias("run_rows"), F.expr(top_k_sql).alias("frequent"))
        .selectExpr(
            "run_date", "inline(frequent) AS (ticker, row_estimate)", "run_rows"
        )
        .filter(F.col("row_estimate") >= threshold * F.col("run_rows"))
    )
