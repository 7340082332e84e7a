"""Per-ticker performance reports. ``prices`` has one staged row per date and ticker."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import PERIODS
from barloom.functions.dates import in_period
from barloom.functions.numbers import cast_decimals_to_double, nullify_non_finite
from barloom.functions.text import CLEAN_TICKER_SQL
from barloom.models import staging
from barloom.models.bars import rollup_aggregates
from barloom.operators.series import with_previous
from barloom.schemas import ACTIONS, OHLC, PRICE_KEY

# Maps each resampling interval to its date truncation unit.
_RESAMPLE_UNITS = {"1wk": "week", "1mo": "month"}


def period_returns(
    prices: DataFrame, as_of: date, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Compute each ticker's session count and price change per non-empty trailing period."""
    recency = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    date_col = F.col("date")
    period_names = [
        F.when(in_period(period, as_of, date_col), period) for period in periods
    ]
    return (
        prices.filter(date_col <= as_of)
        .select(*PRICE_KEY, F.expr("double(close) AS close"), recency.alias("recency"))
        .withColumn("period_name", F.explode(F.array(*period_names)))
        .filter("period_name IS NOT NULL")
        .groupBy("ticker", "period_name")
        .agg(
            F.count("*").alias("session_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.expr(
                "try_divide(max_by(close, date), min_by(close, date)) - 1 AS price_change"
            ),
        )
    )


def resample_prices(prices: DataFrame) -> DataFrame:
    """Resample to weekly and monthly bars, labelled by the period's first calendar day."""
    starts = ", ".join(
        f"'{name}', trunc(date, '{unit}')" for name, unit in _RESAMPLE_UNITS.items()
    )
    bars = (
        prices.selectExpr(
            "*",
            f"stack({len(_RESAMPLE_UNITS)}, {starts}) AS (bar_interval, period_start)",
        )
        .groupBy("ticker", "bar_interval", "period_start")
        .agg(
            *rollup_aggregates("date"),
            F.sum("dividends").alias("dividends"),
            F.count("*").alias("session_count"),
        )
    )
    return cast_decimals_to_double(bars)


def adjust_for_splits(prices: DataFrame) -> DataFrame:
    """Back-adjust prices and volumes for all later splits, preserving price times volume."""
    date_desc = Window.partitionBy("ticker").orderBy(F.desc("date"))
    later_rows = date_desc.rowsBetween(Window.unboundedPreceding, -1)
    factor = F.product(F.expr("IF(stock_splits > 0, double(stock_splits), NULL)")).over(
        later_rows
    )
    return prices.withColumn("split_factor", F.coalesce(factor, F.lit(1.0))).selectExpr(
        *PRICE_KEY,
        "split_factor",
        *(f"double({name}) / split_factor AS {name}" for name in OHLC),
        "volume * split_factor AS volume",
    )


def compute_total_returns(raw_prices: DataFrame) -> DataFrame:
    """Compute each session's price return and its total return including splits and dividends.

    ``growth`` reinvests dividends, which are paid on that day's post-split shares. Closes that
    staging drops, finds ambiguous or rounds to 0 are excluded, but splits and dividends on those
    dates are applied at the next valid close.
    """
    date_asc = Window.partitionBy("ticker").orderBy("date")
    close_sql = f"IF({staging.PRICES.keep}, {staging.to_decimal_sql('close')}, NULL)"
    daily_prices = (
        nullify_non_finite(raw_prices)
        .selectExpr(
            "date",
            f"{CLEAN_TICKER_SQL} AS ticker",
            f"double({close_sql}) AS close",
            *ACTIONS,
        )
        .repartition("ticker")
        .groupBy(*PRICE_KEY)
        .agg(
            F.expr("IF(count(close) = 1, max(close), NULL) AS close"),
            F.expr("greatest(max(dividends), 0) AS dividend"),
            F.expr("IF(max(stock_splits) > 0, max(stock_splits), 1) AS split"),
        )
    )
    # Track the share count and cumulative dividends for an initial holding of one share.
    holdings = (
        daily_prices.withColumn("shares", F.product("split").over(date_asc))
        .withColumn("paid", F.sum(F.expr("shares * dividend")).over(date_asc))
        .filter("close > 0")
    )
    gross_return = F.expr(
        "(shares * close + (paid - prev_paid)) / (prev_shares * prev_close)"
    )
    return (
        with_previous(holdings, ["ticker"], ["date"], "close", "shares", "paid")
        .filter("prev_close IS NOT NULL")
        .select(
            *PRICE_KEY,
            F.expr("close / prev_close - 1 AS price_return"),
            (gross_return - 1).alias("total_return"),
            F.product(gross_return).over(date_asc).alias("growth"),
        )
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    date_asc = Window.partitionBy("ticker").orderBy("date")
    date_desc = Window.partitionBy("ticker").orderBy(F.desc("date"))
    with_peaks = (
        prices.filter("close > 0")
        .selectExpr(*PRICE_KEY, "double(close) AS close")
        .withColumn("peak", F.max("close").over(date_asc))
        .withColumn("old_peak", F.lag("peak").over(date_asc))
        .withColumn(
            "peak_date", F.expr("max(IF(peak <=> old_peak, NULL, date))").over(date_asc)
        )
        .withColumn(
            "recovery_date", F.expr("min(IF(close = peak, date, NULL))").over(date_desc)
        )
    )
    trough = "min(struct(close / peak - 1 AS depth, date AS trough_date, peak_date, recovery_date))"
    date_columns = ("peak_date", "trough_date", "recovery_date")
    return (
        with_peaks.groupBy("ticker")
        .agg(F.expr(trough).alias("worst"))
        .selectExpr(
            "ticker",
            "worst.depth AS max_drawdown",
            *(
                f"IF(worst.depth < 0, worst.{name}, NULL) AS {name}"
                for name in date_columns
            ),
        )
    )


def trailing_yields(prices: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compute the trailing dividend yield for rows with a payment in the last ``lookback_days``.

    Trailing totals are differences of exact running totals. This costs two additions per row,
    whereas a sliding window frame would re-sum the whole year.
    """
    date_asc = Window.partitionBy("ticker").orderBy(F.unix_date("date"))
    to_current = date_asc.rangeBetween(Window.unboundedPreceding, 0)
    to_cutoff = date_asc.rangeBetween(Window.unboundedPreceding, -lookback_days)
    count = F.count("payment")
    total = F.sum("payment")
    trailing_totals = {
        "payment_count": count.over(to_current) - count.over(to_cutoff),
        "paid": total.over(to_current) - F.coalesce(total.over(to_cutoff), F.lit(0)),
    }
    return (
        prices.withColumn("payment", F.expr("IF(dividends > 0, dividends, NULL)"))
        .withColumns(trailing_totals)
        .filter("payment_count > 0")
        .selectExpr(
            *PRICE_KEY,
            "double(close) AS close",
            "payment_count",
            "double(paid) AS trailing_dividends",
            "try_divide(double(paid), double(close)) * 100 AS yield_pct",
        )
    )
