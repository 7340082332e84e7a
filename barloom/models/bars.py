"""Normalize and validate vendor price deliveries, and build views directly from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import DAILY_INTERVAL, MAX_TICKER_LENGTH, VENDOR_OHLCV_COLUMNS
from barloom.functions.dates import in_period, session_date
from barloom.functions.numbers import is_finite_sql, nullify_non_finite
from barloom.functions.text import OK, verdict
from barloom.operators.sieve import bloom_anti_join
from barloom.operators.skew import lookup_join
from barloom.operators.upsert import keep_latest
from barloom.schemas import ACTIONS, OHLCV, PRICE_COLUMNS, PRICE_KEY
from barloom.sources.scratch import materialize

# Conditions that invalidate a bar, in rejection reason priority order. Null numeric values pass.
BAR_REJECTION_RULES = {
    "bad_date": "date IS NULL",
    "high_below_low": "high < low",
    "non_positive_close": "close <= 0",
}
TICKER_TOO_LONG_SQL = f"length(ticker) > {MAX_TICKER_LENGTH}"

# Sentinel ID that orders previously stored rows before any delivery.
MIN_DELIVERY_ID = -(2**63)


def dated_bars(bars: DataFrame) -> DataFrame:
    """Add the session ``date`` (null if unparseable) and replace non-finite numbers with null."""
    return nullify_non_finite(bars).withColumn("date", session_date(F.col("bar_time")))


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Convert bars to the stored price schema plus IDs; missing corporate actions become 0."""
    filled = dated_bars(bars).fillna(0.0, list(ACTIONS))
    return filled.selectExpr("bar_id", "fetch_id", *PRICE_COLUMNS)


def validate_fetches(
    fetches: DataFrame, bars: DataFrame, with_empty: bool = True
) -> DataFrame:
    """Validate each fetch and return it with its ``run_date``, ``bar_count`` and ``verdict``.

    A fetch is accepted or rejected as a whole. Bars are aggregated to one row per fetch before the
    join, and the distinct count is only computed for callers that select it. Fetches without bars
    are included only if ``with_empty`` is true.
    """
    bar_checks = (
        dated_bars(bars)
        .groupBy("fetch_id")
        .agg(
            F.count_distinct("bar_id").alias("bar_count"),
            *(
                F.expr(f"bool_or({rule}) AS {name}")
                for name, rule in BAR_REJECTION_RULES.items()
            ),
        )
    )
    column_checks = (
        f"array_contains(column_names, '{name}')" for name in VENDOR_OHLCV_COLUMNS
    )
    # Derive these before the join to avoid shuffling the column name arrays.
    fetches = fetches.withColumns(
        {
            "complete": F.expr(" AND ".join(column_checks)),
            "run_date": F.expr("date(extracted_at)"),
        }
    )
    rejection_rules = {
        "empty": "bad_date IS NULL",
        "bad_date": "bad_date",
        "missing_columns": "complete IS NOT TRUE",
        "high_below_low": "high_below_low",
        "non_positive_close": "non_positive_close",
        "long_ticker": TICKER_TOO_LONG_SQL,
    }
    return (
        fetches.join(bar_checks, "fetch_id", "left" if with_empty else "inner")
        .withColumn("verdict", verdict(rejection_rules))
        .selectExpr(
            "fetch_id",
            "ticker",
            "bar_interval",
            "extracted_at",
            "run_date",
            "coalesce(bar_count, 0) AS bar_count",
            "verdict",
        )
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation."""
    return validated.filter(f"verdict = '{OK}'")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the deliveries that failed validation."""
    return validated.filter(f"verdict != '{OK}'")


def accepted_fetches(fetches: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the ``fetch_id`` and ``bar_interval`` of fetches that pass validation."""
    validated = validate_fetches(fetches, bars, with_empty=False)
    return filter_accepted(validated).select("fetch_id", "bar_interval")


def accepted_bars(fetches: DataFrame, bars: DataFrame) -> DataFrame:
    """Return parsed bars of accepted fetches with their ``bar_interval``. Duplicates are kept."""
    return lookup_join(dated_bars(bars), accepted_fetches(fetches, bars), "fetch_id")


def unaccepted_ids(validated: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each distinct ``fetch_id`` in ``bars`` that was rejected or never validated."""
    return (
        bars.select("fetch_id")
        .distinct()
        .join(filter_accepted(validated), "fetch_id", "anti")
    )


def exclude_fetches(bars: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """Drop bars whose ``fetch_id`` is null or in ``fetch_ids``. Most rows avoid a shuffle."""
    return bloom_anti_join(bars.filter("fetch_id IS NOT NULL"), fetch_ids, ["fetch_id"])


def accepted_daily_bars(fetches: DataFrame, bars: DataFrame) -> DataFrame:
    """Return parsed bars of accepted daily fetches, validating only once. Duplicates are kept."""
    daily = fetches.filter(F.col("bar_interval") == DAILY_INTERVAL)
    excluded_ids = materialize(
        unaccepted_ids(validate_fetches(daily, bars, with_empty=False), bars)
    )
    return dated_bars(exclude_fetches(bars, excluded_ids))


def arrival_batch_predicates(fetches: DataFrame, num_batches: int) -> list[str]:
    """Return SQL predicates that split fetches into roughly equal batches in arrival order."""
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    bounds = sorted(
        set(
            fetches.agg(F.percentile_approx("fetch_id", quantiles, 1000)).first()[0]
            or []
        )
    )
    lower_predicates = ["true", *(f"fetch_id > {bound}" for bound in bounds[:-1])]
    upper_predicates = [*(f"fetch_id <= {bound}" for bound in bounds[:-1]), "true"]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_predicates, upper_predicates)
    ]


def get_ticker_fetches(
    fetches: DataFrame, bars: DataFrame, ticker: str, interval: str
) -> DataFrame:
    """Return the fetches at ``interval`` that requested ``ticker`` or contain bars for it."""
    is_ticker = F.col("ticker") == ticker
    ids = (
        fetches.filter(is_ticker)
        .select("fetch_id")
        .union(bars.filter(is_ticker).select("fetch_id"))
    )
    return fetches.filter(F.col("bar_interval") == interval).join(
        ids.distinct(), "fetch_id"
    )


def trailing_history(normalized: DataFrame, period: str, as_of: date) -> DataFrame:
    """Return the latest version of each session's bar within a trailing period."""
    latest = keep_latest(normalized.filter(F.col("date") <= as_of), PRICE_KEY, "bar_id")
    recency = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    return (
        latest.withColumn("recency", recency)
        .filter(in_period(period, as_of, F.col("date")))
        .selectExpr(*PRICE_COLUMNS)
    )


def dividend_events(raw_prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest non-zero dividend per date and ticker; a later 0 does not overwrite it."""
    has_dividend = f"{is_finite_sql('dividends')} AND dividends != 0"
    columns = (*PRICE_KEY, "dividends AS dividend", "extracted_at")
    stored = raw_prices.filter(has_dividend).selectExpr(
        *columns, f"{MIN_DELIVERY_ID}L AS bar_id"
    )
    parsed = dated_bars(bars.filter(has_dividend)).filter("date IS NOT NULL")
    delivered = parsed.selectExpr(*columns, "bar_id")
    latest = keep_latest(stored.unionByName(delivered), PRICE_KEY, "bar_id")
    return latest.select("date", "dividend", "ticker", "extracted_at")


def rollup_aggregates(order_col: str) -> list[Column]:
    """Return OHLCV aggregates that resample bars, ordered by ``order_col``, into one longer bar."""
    return [
        F.expr(f"min_by(open, IF(open IS NULL, NULL, {order_col})) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr(f"max_by(close, IF(close IS NULL, NULL, {order_col})) AS close"),
        F.expr("sum(IF(volume >= 0, volume, NULL)) AS volume"),
    ]


def resample_intraday_to_daily(fetches: DataFrame, bars: DataFrame) -> DataFrame:
    """Resample the latest version of each intraday bar to daily bars, separately per interval."""
    intraday = accepted_bars(
        fetches.filter(F.col("bar_interval") != DAILY_INTERVAL), bars
    )
    group_cols = ("ticker", "bar_interval", "date")
    latest = keep_latest(
        intraday.select(*group_cols, "bar_time", "bar_id", *OHLCV),
        [*group_cols, "bar_time"],
        "bar_id",
    )
    return latest.groupBy(*group_cols).agg(
        *rollup_aggregates("bar_time"), F.count("*").alias("bar_count")
    )
