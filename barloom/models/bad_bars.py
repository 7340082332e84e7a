"""Classify large price moves as vendor errors or real market moves on the day they arrive.

A logistic regression is trained on large moves whose cause analysts have labeled. Features use
only the bar itself and its ticker's earlier sessions. A real move tends to have both an overnight
and an intraday component, on heavy volume. An error rescales the whole bar or shifts only its
close, while everything else looks like a normal session.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import ANOMALY_THRESHOLD
from barloom.functions.numbers import nullify_non_finite
from barloom.models.bars import MIN_DELIVERY_ID, accepted_daily_bars
from barloom.operators.fitting import fit_probability
from barloom.operators.sieve import filter_candidates
from barloom.operators.skew import lookup_join
from barloom.schemas import OHLCV, PRICE_KEY
from barloom.sources.scratch import materialize, materialized

# Log returns: close-to-close, overnight and open-to-close.
_MOVES = {
    "move": "ln(close) - ln(prev_close)",
    "gap": "coalesce(ln(open) - ln(prev_close), 0.75D * (ln(close) - ln(prev_close)))",
}
_DAYTIME = "(move - gap)"
_VOLUME_RATIO = "least(greatest(coalesce(ln(volume + 1D) - usual_volume, 0), -1), 2)"

_FEATURES = {
    "size": "ln(abs(move))",
    "surprise": "ln(abs(move) / usual_move)",
    "one_sided": "least(abs(gap / move - 0.5D), 0.5D)",
    "overnight_share": "least(greatest(gap / move, 0), 1)",
    "lesser_part": f"ln(least(abs(gap), abs({_DAYTIME})) / usual_move + 0.5D)",
    "volume_ratio": _VOLUME_RATIO,
    "heavy_volume": f"greatest({_VOLUME_RATIO} - 0.5D, 0)",
    "closes_at_extreme": "double(coalesce(close >= high OR close <= low, false))",
    "announces_split": "double(coalesce(stock_splits > 0, false))",
    # Reverting to the close from two sessions ago indicates that the previous close was wrong.
    "rebounds": "double(coalesce(abs(ln(close) - ln(earlier_close)) < abs(move) / 10, false))",
}


def _union_bar_sources(
    raw_prices: DataFrame, fetches: DataFrame, bars: DataFrame, labels: DataFrame
) -> DataFrame:
    """Union stored, delivered and reviewed bars with a valid close, tagged by origin and row ID."""
    columns = (*PRICE_KEY, *OHLCV, "stock_splits")
    daily_bars = accepted_daily_bars(fetches, bars)
    stored = raw_prices.selectExpr("'stored' AS origin", "0L AS row_id", *columns)
    delivered = daily_bars.selectExpr(
        "'delivered' AS origin", "bar_id AS row_id", *columns
    )
    reviewed = labels.selectExpr(
        "'reviewed' AS origin", "label_id AS row_id", *columns, "cause"
    )
    all_bars = stored.unionByName(delivered).unionByName(
        reviewed, allowMissingColumns=True
    )
    return nullify_non_finite(all_bars).filter("close > 0")


def _price_move(close_col: str) -> Column:
    return F.expr(f"({close_col} - prev_close) / prev_close")


def _alerting_sessions(bars: DataFrame, threshold: float) -> DataFrame:
    """Find the (date, ticker) keys where any bar moves by more than ``threshold``.

    Each row includes prior closes and baseline move and volume statistics, computed from the
    latest stored or delivered bar of each earlier date.
    """
    arrival_order = f"""CASE origin WHEN 'delivered' THEN row_id
                              WHEN 'stored' THEN {MIN_DELIVERY_ID}L END"""
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    prior_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    trailing_30d_window = ticker_window.rangeBetween(-30, -1)
    # Cap each past move at 10%. The baseline defaults to 2% when there are no past returns.
    abs_return = F.abs(F.ln("close") - F.ln("prev_close"))
    avg_move = F.avg(F.when(abs_return > 0.1, 0.1).otherwise(abs_return)).over(
        trailing_30d_window
    )
    earlier_close = F.last(
        F.when(F.col("close") > 0, F.col("prev_close")), ignorenulls=True
    )
    latest_aggs = [
        F.expr(f"max_by({name}, {arrival_order}) AS {name}")
        for name in ("close", "volume")
    ]
    max_abs_move = F.greatest(
        F.abs(_price_move("lowest")), F.abs(_price_move("highest"))
    )
    return (
        bars.groupBy(*PRICE_KEY)
        .agg(
            F.min("close").alias("lowest"),
            F.max("close").alias("highest"),
            *latest_aggs,
        )
        .withColumn("day", F.unix_date("date"))
        .withColumn("prev_close", F.last("close", ignorenulls=True).over(prior_window))
        .select(
            *PRICE_KEY,
            "prev_close",
            earlier_close.over(prior_window).alias("earlier_close"),
            F.coalesce(avg_move + 0.002, F.lit(0.02)).alias("usual_move"),
            F.expr("avg(ln(volume + 1D))")
            .over(trailing_30d_window)
            .alias("usual_volume"),
            max_abs_move.alias("widest_move"),
        )
        .filter(F.col("widest_move") > threshold)
        .drop("widest_move")
    )


def score_bar_errors(
    raw_prices: DataFrame,
    fetches: DataFrame,
    bars: DataFrame,
    labels: DataFrame,
    train_until: date,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score every stored, delivered or reviewed bar whose move would raise an alert.

    ``error_probability`` is the probability that the move was not caused by the market. Labels for
    sessions after ``train_until`` are excluded from training.
    """
    rows = _union_bar_sources(raw_prices, fetches, bars, labels)
    is_delivered = F.col("origin") == "delivered"
    with materialized(_alerting_sessions(rows, threshold)) as sessions:
        rows = filter_candidates(rows, sessions, PRICE_KEY)
        deduplicated = rows.filter(~is_delivered).unionByName(
            rows.filter(is_delivered).distinct()
        )
        large_moves = materialize(
            lookup_join(deduplicated, sessions, list(PRICE_KEY))
            .withColumn("price_move", _price_move("close"))
            .filter(F.abs("price_move") > threshold)
            .withColumns({name: F.expr(sql) for name, sql in _MOVES.items()})
            .withColumns({name: F.expr(sql) for name, sql in _FEATURES.items()})
        )
    labeled_moves = large_moves.filter(F.col("date") <= train_until).dropna(
        subset="cause"
    )
    training_data = labeled_moves.withColumn("label", F.expr("cause != 'market'"))
    probability = fit_probability(training_data, list(_FEATURES)).alias(
        "error_probability"
    )
    output_cols = ("origin", "row_id", *PRICE_KEY, "close", "prev_close", "price_move")
    return large_moves.select(*output_cols, probability)
