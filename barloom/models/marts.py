"""The four fact tables: daily returns, volatility, correlations and the macro overlay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.defaults import OVERLAY_COLUMNS, ROLLING_WINDOW, SESSIONS_PER_YEAR
from barloom.functions.numbers import (
    annualized_pct,
    decimal_change,
    to_measure,
    cast_decimals_to_double,
)
from barloom.operators.asof import with_series_values
from barloom.operators.rolling import rolling_correlation, rolling_deviation
from barloom.operators.series import (
    repartition_by_series,
    with_previous,
    exclude_duplicate_dates,
)
from barloom.operators.skew import fan_out_join, lookup_join, salt_join_inputs
from barloom.schemas import PAIR, PRICE_KEY

# Pairs are joined on the ticker that appears in more pairs (_host) plus a salt bucket (_slice).
_SALTED_JOIN_KEYS = ("_host", "_slice")
_PAIRS_PER_SLICE = 64


def _with_previous_close(prices: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Add ``prev_close`` and drop each ticker's first row.

    Ties on date are broken by ``close`` and the ``carried`` columns.
    """
    order_by = ("date", "close", *carried)
    closes = with_previous(
        prices.selectExpr("ticker", *order_by), ["ticker"], order_by, "close"
    )
    return closes.filter("prev_close IS NOT NULL")


def daily_returns(
    prices: DataFrame, carried: tuple[str, ...] = ("volume", "extracted_at")
) -> DataFrame:
    """Compute simple close-to-close returns from staged prices, as a fraction and a percentage.

    Both are decimals rounded from the unrounded ratio, and are null if the previous close is 0.
    """
    ratio = decimal_change(F.col("close"), F.col("prev_close"))
    return _with_previous_close(prices, carried).select(
        *PRICE_KEY,
        "close",
        "prev_close",
        to_measure(ratio, 8).alias("daily_return"),
        to_measure(to_measure(ratio, 6) * 100, 4).alias("daily_return_pct"),
        *carried,
    )


def log_returns(prices: DataFrame) -> DataFrame:
    """Compute time-additive close-to-close log returns; null if either close is 0."""
    closes = cast_decimals_to_double(_with_previous_close(prices, ()))
    return closes.selectExpr(
        *PRICE_KEY,
        "close",
        "prev_close",
        "ln(try_divide(close, prev_close)) AS log_return",
    )


def usable_returns(prices: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Get non-null returns as doubles for analysis, excluding each ticker's duplicate dates."""
    returns = daily_returns(prices, carried)
    projected = cast_decimals_to_double(returns.drop("prev_close", "daily_return_pct"))
    return exclude_duplicate_dates(projected, ["ticker"]).filter(
        "daily_return IS NOT NULL"
    )


def volatility(
    returns: DataFrame,
    window: int = ROLLING_WINDOW,
    sessions_per_year: int = SESSIONS_PER_YEAR,
) -> DataFrame:
    """Compute annualized and daily sample standard deviation, in percent, over full windows."""
    rows = returns.selectExpr(*PRICE_KEY, "double(daily_return) AS daily_return")
    stats = rolling_deviation(
        rows, ["ticker"], ["date", "daily_return"], window, "daily_return"
    )
    stddev = F.col("deviation")
    return stats.filter(f"obs_count = {window}").select(
        *PRICE_KEY,
        to_measure(annualized_pct(stddev, sessions_per_year), 4).alias(
            f"volatility_{window}d_annualized_pct"
        ),
        to_measure(stddev * 100, 6).alias(f"volatility_{window}d_daily_pct"),
        "obs_count",
    )


def watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct tickers in each watchlist."""
    return watchlists.select("watchlist_id", "ticker").dropna().distinct()


def get_watchlist_pairs(watchlists: DataFrame) -> DataFrame:
    """Return the distinct ticker pairs that share a watchlist, with ``ticker_a < ticker_b``."""
    members = watchlist_members(watchlists)
    left, right = (members.withColumnRenamed("ticker", side) for side in PAIR)
    pairs = fan_out_join(left, right, "watchlist_id").filter("ticker_a < ticker_b")
    return pairs.select(*PAIR).distinct()


def build_universe_watchlist(prices: DataFrame) -> DataFrame:
    """Build a watchlist of all tickers. Pair count is quadratic, so use it on small universes."""
    return prices.selectExpr("0L AS watchlist_id", "ticker").distinct()


def _collect_returns_by_year(returns: DataFrame) -> DataFrame:
    """Collect sorted ``dates`` and their returns into one ``year`` struct per ticker and year.

    Returns are encoded as integer ``units`` of 1e-8 when lossless, and as ``doubles`` otherwise.
    """
    rows = returns.selectExpr(*PRICE_KEY, "double(daily_return) AS value").dropna(
        subset=PRICE_KEY
    )
    return (
        repartition_by_series(rows, ["ticker"])
        .withColumn("units", F.expr("try_cast(rint(value * 1e8) AS INT)"))
        .groupBy("ticker", F.year("date"))
        .agg(
            F.expr("sort_array(collect_list(struct(date, units, value))) AS days"),
            F.expr("bool_and(units / 1e8 <=> value) AS exact"),
        )
        .selectExpr(
            "ticker",
            """struct(days.date AS dates, IF(exact, days.units, NULL) AS units,
                      IF(exact, NULL, days.value) AS doubles) AS year""",
        )
    )


def _assign_join_sides(pairs: DataFrame) -> DataFrame:
    """Add ``_host``, the ticker that appears in more pairs, and ``_guest``, the other ticker."""
    counts = (
        pairs.select(F.explode(F.array(*PAIR)).alias("ticker"))
        .groupBy("ticker")
        .count()
    )
    with_counts = pairs
    for side in PAIR:
        with_counts = lookup_join(
            with_counts, counts.toDF(side, f"_{side}_pairs"), side
        )
    return with_counts.selectExpr(
        *pairs.columns,
        "IF(_ticker_a_pairs < _ticker_b_pairs, ticker_b, ticker_a) AS _host",
        "IF(_ticker_a_pairs < _ticker_b_pairs, ticker_a, ticker_b) AS _guest",
    )


def align_pair_returns(returns: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align each pair's returns on their common dates, as ``return_a`` and ``return_b``.

    Histories are shuffled as arrays, once per pair for ``_guest`` and once per salt bucket for
    ``_host``, and are only exploded after the join. The output keeps the salted join keys so that
    :func:`compute_rolling_correlations` avoids another shuffle. Duplicate dates produce every
    combination of their rows.
    """

    def value_sql(side: str) -> str:
        return f"coalesce({side}_year.units[{side}_at] / 1e8, {side}_year.doubles[{side}_at])"

    yearly_returns = _collect_returns_by_year(returns)
    hosts, guests = (
        yearly_returns.toDF(side, f"{side}_year") for side in ("_host", "_guest")
    )
    salted, hosts = salt_join_inputs(
        _assign_join_sides(pairs), hosts, "_host", _PAIRS_PER_SLICE
    )
    left, right = (
        df.repartition(*_SALTED_JOIN_KEYS)
        for df in (salted.join(guests, "_guest"), hosts)
    )
    matching_indices_sql = """IF(_first < 0, NULL,
        sequence(_first, size(_backwards) - int(array_position(_backwards, date))))"""
    return (
        left.join(right, list(_SALTED_JOIN_KEYS))
        # A direct equality would become a third join key and reshuffle both sides.
        .filter("year(_host_year.dates[0]) - year(_guest_year.dates[0]) = 0")
        .withColumn("_backwards", F.reverse("_host_year.dates"))
        .selectExpr("*", "posexplode(_guest_year.dates) AS (_guest_at, date)")
        .withColumn("_first", F.expr("int(array_position(_host_year.dates, date)) - 1"))
        .withColumn("_host_at", F.explode(F.expr(matching_indices_sql)))
        .selectExpr(
            "date",
            *pairs.columns,
            f"IF(ticker_a = _host, {value_sql('_host')}, {value_sql('_guest')}) AS return_a",
            f"IF(ticker_a = _host, {value_sql('_guest')}, {value_sql('_host')}) AS return_b",
            *_SALTED_JOIN_KEYS,
        )
    )


def align_pair_returns_in_months(
    returns: DataFrame, pair_months: DataFrame
) -> DataFrame:
    """Like :func:`align_pair_returns`, but limited to each pair's months in ``pair_months``."""
    pairs = pair_months.groupBy(*PAIR).agg(
        F.sort_array(F.collect_list("month")).alias("months")
    )
    in_months = F.array_contains("months", F.trunc("date", "month"))
    return align_pair_returns(returns, pairs).filter(in_months).drop("months")


def compute_rolling_correlations(
    aligned: DataFrame, window: int = ROLLING_WINDOW
) -> DataFrame:
    """Compute Pearson correlation over each full window; null if either series is constant."""
    order_by = ["date", "return_a", "return_b"]
    keys = [*(name for name in _SALTED_JOIN_KEYS if name in aligned.columns), *PAIR]
    stats = rolling_correlation(aligned, keys, order_by, window, "return_a", "return_b")
    return stats.filter(f"obs_count = {window}").selectExpr(
        "date",
        *PAIR,
        f"CAST(correlation AS DECIMAL(5, 4)) AS correlation_{window}d",
        "obs_count",
    )


def macro_overlay(
    returns: DataFrame, macro: DataFrame, dates: DataFrame | None = None
) -> DataFrame:
    """Join returns to the six macro indicators, forward-filled from their observation dates.

    This uses the latest revision of each value, so it is not point-in-time correct; see
    :func:`barloom.models.revisions.join_point_in_time_macro` for that. ``dates`` is an optional
    DataFrame that is cheaper to evaluate and contains every date in ``returns``.
    """
    facts = returns.select(
        *PRICE_KEY, "close", "daily_return", "daily_return_pct", "volume"
    )
    return with_series_values(facts, macro, OVERLAY_COLUMNS, dates)
