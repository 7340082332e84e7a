"""Data quality audits: delivery and row counts, key collisions, gaps and freshness."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import PERIODS, ROLLING_WINDOW
from barloom.functions.dates import period_sessions, period_start
from barloom.functions.numbers import is_finite_sql
from barloom.functions.text import CLEAN_TICKER_SQL
from barloom.models import staging
from barloom.models.payloads import with_entries
from barloom.operators.series import with_previous
from barloom.schemas import PRICE_KEY


def find_manifest_gaps(manifest: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find runs in which a tracked or listed ticker has no manifest entry with a path.

    Run dates are collected into per-ticker sets, whose size is bounded by the calendar, to avoid
    a cross join of runs and tickers.
    """
    runs_by_ticker = manifest.groupBy("ticker").agg(
        F.collect_set("run_date").alias("listed_runs"),
        F.expr("collect_set(IF(path != '', run_date, NULL)) AS landed_runs"),
    )
    expected_runs = F.when(
        F.col("tracked"), manifest.agg(F.collect_set("run_date")).scalar()
    )
    missing_runs = F.expr("array_except(expected_runs, coalesce(landed_runs, array()))")
    return (
        runs_by_ticker.join(
            instruments.selectExpr("ticker", "true AS tracked"), "ticker", "full"
        )
        .withColumn("expected_runs", expected_runs.otherwise(F.col("listed_runs")))
        .withColumn("run_date", F.explode(missing_runs))
        .selectExpr(
            "run_date",
            "ticker",
            "IF(array_contains(listed_runs, run_date), 'empty_path', 'no_entry') AS problem",
        )
    )


def delivery_counts(
    fetches: DataFrame, bars: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Count each feed's deliveries, empty deliveries and rows per symbol, per run and in total."""
    bar_counts = bars.groupBy("fetch_id").agg(F.count_distinct("bar_id").alias("size"))
    prices = fetches.join(bar_counts, "fetch_id", "left").selectExpr(
        "'prices' AS feed", "ticker AS symbol", "extracted_at", "size"
    )
    macro = with_entries(payloads).selectExpr(
        "'macro' AS feed",
        "series_id AS symbol",
        "extracted_at",
        "array_size(entries) AS size",
    )
    grains_sql = (
        "stack(3, 'symbol', symbol, 'run', string(date(extracted_at)), 'total', 'all')"
    )
    return (
        prices.unionByName(macro)
        .selectExpr(
            "feed", f"{grains_sql} AS (grain, group_name)", "coalesce(size, 0) AS size"
        )
        .groupBy("feed", "grain", "group_name")
        .agg(
            F.count("*").alias("delivery_count"),
            F.expr("count_if(size = 0) AS empty_count"),
            F.sum("size").alias("row_count"),
        )
    )


def find_key_collisions(raw_prices: DataFrame) -> DataFrame:
    """Find (date, ticker) keys shared by multiple stored rows after ticker normalization."""
    staged = staging.PRICES.apply(raw_prices, "ticker AS spelling")
    # Stored keys are unique, so every collision involves a ticker changed by normalization.
    candidate_keys = staged.filter("spelling != ticker").select(*PRICE_KEY)
    return (
        staged.join(candidate_keys, list(PRICE_KEY), "left_semi")
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.expr("array_join(sort_array(collect_list(spelling)), '|') AS spellings"),
            F.expr("double(min(close)) AS min_close"),
            F.expr("double(max(close)) AS max_close"),
        )
        .filter("row_count > 1")
    )


def layer_counts(raw_prices: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Count the rows reaching each layer, and rows dropped by reason, per normalized ticker."""
    counts = raw_prices.groupBy(F.expr(CLEAN_TICKER_SQL).alias("ticker")).agg(
        F.count("*").alias("raw_rows"),
        F.expr(f"count_if({staging.VALID_CLOSE}) AS priced_rows"),
        F.expr(f"count_if({staging.PRICES.keep}) AS staged_rows"),
    )
    return counts.selectExpr(
        "ticker",
        "raw_rows",
        "raw_rows - priced_rows AS bad_close_rows",
        "priced_rows - staged_rows AS bad_range_rows",
        "staged_rows",
        "greatest(staged_rows - 1, 0) AS return_rows",
        f"greatest(staged_rows - {window}, 0) AS volatility_rows",
    )


def _is_session(date_col: str) -> str:
    """Return a SQL predicate that is true if the row's exchange trades on ``date_col``."""
    return f"(trades_weekends OR weekday({date_col}) < 5) AND array_position(holidays, {date_col}) = 0"


def find_missing_sessions(
    raw_prices: DataFrame, instruments: DataFrame, exchanges: DataFrame, as_of: date
) -> DataFrame:
    """Find ranges of missing trading sessions between each ticker's first and last stored date.

    Dates are only exploded within gaps in the history. Non-trading days, whether stored or not,
    neither count as missing nor split a range.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    calendars = instruments.select("ticker", "exchange_code").join(
        exchanges, "exchange_code"
    )
    stored = raw_prices.filter(F.col("date") <= as_of).select(*PRICE_KEY)
    missing = (
        with_previous(stored, ["ticker"], ["date"], "date")
        .filter("date > prev_date + 1")
        .join(calendars, "ticker")
        .withColumn("date", F.expr("explode(sequence(prev_date + 1, date - 1))"))
        .filter(_is_session("date"))
    )
    follows_stored_session = f"""
        exists(sequence(prev_date, date),
               day -> day NOT IN (prev_date, date) AND {_is_session("day")})"""
    return (
        with_previous(missing, ["ticker"], ["date"], "date")
        .withColumn(
            "gap_no", F.count_if(F.expr(follows_stored_session)).over(ticker_window)
        )
        .groupBy("ticker", "gap_no")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            F.count("*").alias("missing_sessions"),
        )
        .drop("gap_no")
    )


def build_refetch_requests(
    gaps: DataFrame, instruments: DataFrame, exchanges: DataFrame, as_of: date
) -> DataFrame:
    """For each ticker with gaps, select the shortest vendor period that covers all of them."""
    calendars = instruments.select("ticker", "exchange_code").join(
        exchanges, "exchange_code"
    )
    recent_days = f"sequence(DATE '{as_of}', DATE '{as_of}' - 31)"
    recent_sessions = F.expr(f"filter({recent_days}, day -> {_is_session('day')})")

    def build_candidate(period: str) -> Column:
        sessions = period_sessions(period)
        start = (
            F.get(recent_sessions, sessions - 1)
            if sessions
            else period_start(period, as_of)
        )
        tiebreaker = F.lit(-PERIODS.index(period)).alias("preference")
        candidate = F.struct(
            start.alias("start"), tiebreaker, F.lit(period).alias("name")
        )
        return F.when(start <= F.col("first_missing"), candidate)

    return (
        gaps.groupBy("ticker")
        .agg(
            F.count("*").alias("gap_count"),
            F.sum("missing_sessions").alias("missing_sessions"),
            F.min("gap_start").alias("first_missing"),
        )
        .join(calendars, "ticker")
        .withColumn("fetch_period", F.greatest(*map(build_candidate, PERIODS))["name"])
        .drop(*exchanges.columns)
    )


def find_flat_runs(prices: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Find runs of at least ``min_sessions`` consecutive rows with the same close."""
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    return (
        prices.withColumns(
            {
                "moved": F.col("close") != F.lag("close").over(ticker_window),
                "is_last": F.lead("date").over(ticker_window).isNull(),
            }
        )
        .withColumn("run_no", F.count_if("moved").over(ticker_window))
        .groupBy("ticker", "run_no")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("session_count"),
            F.expr("double(max(close)) AS close"),
            F.bool_or("is_last").alias("is_current"),
        )
        .filter(F.col("session_count") >= min_sessions)
        .drop("run_no")
    )


def compute_freshness(
    feed: str,
    stored: DataFrame,
    symbols: DataFrame,
    key_col: str,
    value_col: str,
    as_of: date,
) -> DataFrame:
    """Return the count, date range and staleness of each configured symbol's finite values."""
    symbol_stats = (
        stored.filter(F.col("date") <= as_of)
        .filter(is_finite_sql(value_col))
        .groupBy(key_col)
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
    )
    return symbols.join(symbol_stats, key_col, "left").select(
        F.lit(feed).alias("feed"),
        F.col(key_col).alias("symbol"),
        F.expr("coalesce(row_count, 0) AS row_count"),
        "first_date",
        "last_date",
        F.datediff(F.lit(as_of), "last_date").alias("age_days"),
        "last_extracted_at",
    )
