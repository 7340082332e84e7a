"""The landing zone: accepted deliveries stored as Parquet, partitioned by run date.

Tickers share files, since one file per ticker and run would create millions of small files. The
manifest records each ticker's logical key and the directory that holds its rows.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.text import macro_landing_key, price_landing_key
from barloom.models.bars import normalize_bars, filter_accepted
from barloom.models.payloads import get_latest_accepted, explode_observations
from barloom.operators.checks import QualityError
from barloom.operators.sieve import filter_candidates, split_candidates
from barloom.sources import files
from barloom.sources.scratch import materialized
from barloom.warehouse.layout import Warehouse


class EmptyBatchError(ValueError):
    """Raised when a batch has no rows to land."""


def get_latest_fetches(df: DataFrame, ticker_column: str = "fetch_ticker") -> DataFrame:
    """Return the highest ``fetch_id`` for each run date and ticker."""
    return df.groupBy("run_date", ticker_column).agg(
        F.max("fetch_id").alias("fetch_id")
    )


def _with_derived_fetch_columns(bars: DataFrame) -> DataFrame:
    return bars.selectExpr(
        "*", "date(extracted_at) AS run_date", "ticker AS fetch_ticker"
    )


def _find_irregular_fetch_ids(fetches: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each ``fetch_id`` whose bars cannot safely be landed as is.

    A fetch is regular if it is listed once, all its bars match its run date and ticker, and none is
    a duplicate. Bars whose IDs all differ in their lowest six bits are guaranteed to be distinct.
    """
    header_columns = ["fetch_id", "run_date", "fetch_ticker"]
    bit_sql = "coalesce(shiftleft(1L, int(bar_id & 63)), 0) AS bit"
    is_regular_sql = (
        "count_if(bit IS NULL) = 1 AND count(bit) <=> bit_count(bit_or(bit)) AS regular"
    )
    return (
        _with_derived_fetch_columns(bars)
        .selectExpr(*header_columns, bit_sql)
        .unionByName(fetches, allowMissingColumns=True)
        .groupBy(*header_columns)
        .agg(F.expr(is_regular_sql))
        .filter("NOT regular")
        .select("fetch_id")
    )


def _get_bars_for_fetches(
    fetches: DataFrame, bars: DataFrame, irregular_ids: DataFrame
) -> DataFrame:
    """Return the distinct bars of ``fetches`` with their fetch's ``run_date`` and ``fetch_ticker``.

    Only rows that may match ``irregular_ids`` are shuffled: one range repartition by ID co-locates
    each such fetch with its bars and their duplicates. IDs increase in arrival order, so a range
    spans few run dates and can be written without another shuffle. A fetch is a single vendor
    response, which bounds its size.
    """
    headers = fetches.select(
        "fetch_id", F.struct("run_date", "fetch_ticker").alias("header")
    )
    candidate_bars, regular_bars = split_candidates(
        bars.filter("fetch_id IS NOT NULL"), irregular_ids, ["fetch_id"]
    )
    return _with_derived_fetch_columns(regular_bars).unionByName(
        candidate_bars.unionByName(
            filter_candidates(headers, irregular_ids, ["fetch_id"]),
            allowMissingColumns=True,
        )
        .repartitionByRange("fetch_id")
        .withColumn(
            "headers", F.collect_list("header").over(Window.partitionBy("fetch_id"))
        )
        .filter("header IS NULL")
        .distinct()
        .select(*bars.columns, F.inline("headers"))
    )


def land_price_batch(
    warehouse: Warehouse,
    validated: DataFrame,
    bars: DataFrame,
    keep_reruns: bool = False,
) -> list[date]:
    """Land the bars of accepted fetches and return their run dates.

    The latest fetch per run date and ticker replaces earlier ones, unless ``keep_reruns`` is set.
    """
    table = warehouse.landed_prices
    fetches = filter_accepted(validated).selectExpr(
        "run_date", "ticker AS fetch_ticker", "fetch_id"
    )
    bars = normalize_bars(bars)

    def merge_batch(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        retained = existing.join(incoming, "fetch_id", "left_anti")
        if not keep_reruns:
            latest = get_latest_fetches(
                incoming.unionByName(existing.select(*incoming.columns))
            )
            retained, incoming = (
                df.join(latest, "fetch_id", "left_semi") for df in (retained, incoming)
            )
        irregular_ids = stack.enter_context(
            materialized(_find_irregular_fetch_ids(incoming, bars))
        )
        return retained.hint("rebalance", "run_date").unionByName(
            _get_bars_for_fetches(incoming, bars, irregular_ids)
        )

    with ExitStack() as stack:
        run_dates = table.merge(fetches, merge_batch, rebalance=False)
    if not run_dates:
        raise EmptyBatchError("No accepted price bars to land")
    return run_dates


def update_manifest(warehouse: Warehouse, run_dates: Sequence[date]) -> None:
    """Record the given runs' landed fetches in the manifest, with row counts read from storage."""
    table = warehouse.landed_prices
    partition_path = F.concat(
        F.lit(f"{table.path}/run_date="), F.col("run_date").cast("string")
    )
    entries = (
        table.read(run_dates)
        .groupBy("run_date", F.col("fetch_ticker").alias("ticker"), "fetch_id")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "landing_key": price_landing_key("ticker", "run_date"),
                "path": partition_path,
            }
        )
    )
    is_other_run = ~F.col("run_date").isin([str(day) for day in run_dates])
    warehouse.manifest.merge(
        entries,
        lambda old, new: old.filter(is_other_run).unionByName(new),
        rebalance=False,
    )


def require_landed(
    warehouse: Warehouse, validated: DataFrame, run_dates: Sequence[date]
) -> None:
    """Raise unless the manifest has a path for the ticker and run date of every accepted fetch."""
    entries = warehouse.manifest.read({day.replace(day=1) for day in run_dates}).filter(
        "path != ''"
    )
    expected = filter_accepted(validated).select("run_date", "ticker")
    missing = expected.join(entries, ["run_date", "ticker"], "left_anti").first()
    if missing:
        raise QualityError(
            f"Nothing was landed for {missing.ticker!r} in the run of {missing.run_date}"
        )


def land_macro_batch(
    warehouse: Warehouse, validated: DataFrame, keep_reruns: bool = False
) -> list[date]:
    """Land one bundle of labelled observations per run date and return the run dates.

    A bundle holds the latest accepted payload per series and overwrites that date's existing
    bundle. With ``keep_reruns``, it accumulates all accepted payloads instead.
    """

    def merge_batch(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        if not keep_reruns:
            return incoming
        retained = existing.join(validated, "payload_id", "left_anti")
        return retained.hint("rebalance", "run_date").unionByName(incoming)

    payloads = (
        validated
        if keep_reruns
        else get_latest_accepted(validated, ["run_date", "series_id"])
    )
    run_dates = warehouse.landed_macro.merge(
        explode_observations(payloads), merge_batch, rebalance=False
    )
    if not run_dates:
        raise EmptyBatchError("No macro observations to land")
    return run_dates


def summarize_macro_bundles(
    warehouse: Warehouse, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read the landed macro bundles and return the key, counts and date range of each."""
    return (
        warehouse.landed_macro.read(run_dates)
        .groupBy("run_date")
        .agg(
            macro_landing_key("run_date").alias("landing_key"),
            F.count_distinct("series_id").alias("series_count"),
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def build_inventory(warehouse: Warehouse, prefixes: Sequence[str]) -> DataFrame:
    """Count rows, files and bytes per prefix and run date from listings and Parquet footers."""
    spark = warehouse.spark

    def get_file_stats(prefix: str) -> DataFrame:
        folder = f"{warehouse.landing_root}/{prefix}"
        reader = spark.read.schema("date DATE").option("recursiveFileLookup", True)
        df = reader.parquet(folder) if files.exists(spark, folder) else reader.parquet()
        row_counts = df.groupBy(F.col("_metadata.file_path").alias("path")).count()
        listing = files.list_files(spark, folder).withColumn("prefix", F.lit(prefix))
        return listing.join(row_counts, "path")

    run_date = F.regexp_extract("path", r".*/run_date=([^/]+)/", 1).try_cast("date")
    return (
        reduce(DataFrame.unionByName, map(get_file_stats, prefixes))
        .groupBy("prefix", run_date.alias("run_date"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
