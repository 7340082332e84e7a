"""Live tables for the price feed: deduplicated bars, data quality metrics and hourly rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import hour_start, wall_clock_hour
from barloom.models.bars import BAR_REJECTION_RULES, dated_bars, rollup_aggregates
from barloom.operators.rows import with_column_once
from barloom.operators.sieve import filter_candidates
from barloom.operators.upsert import replace_keys, upsert
from barloom.schemas import OHLCV, OHLCV_FIELDS
from barloom.streaming.live_table import LiveTable, Lookup
from barloom.streaming.waiting import BufferedBarTable
from barloom.warehouse.layout import Warehouse

_VERSION_KEY = ("ticker", "bar_time", *OHLCV)

_COUNTED_FAULTS = {
    "bad_dates": BAR_REJECTION_RULES["bad_date"],
    "null_values": " OR ".join(f"{name} IS NULL" for name in OHLCV),
    "high_below_low": BAR_REJECTION_RULES["high_below_low"],
    "non_positive_close": BAR_REJECTION_RULES["non_positive_close"],
    "negative_volume": "volume < 0",
}

_MINUTE_INTERVALS = ("1m", "5m", "15m")
_HOUR_KEY = ("date", "ticker", "bar_interval", "hour_start")


class BarVersions(LiveTable):
    """An append-only table with one row per distinct bar version."""

    name = "bar_versions"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schema = f"date DATE, ticker STRING, bar_time STRING, {OHLCV_FIELDS}"
        self.versions = warehouse.table("live/bar_versions", schema, period="day")

    def prepare(self, bars_df: DataFrame) -> DataFrame:
        return (
            dated_bars(bars_df).filter("date IS NOT NULL").select("date", *_VERSION_KEY)
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Deduplicate the batch against its existing date partitions and append new versions."""
        self.versions.append_new(batch_df.distinct(), _VERSION_KEY)

    def read(self) -> DataFrame:
        return self.versions.read().drop("date")


class QualityMonitor(LiveTable):
    """Counts of distinct bars and their data quality violations per extraction hour."""

    name = "feed_quality"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        hour_ddl = "run_date DATE, hour_start TIMESTAMP_NTZ"
        flags_ddl = ", ".join(f"{name} BOOLEAN" for name in _COUNTED_FAULTS)
        counts_ddl = ", ".join(
            f"{name} BIGINT" for name in ("bar_count", *_COUNTED_FAULTS)
        )
        self.seen = warehouse.table(
            "state/monitored_bars",
            f"{hour_ddl}, bar_id BIGINT, {flags_ddl}",
            date_column="run_date",
            period="day",
        )
        self.report = warehouse.table(
            "live/feed_quality", f"{hour_ddl}, {counts_ddl}", date_column="run_date"
        )

    def prepare(self, bars_df: DataFrame) -> DataFrame:
        return dated_bars(bars_df).select(
            F.to_date("extracted_at").alias("run_date"),
            hour_start(F.col("extracted_at")).alias("hour_start"),
            "bar_id",
            *(
                F.expr(condition).alias(name)
                for name, condition in _COUNTED_FAULTS.items()
            ),
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Append new bars to the state table and recompute the counts for the affected days."""
        days = self.seen.append_new(batch_df.distinct(), ["bar_id"])
        violation_counts = [F.count_if(name).alias(name) for name in _COUNTED_FAULTS]
        grouped_by_hour = self.seen.read(days).groupBy("run_date", "hour_start")
        counts_df = grouped_by_hour.agg(
            F.count("*").alias("bar_count"), *violation_counts
        )
        self.report.merge(
            counts_df, lambda old, new: replace_keys(old, new, ["hour_start"])
        )

    def read(self) -> DataFrame:
        return self.report.read().drop("run_date")


class HourlyBars(BufferedBarTable):
    """Hourly bars aggregated from the latest version of each minute-level bar."""

    name = "hourly_bars"

    def __init__(self, warehouse: Warehouse, fetches_lookup: Lookup) -> None:
        super().__init__(warehouse, fetches_lookup)
        hour_ddl = (
            "date DATE, ticker STRING, bar_interval STRING, hour_start TIMESTAMP_NTZ"
        )
        bar_ddl = f"{hour_ddl}, {OHLCV_FIELDS}"
        self.minutes = warehouse.table(
            "state/minute_bars",
            f"{bar_ddl}, bar_time STRING, bar_id BIGINT",
            period="day",
        )
        self.hours = warehouse.table(
            "live/hourly_bars", f"{bar_ddl}, bar_count BIGINT", period="day"
        )

    def take(self, bars_df: DataFrame, fetches_df: DataFrame) -> None:
        """Upsert minute-level bars and recompute the hourly rollups for the affected days."""
        minute_fetches_df = fetches_df.filter(
            F.col("bar_interval").isin(*_MINUTE_INTERVALS)
        )
        bars_df = filter_candidates(bars_df, minute_fetches_df, ["fetch_id"])
        incoming_df = (
            dated_bars(
                bars_df.join(
                    minute_fetches_df.select("fetch_id", "bar_interval"), "fetch_id"
                )
            )
            .transform(
                with_column_once, "hour_start", wall_clock_hour(F.col("bar_time"))
            )
            .filter("hour_start IS NOT NULL")
        )
        merge_keys = [*_HOUR_KEY, "bar_time"]
        days = self.minutes.merge(
            incoming_df, lambda old, new: upsert(old, new, merge_keys, "bar_id")
        )
        grouped_by_hour = self.minutes.read(days).groupBy(*_HOUR_KEY)
        self.hours.replace(
            days,
            grouped_by_hour.agg(
                *rollup_aggregates("bar_time"), F.count("*").alias("bar_count")
            ),
        )

    def read(self) -> DataFrame:
        return self.hours.read().drop("date")
