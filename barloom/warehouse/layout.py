"""Paths, schemas and partitioning of the warehouse tables."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import INPUT_TABLES, MARTS, PAIR, RAW_MACRO, RAW_PRICES
from barloom.sources import files, scratch
from barloom.sources.catalog import Catalog
from barloom.sources.dated_table import DatePartitionedTable

# Prefix for catalog database names, such as "dev_" for dev_marts.
CATALOG_PREFIX_SETTING = "spark.barloom.catalogPrefix"

# Stored rows keep their source IDs, so late or replayed deliveries cannot overwrite newer data.
STORED_PRICES = f"{RAW_PRICES}, bar_id BIGINT, first_bar_id BIGINT"
STORED_MACRO = f"{RAW_MACRO}, payload_id BIGINT, entry_no INT"
PROCESSED_DELIVERIES = "delivery_id BIGINT, run_date DATE"


@dataclass(frozen=True)
class Warehouse:
    """All outputs under one root. Other jobs can use its ``raw`` folder as their ``data_dir``."""

    spark: SparkSession
    root: str
    catalog_prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Warehouse":
        """Return the warehouse in ``output_dir``, or a new application-scoped one if unset."""
        if output_dir:
            prefix = spark.conf.get(CATALOG_PREFIX_SETTING, "")
            return cls(spark, files.qualify_path(spark, output_dir), prefix)
        temp_dir = files.qualify_path(spark, scratch.create_temp_dir(spark))
        return cls(spark, temp_dir, catalog_prefix=f"run_{uuid.uuid4().hex[:12]}_")

    def table(self, name: str, schema: str, **options) -> DatePartitionedTable:
        """Return a date-partitioned table under the root. Landing zone readers expect Snappy."""
        codec = "snappy" if name.startswith("landing/") else "zstd"
        return DatePartitionedTable(
            self.spark, f"{self.root}/{name}", schema, compression=codec, **options
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table under the root and read it back."""
        return files.save_parquet(df, f"{self.root}/{name}")

    def save_once(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`save`, but return the existing table if an earlier write completed."""
        if files.exists(self.spark, f"{self.root}/{name}/_CREATED"):
            return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")
        saved = self.save(name, df)
        files.touch(self.spark, f"{self.root}/{name}/_CREATED")
        return saved

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.root, self.catalog_prefix)

    @property
    def landing_root(self) -> str:
        return f"{self.root}/landing"

    @property
    def landed_prices(self) -> DatePartitionedTable:
        schema = f"bar_id BIGINT, fetch_id BIGINT, {RAW_PRICES}, fetch_ticker STRING, run_date DATE"
        return self.table(
            "landing/prices",
            schema,
            date_column="run_date",
            period="day",
            sort_by=["fetch_ticker", "bar_id"],
        )

    @property
    def landed_macro(self) -> DatePartitionedTable:
        schema = f"{STORED_MACRO}, run_date DATE"
        return self.table(
            "landing/macro",
            schema,
            date_column="run_date",
            period="day",
            sort_by=["series_id", "date"],
        )

    @property
    def manifest(self) -> DatePartitionedTable:
        schema = (
            "run_date DATE, ticker STRING, fetch_id BIGINT, landing_key STRING, row_count BIGINT, "
            "path STRING"
        )
        sort_columns = ["ticker", "run_date"]
        return self.table(
            "landing/manifest", schema, date_column="run_date", sort_by=sort_columns
        )

    @property
    def prices(self) -> DatePartitionedTable:
        return self.table(
            "raw/raw_prices.parquet", STORED_PRICES, sort_by=["ticker", "date"]
        )

    @property
    def macro(self) -> DatePartitionedTable:
        # Each payload restates a full history, so finer partitions would not reduce rewrites.
        return self.table(
            "raw/raw_macro.parquet",
            STORED_MACRO,
            period="year",
            sort_by=["series_id", "date"],
        )

    @property
    def imported_bars(self) -> DatePartitionedTable:
        schema = f"file_id BIGINT, line_no INT, {RAW_PRICES}"
        return self.table(
            "imports/price_history", schema, period="year", sort_by=["ticker", "date"]
        )

    def rejections(self, feed: str) -> DatePartitionedTable:
        """Return the table of deliveries rejected by a feed's quality gate."""
        schema = "delivery_id BIGINT, symbol STRING, run_date DATE, reason STRING"
        return self.table(f"rejected/{feed}", schema, date_column="run_date")

    def taken(self, feed: str) -> DatePartitionedTable:
        """Return the table of a feed's processed (merged or rejected) deliveries."""
        return self.table(
            f"state/taken/{feed}", PROCESSED_DELIVERIES, date_column="run_date"
        )

    @property
    def ledger(self) -> DatePartitionedTable:
        schema = (
            "start_no INT, feed STRING, taken_count BIGINT, rejected_count BIGINT, "
            "inserted_keys BIGINT, matched_keys BIGINT, table_rows BIGINT, measure_sum DOUBLE, "
            "as_of DATE"
        )
        return self.table("reports/ledger", schema, date_column="as_of", period="year")

    def calendar(self, name: str) -> DatePartitionedTable:
        """Return a table's calendar: the days that have data, per ticker and month."""
        schema = "ticker STRING, month DATE, days BIGINT"
        return self.table(
            f"state/calendars/{name}", schema, date_column="month", period="year"
        )

    @property
    def quarantined_bars(self) -> DatePartitionedTable:
        schema = f"{INPUT_TABLES['delivered_bars']}, run_date DATE, verdict STRING"
        return self.table("quarantine/delivered_bars", schema, date_column="run_date")

    def mart(self, name: str) -> DatePartitionedTable:
        """Return one of the four marts by name."""
        sort_columns = (
            ["date", *PAIR] if name == "fct_correlations" else ["ticker", "date"]
        )
        return self.table(f"marts/{name}", MARTS[name], sort_by=sort_columns)

    def published_counts(self, name: str) -> DatePartitionedTable:
        """Return the table of a mart's row counts per date, as of each date's last publish."""
        schema = "date DATE, row_count BIGINT"
        return self.table(f"reports/published_counts/{name}", schema, period="year")

    @property
    def outbox(self) -> DatePartitionedTable:
        schema = (
            "kind STRING, subject STRING, run_date DATE, message STRING, payload STRING"
        )
        return self.table("outbox", schema, date_column="run_date", period="day")
