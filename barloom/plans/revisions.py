"""Jobs that reconstruct the revision history lost when upserts overwrite rows."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import revisions
from barloom.sources.inputs import read_tables
from barloom.warehouse.layout import Warehouse


def price_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every version of each daily bar, with a validity interval based on arrival order."""
    versions = revisions.build_bar_versions(
        *read_tables(spark, data_dir, "price_fetches", "delivered_bars")
    )
    return Warehouse.at(spark, output_dir).save("history/price_versions", versions)


def macro_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every macro revision, with the old and new values and the source payload."""
    return revisions.find_macro_revisions(
        *read_tables(spark, data_dir, "raw_macro", "macro_payloads", "macro_series")
    )


def point_in_time_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivered session to the macro value known that day, avoiding look-ahead bias."""
    return revisions.join_point_in_time_macro(
        *read_tables(
            spark,
            data_dir,
            "delivered_bars",
            "instruments",
            "raw_macro",
            "macro_payloads",
        )
    )


def missed_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dividends and splits stored incorrectly because the upsert keeps the first value."""
    return revisions.find_missed_corporate_actions(
        *read_tables(spark, data_dir, "price_fetches", "delivered_bars", "raw_prices")
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars overwritten with stale values by an older, late-arriving extract."""
    return revisions.find_stale_overwrites(
        *read_tables(spark, data_dir, "price_fetches", "delivered_bars", "raw_prices")
    )
