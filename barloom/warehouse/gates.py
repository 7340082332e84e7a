"""Quality gates that track processed and rejected deliveries so each is validated once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import OK
from barloom.models.bars import filter_rejected
from barloom.operators.checks import QualityError
from barloom.operators.rows import filter_by_ids
from barloom.warehouse.layout import Warehouse

# The ID and symbol columns of each feed.
_FEEDS = {
    "price_fetches": ("fetch_id", "ticker"),
    "mart_fetches": ("fetch_id", "ticker"),
    "history_files": ("file_id", "ticker"),
    "macro_payloads": ("payload_id", "series_id"),
}


def list_deliveries(feed: str, deliveries: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` and ``run_date`` of a feed's deliveries."""
    id_column = _FEEDS[feed][0]
    return deliveries.selectExpr(
        f"{id_column} AS delivery_id", "date(extracted_at) AS run_date"
    )


def get_unprocessed_deliveries(
    warehouse: Warehouse, feed: str, deliveries: DataFrame
) -> DataFrame:
    """Return the deliveries that no earlier load has processed."""
    processed_table = warehouse.taken(feed)
    id_column = _FEEDS[feed][0]
    if not processed_table.periods():
        return deliveries
    processed = processed_table.read(
        processed_table.periods_of(list_deliveries(feed, deliveries))
    )
    return deliveries.join(
        processed.selectExpr(f"delivery_id AS {id_column}"), id_column, "anti"
    )


def filter_by_deliveries(df: DataFrame, feed: str, deliveries: DataFrame) -> DataFrame:
    """Return the rows that belong to the given deliveries of a feed."""
    id_column = _FEEDS[feed][0]
    return filter_by_ids(
        df, deliveries.select(F.col("delivery_id").alias(id_column)), id_column
    )


def mark_processed(warehouse: Warehouse, feed: str, deliveries: DataFrame) -> None:
    """Mark deliveries as processed. Loads do this last, so an interruption only repeats work."""
    warehouse.taken(feed).append_new(list_deliveries(feed, deliveries), ["delivery_id"])


def record_rejections(
    warehouse: Warehouse, feed: str, validated: DataFrame, strict: bool = False
) -> None:
    """Record rejected deliveries idempotently, then raise if ``strict`` and there are any."""
    id_column, symbol_column = _FEEDS[feed]
    rejected = filter_rejected(validated).selectExpr(
        f"{id_column} AS delivery_id",
        f"{symbol_column} AS symbol",
        "run_date",
        "verdict AS reason",
    )
    warehouse.rejections(feed).append_new(rejected, ["delivery_id", "reason"])
    if strict and (example := rejected.first()):
        raise QualityError(
            f"{feed}: rejected {example.delivery_id} for {example.symbol!r}: {example.reason}"
        )


def quarantine_bars(warehouse: Warehouse, validated_bars: DataFrame) -> None:
    """Quarantine each rejected bar once, as a full record, so it can be fixed and resubmitted."""
    warehouse.quarantined_bars.append_new(
        filter_rejected(validated_bars).distinct(), ["bar_id"]
    )


def require_any_passing(validated_payloads: DataFrame) -> None:
    """Raise if payloads arrived but none passed, which indicates a feed-wide failure."""
    if validated_payloads.agg(F.bool_or(F.col("verdict") == OK)).first()[0] is False:
        raise QualityError("Every configured macro series failed")
