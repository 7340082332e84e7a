"""Numbered incremental loads that process only new deliveries and are recorded in a ledger.

A load first checkpoints the deliveries it will process, and later how many of their keys existed
in the table before the merge. An interrupted load resumes from these checkpoints, so its ledger
entry matches that of an uninterrupted load.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import finite_sql
from barloom.schemas import MACRO_KEY, PRICE_KEY
from barloom.session import run_concurrently
from barloom.sources import files
from barloom.sources.dated_table import DatePartitionedTable
from barloom.warehouse import gates, loading
from barloom.warehouse.layout import Warehouse


@dataclass(frozen=True)
class Feed:
    """A delivery type and its target table.

    ``admit`` validates and lands a subset of ``deliveries``, and returns their rows for ``merge``.
    """

    name: str
    kind: str
    deliveries: DataFrame
    admit: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], None]
    table: DatePartitionedTable
    key: Sequence[str]
    measure: str


def price_feed(
    warehouse: Warehouse, fetches: DataFrame, bars: DataFrame, strict: bool
) -> Feed:
    """Build the price feed. If ``strict``, any rejected fetch fails the load."""
    return Feed(
        "prices",
        "price_fetches",
        fetches,
        lambda batch: loading.validate_and_land_prices(warehouse, batch, bars, strict),
        partial(loading.impose_bars, warehouse),
        warehouse.prices,
        PRICE_KEY,
        "close",
    )


def macro_feed(
    warehouse: Warehouse, labelled_payloads: DataFrame, strict: bool
) -> Feed:
    """Build the feed of configured series. If ``strict``, a load fails when all payloads fail."""
    return Feed(
        "macro",
        "macro_payloads",
        labelled_payloads,
        lambda batch: loading.validate_and_land_macro(warehouse, batch, strict),
        partial(loading.impose_observations, warehouse),
        warehouse.macro,
        MACRO_KEY,
        "value",
    )


def run_incremental_load(
    warehouse: Warehouse, feeds: Sequence[Feed], as_of: date
) -> None:
    """Resume any interrupted load, then load the new deliveries extracted up to ``as_of``."""
    load_no = 1 + (warehouse.ledger.read().agg(F.max("start_no")).first()[0] or 0)
    checkpoint_dir = f"state/starts/{load_no}"
    checkpoint_dates = files.list_name_suffixes(
        warehouse.spark, f"{warehouse.root}/{checkpoint_dir}", "_AS_OF_"
    )
    load_date = date.fromisoformat(checkpoint_dates[0]) if checkpoint_dates else as_of
    files.touch(
        warehouse.spark, f"{warehouse.root}/{checkpoint_dir}/_AS_OF_{load_date}"
    )
    loads = (
        partial(_load_feed, warehouse, feed, load_date, f"{checkpoint_dir}/{feed.name}")
        for feed in feeds
    )
    entries = reduce(DataFrame.unionByName, run_concurrently(warehouse.spark, *loads))
    ledger_rows = entries.withColumns(
        {"start_no": F.lit(load_no), "as_of": F.lit(load_date)}
    )
    warehouse.ledger.append_new(ledger_rows, ["start_no", "feed"])
    if load_date != as_of:
        run_incremental_load(warehouse, feeds, as_of)


def _load_feed(warehouse: Warehouse, feed: Feed, as_of: date, notes: str) -> DataFrame:
    """Run or resume a feed's load, checkpointing under ``notes``, and return its ledger entry."""
    eligible = feed.deliveries.filter(F.to_date("extracted_at") <= as_of)
    unprocessed = gates.list_deliveries(
        feed.kind, gates.get_unprocessed_deliveries(warehouse, feed.kind, eligible)
    )
    batch_ids = warehouse.save_once(f"{notes}/deliveries", unprocessed)
    batch = gates.filter_by_deliveries(feed.deliveries, feed.kind, batch_ids)
    landed = feed.admit(batch)

    key_columns = list(feed.key)
    stored_keys = feed.table.read(feed.table.periods_of(landed)).selectExpr(
        *key_columns, "true AS known"
    )
    batch_keys = (
        landed.select(*key_columns).distinct().join(stored_keys, key_columns, "left")
    )
    key_counts = warehouse.save_once(
        f"{notes}/keys",
        batch_keys.selectExpr(
            "count(*) - count(known) AS inserted_keys", "count(known) AS matched_keys"
        ),
    )
    feed.merge(landed)
    gates.mark_processed(warehouse, feed.kind, batch)

    def aggregate_scalar(df: DataFrame, sql: str = "count(*)") -> Column:
        return df.selectExpr(sql).scalar()

    rejections = warehouse.rejections(feed.kind)
    rejected = batch_ids.join(
        rejections.read(rejections.periods_of(batch_ids)), "delivery_id", "semi"
    )
    target = feed.table.read()
    return key_counts.withColumns(
        {
            "feed": F.lit(feed.name),
            "taken_count": aggregate_scalar(batch_ids),
            "rejected_count": aggregate_scalar(rejected),
            "table_rows": aggregate_scalar(target),
            "measure_sum": aggregate_scalar(
                target, f"nvl(sum(abs({finite_sql(feed.measure)})), 0)"
            ),
        }
    )
