"""Streaming ingestion into the warehouse tables. Batch and streaming loads can alternate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.models.bars import (
    validate_fetches,
    normalize_bars,
    unaccepted_ids,
    exclude_fetches,
)
from barloom.models.payloads import (
    validate_payloads,
    with_metric_name,
    explode_observations,
)
from barloom.operators.rows import ensure_min_partitions
from barloom.schemas import MACRO_COLUMNS, PRICE_COLUMNS
from barloom.session import run_concurrently
from barloom.sources.scratch import materialized
from barloom.streaming.live_table import LiveTable, Lookup
from barloom.streaming.waiting import BufferedBarTable
from barloom.warehouse import gates, loading
from barloom.warehouse.layout import PROCESSED_DELIVERIES, Warehouse


class StoredPrices(BufferedBarTable):
    """The warehouse price table, loaded from a stream of bars. Each fetch must arrive complete."""

    name = "price_ingest"

    def __init__(self, warehouse: Warehouse, fetches_lookup: Lookup) -> None:
        super().__init__(warehouse, fetches_lookup)
        self.rejections = warehouse.rejections("price_fetches")
        self.answered = warehouse.table(
            "state/answered_fetches", PROCESSED_DELIVERIES, date_column="run_date"
        )

    def take(self, bars_df: DataFrame, fetches_df: DataFrame) -> None:
        """Validate and upsert the fetches that have bars, and mark them as received."""
        incoming_df = validate_fetches(fetches_df, bars_df, with_empty=False).drop(
            "bar_count"
        )
        with materialized(incoming_df) as validated_df, materialized(
            unaccepted_ids(validated_df, bars_df)
        ) as excluded_ids_df:
            accepted_df = normalize_bars(exclude_fetches(bars_df, excluded_ids_df))
            delivery_ids_df = validated_df.selectExpr(
                "fetch_id AS delivery_id", "run_date"
            )
            run_concurrently(
                self.warehouse.spark,
                lambda: loading.merge_bars(self.warehouse, accepted_df),
                lambda: gates.record_rejections(
                    self.warehouse, "price_fetches", validated_df
                ),
                lambda: self.answered.append_new(delivery_ids_df, ["delivery_id"]),
            )

    def settle(self) -> None:
        """Also reject fetches without bars as empty, and clear the rejection once bars arrive."""
        fetches_df = self.fetches()
        super().settle()
        months = self.answered.periods_of(
            gates.list_deliveries("price_fetches", fetches_df)
        )
        received_df = self.answered.read(months).withColumn("reason", F.lit("empty"))
        join_keys = ["delivery_id", "reason"]
        rejections = self.rejections
        stale_periods = rejections.periods_of(
            rejections.read(months).join(received_df, join_keys, "semi")
        )
        rejections.replace(
            stale_periods,
            rejections.read(stale_periods).join(received_df, join_keys, "anti"),
        )
        unprocessed_df = gates.get_unprocessed_deliveries(
            self.warehouse, "price_fetches", fetches_df
        )
        empty_fetches_df = unprocessed_df.join(
            received_df, F.expr("fetch_id = delivery_id"), "anti"
        )
        rejected_df = empty_fetches_df.selectExpr(
            "*", "date(extracted_at) AS run_date", "'empty' AS verdict"
        )
        gates.record_rejections(self.warehouse, "price_fetches", rejected_df)

    def read(self) -> DataFrame:
        return self.warehouse.prices.read().select(*PRICE_COLUMNS)


class StoredMacro(LiveTable):
    """The warehouse macro observation table, loaded from a stream of JSON payloads."""

    name = "macro_ingest"

    def __init__(self, warehouse: Warehouse, series_lookup: Lookup) -> None:
        super().__init__(warehouse)
        self.series = series_lookup

    def prepare(self, payloads_df: DataFrame) -> DataFrame:
        return payloads_df

    def apply(self, batch_df: DataFrame) -> None:
        """Validate the batch's payloads for configured series and upsert their observations."""
        configured_df = with_metric_name(ensure_min_partitions(batch_df), self.series())
        with materialized(validate_payloads(configured_df)) as validated_df:
            run_concurrently(
                self.warehouse.spark,
                lambda: loading.merge_observations(
                    self.warehouse, explode_observations(validated_df)
                ),
                lambda: gates.record_rejections(
                    self.warehouse, "macro_payloads", validated_df
                ),
            )

    def read(self) -> DataFrame:
        return self.warehouse.macro.read().select(*MACRO_COLUMNS)
