"""Streaming tables for bars that may arrive before their ``price_fetches`` row."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.sieve import filter_candidates
from barloom.schemas import INPUT_TABLES
from barloom.sources.scratch import materialized
from barloom.streaming.live_table import LiveTable, Lookup
from barloom.warehouse.layout import Warehouse


class BufferedBarTable(LiveTable):
    """A live table that buffers bars in a state table until their fetch arrives."""

    def __init__(self, warehouse: Warehouse, fetches: Lookup) -> None:
        super().__init__(warehouse)
        self.fetches = fetches
        self.waiting = warehouse.table(
            f"state/waiting_bars/{self.name}",
            f"{INPUT_TABLES['delivered_bars']}, run_date DATE",
            date_column="run_date",
        )

    @abstractmethod
    def take(self, bars: DataFrame, fetches: DataFrame) -> None:
        """Merge the bars that have a matching row in ``fetches`` into the table."""

    def prepare(self, bars: DataFrame) -> DataFrame:
        return bars

    def apply(self, batch: DataFrame) -> None:
        """Process the bars that have a matching fetch and buffer the rest."""
        fetches = self.fetches()
        self.take(batch, fetches)
        fetch_ids = batch.select("fetch_id").distinct()
        with materialized(fetch_ids.join(fetches, "fetch_id", "anti")) as unmatched_ids:
            unmatched_bars = filter_candidates(batch, unmatched_ids, ["fetch_id"]).join(
                unmatched_ids, "fetch_id", "semi"
            )
            to_buffer = unmatched_bars.distinct().withColumn(
                "run_date", F.to_date("extracted_at")
            )
            self.waiting.append_new(to_buffer, ["bar_id"])

    def settle(self) -> None:
        """Process buffered bars whose fetch has arrived and remove them from the buffer."""
        fetches = self.fetches()
        months = self.waiting.periods_of(
            self.waiting.read().join(fetches, "fetch_id", "semi")
        )
        if months:
            buffered_bars = self.waiting.read(months)
            self.take(buffered_bars.drop("run_date"), fetches)
            self.waiting.replace(
                months, buffered_bars.join(fetches, "fetch_id", "anti")
            )
