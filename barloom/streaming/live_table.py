"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.warehouse.layout import Warehouse

# A lookup table that is reloaded for each micro-batch, since it grows while the stream runs.
Lookup = Callable[[], DataFrame]


class LiveTable(ABC):
    """A table maintained from one or more file streams. ``name`` identifies its checkpoint."""

    name: str

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply row-level transformations in the streaming query, where they can prune the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of prepared rows into the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def settle(self) -> None:
        """Apply updates that depend on lookups rather than new files. Runs after every catch-up."""

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process files that arrived since the last call, stop the query and return the table."""
        query = (
            self.prepare(*streams)
            .writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self.settle()
        return self.read()
