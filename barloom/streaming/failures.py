"""Streaming alerts for task failures reported by the scheduler."""

from pyspark.sql import DataFrame

from barloom.defaults import TASK_RETRIES
from barloom.models.alerts import task_alerts
from barloom.streaming.live_table import LiveTable
from barloom.warehouse.reporting import queue_alerts


class FailureOutbox(LiveTable):
    """Task alerts in the outbox, populated from a stream of failed attempts."""

    name = "failure_alerts"

    def prepare(self, failures_df: DataFrame) -> DataFrame:
        return failures_df.filter(f"try_number > {TASK_RETRIES}")

    def apply(self, batch_df: DataFrame) -> None:
        """Queue alerts for the batch, ignoring duplicate failure reports."""
        queue_alerts(self.warehouse, task_alerts(batch_df))

    def read(self) -> DataFrame:
        return self.warehouse.outbox.read().filter("kind = 'task'")
