"""Parquet tables partitioned by day, month or year, with partition-level updates."""

import uuid
from bisect import bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.schemas import column_names
from barloom.session import sorting_tasks
from barloom.sources import files


@dataclass(frozen=True)
class DatePartitionedTable:
    """A single-writer interface to a plain date-partitioned Parquet directory.

    Updates read and rewrite only the affected partitions. Plain Parquet cannot swap partitions
    atomically, so the new data is first staged in full under ``_pending``. If the job fails while
    publishing it, the next access to the table completes the publish, so no data is lost.
    Staging directories left by earlier runs are only marked ``_DONE``, never deleted.

    Writes shuffle rows into a few files per partition. With ``rebalance`` disabled, each task
    instead writes one file for every partition it has rows for.
    """

    spark: SparkSession
    path: str
    schema: str
    date_column: str = "date"
    period: Literal["day", "month", "year"] = "month"
    sort_by: Sequence[str] = ()
    compression: str = "snappy"

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table reads as empty."""
        self._finish_pending()
        return self._scan(self.path, periods)

    def read_from(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after ``start_date``."""
        existing_periods = self.periods()
        recent_df = self.read(
            existing_periods[max(bisect_right(existing_periods, start_date) - 1, 0) :]
        )
        return recent_df.filter(F.col(self.date_column) >= start_date)

    def periods(self) -> list[date]:
        """List the existing partition dates in ascending order."""
        self._finish_pending()
        return self._dates_after(self.path, f"{self._partition}=")

    def periods_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition dates of ``df``. The date range bounds the result size."""
        return sorted(
            period for (period,) in df.select(self._period_start).distinct().collect()
        )

    def is_created(self) -> bool:
        """Return whether :meth:`create_if_absent` or :meth:`overwrite` has completed."""
        return files.exists(self.spark, f"{self.path}/_CREATED")

    def create_if_absent(self, df: DataFrame, rebalance: bool = True) -> None:
        """Initialize the table from ``df``, unless it has already been created."""
        if not self.is_created():
            self._write(df, self.path, rebalance=rebalance)
            files.touch(self.spark, f"{self.path}/_CREATED")

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table with ``df``, which must not read from this table."""
        self._write(df, self.path, scope="STATIC", rebalance=rebalance)
        files.touch(self.spark, f"{self.path}/_CREATED")

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> list[date]:
        """Rewrite affected partitions as ``merge_fn(existing, batch_df)``; return their dates."""
        if not self.periods():
            self._write(
                merge_fn(self.read([]), batch_df), self.path, rebalance=rebalance
            )
            return self.periods()
        affected_periods = self.periods_of(batch_df)
        self.replace(
            affected_periods, merge_fn(self.read(affected_periods), batch_df), rebalance
        )
        return affected_periods

    def replace(
        self, periods: Collection[date], df: DataFrame, rebalance: bool = True
    ) -> None:
        """Overwrite the given partitions with ``df``, which may read from this table."""
        overwritten_periods = set(periods) & set(self.periods())
        if not overwritten_periods:
            if periods:
                self._write(df, self.path, rebalance=rebalance)
            return
        staging_dir = f"{self.path}/_pending/{uuid.uuid4().hex}"
        self._write(df, staging_dir, scope="STATIC", rebalance=rebalance)
        for period in overwritten_periods - set(
            self._dates_after(staging_dir, f"{self._partition}=")
        ):
            files.touch(self.spark, f"{staging_dir}/_EMPTIED_{period}")
        files.touch(self.spark, f"{staging_dir}/_READY")
        self._publish(staging_dir)
        fs, hadoop_path = files.get_fs_and_path(self.spark, staging_dir)
        fs.delete(hadoop_path.suffix("/_READY"), False)
        fs.delete(hadoop_path, True)

    def replace_months(self, months: Collection[date], df: DataFrame) -> None:
        """Overwrite the given months with ``df`` in a small table partitioned by year."""
        years = {month.replace(month=1) for month in months}
        is_replaced = F.trunc(self.date_column, "month").isin(
            [str(month) for month in months]
        )
        self.replace(years, self.read(years).filter(~is_replaced).unionByName(df))

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> list[date]:
        """Append only rows with new keys, and return the partition dates of all rows in ``df``."""
        if not self.periods():
            self._write(df, self.path, mode="append")
            return self.periods()
        affected_periods = self.periods_of(df)
        existing_df = self.read(affected_periods)
        join_condition = [df[key].eqNullSafe(existing_df[key]) for key in keys]
        self._write(
            df.join(existing_df, join_condition, "left_anti"), self.path, mode="append"
        )
        return affected_periods

    @property
    def _partition(self) -> str:
        return self.date_column if self.period == "day" else self.period

    @property
    def _period_start(self) -> Column:
        date_col = F.col(self.date_column)
        return date_col if self.period == "day" else F.trunc(date_col, self.period)

    def _dates_after(self, directory: str, prefix: str) -> list[date]:
        return [
            date.fromisoformat(suffix)
            for suffix in files.list_name_suffixes(self.spark, directory, prefix)
        ]

    def _scan(
        self, base_path: str, periods: Collection[date] | None = None
    ) -> DataFrame:
        """Read a directory, pruning partitions up front to avoid listing every file."""
        partition_ddl = "" if self.period == "day" else f", {self.period} DATE"
        reader = self.spark.read.schema(self.schema + partition_ddl)
        if periods is None:
            paths = [base_path] if files.exists(self.spark, base_path) else []
        else:
            existing_periods = set(periods) & set(
                self._dates_after(base_path, f"{self._partition}=")
            )
            paths = [
                f"{base_path}/{self._partition}={period}"
                for period in sorted(existing_periods)
            ]
        df = (
            reader.option("basePath", base_path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return df.selectExpr(*column_names(self.schema))

    def _write(
        self,
        df: DataFrame,
        output_path: str,
        mode: str = "overwrite",
        scope: str = "DYNAMIC",
        rebalance: bool = True,
    ) -> None:
        df = df.selectExpr(*column_names(self.schema))
        df = df.withColumn(self._partition, self._period_start)
        if rebalance:
            # Coalesce small partitions into one file each and split large ones across tasks.
            df = df.hint("rebalance", self._partition)
        writer = (
            df.sortWithinPartitions(self._partition, *self.sort_by)
            .write.option("partitionOverwriteMode", scope)
            # A unique attempt ID avoids committing task output left by a killed job.
            .option("mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31)
            # Parquet v2 delta-encodes sorted IDs, dates and strings.
            .option("parquet.writer.version", "v2")
            .option("compression", self.compression)
        )
        with sorting_tasks(df.sparkSession):
            writer.parquet(output_path, mode=mode, partitionBy=self._partition)

    def _publish(self, staging_dir: str) -> None:
        staged_df = self._scan(staging_dir)
        self._write(staged_df, self.path, rebalance=False)
        for period in self._dates_after(staging_dir, "_EMPTIED_"):
            empty_df = staged_df.drop(self._partition).limit(0)
            files.save_parquet(empty_df, f"{self.path}/{self._partition}={period}")

    def _finish_pending(self) -> None:
        for name in files.list_name_suffixes(self.spark, f"{self.path}/_pending"):
            staging_dir = f"{self.path}/_pending/{name}"
            markers = files.list_name_suffixes(self.spark, staging_dir, "_")
            if "READY" in markers and "DONE" not in markers:
                self._publish(staging_dir)
                files.touch(self.spark, f"{staging_dir}/_DONE")
