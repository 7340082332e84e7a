"""Live tables derived from the latest close for each date and ticker."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import ANOMALY_THRESHOLD, OVERLAY_COLUMNS, ROLLING_WINDOW
from barloom.functions.numbers import annualized_pct, relative_change
from barloom.models.alerts import find_large_moves
from barloom.models.bars import dated_bars
from barloom.models.payloads import (
    validate_payloads,
    with_metric_name,
    explode_observations,
)
from barloom.operators import incremental
from barloom.operators.asof import with_series_values
from barloom.operators.series import with_previous
from barloom.operators.upsert import keep_latest, replace_keys, upsert
from barloom.schemas import MACRO_KEY, PRICE_KEY
from barloom.sources.scratch import materialized
from barloom.streaming.live_table import LiveTable, Lookup
from barloom.warehouse.layout import STORED_MACRO, Warehouse
from barloom.warehouse.loading import to_stored_macro, with_observations

_CLOSES_SCHEMA = "date DATE, ticker STRING, bar_id BIGINT, close DOUBLE"


def _filter_valid_closes(bars_df: DataFrame) -> DataFrame:
    valid_df = dated_bars(bars_df).filter("date IS NOT NULL AND close > 0")
    return valid_df.select(*PRICE_KEY, "bar_id", "close")


def _deduplicate_closes(closes_df: DataFrame) -> DataFrame:
    """Return the latest close for each date and ticker, ordered by ``bar_id``."""
    return keep_latest(
        closes_df.select(*PRICE_KEY, "bar_id", "close"), PRICE_KEY, "bar_id"
    )


def _upsert_closes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return upsert(stored.select(*arrived.columns), arrived, PRICE_KEY, "bar_id")


class ActiveAlerts(LiveTable):
    """Active alerts for large price moves, reflecting all closes and corrections received."""

    name = "price_alerts"

    def __init__(
        self, warehouse: Warehouse, threshold: float = ANOMALY_THRESHOLD
    ) -> None:
        super().__init__(warehouse)
        self.threshold = threshold
        self.closes = warehouse.table(
            "state/alert_closes", _CLOSES_SCHEMA, sort_by=["ticker", "date"]
        )
        self.calendar = warehouse.calendar("alert_closes")
        self.alerts = warehouse.table(
            "live/price_alerts",
            "ticker STRING, date DATE, prev_date DATE, close DOUBLE, prev_close DOUBLE, "
            "price_move DOUBLE",
        )

    def prepare(self, bars_df: DataFrame) -> DataFrame:
        return _filter_valid_closes(bars_df)

    def apply(self, batch_df: DataFrame) -> None:
        """Insert, update or delete alerts for each date in the batch and the next trading date."""
        keys = ["ticker"]
        with materialized(_deduplicate_closes(batch_df)) as incoming_df:
            months = self.closes.merge(incoming_df, _upsert_closes)
            self.calendar.replace_months(
                months, incremental.build_calendar(self.closes.read(months))
            )
            calendar_df = self.calendar.read().join(incoming_df, "ticker", "semi")
            change_mask_df = incremental.with_change_mask(calendar_df, incoming_df)
            with materialized(
                incremental.plan_months_to_read(change_mask_df, keys, reach=1)
            ) as plan_df:
                history_df = self.closes.read(incremental.collect_plan_months(plan_df))
                moves_df = find_large_moves(
                    incremental.filter_planned_months(history_df, plan_df, keys),
                    self.threshold,
                )
                incremental.replace_months(
                    self.alerts, moves_df, plan_df, keys, reach=1
                )

    def read(self) -> DataFrame:
        return self.alerts.read()


class LatestVolatility(LiveTable):
    """Each ticker's latest close and volatility.

    Each row stores the ticker's last 31 closes. Dates are never deleted, so older closes cannot
    re-enter the window and the state size stays bounded.
    """

    name = "latest_volatility"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.table(
            "live/latest_volatility",
            "ticker STRING, date DATE, close DOUBLE, obs_count BIGINT, "
            "volatility_30d_annualized_pct DOUBLE, "
            "recent ARRAY<STRUCT<date: DATE, bar_id: BIGINT, close: DOUBLE>>",
        )

    def prepare(self, bars_df: DataFrame) -> DataFrame:
        return _filter_valid_closes(bars_df)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a row for each ticker in the batch. Rows may move to a later month partition."""
        with materialized(_deduplicate_closes(batch_df)) as incoming_df:
            tickers_df = incoming_df.select("ticker").distinct()
            affected_df = self.table.read().join(tickers_df, "ticker", "left_semi")
            closes_df = _upsert_closes(
                affected_df.selectExpr("ticker", "inline(recent)"), incoming_df
            )
            months = self.table.periods_of(
                affected_df.select("date").union(incoming_df.select("date"))
            )
            updated_df = replace_keys(
                self.table.read(months), self._summary(closes_df), ["ticker"]
            )
            self.table.replace(months, updated_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("recent")

    @staticmethod
    def _summary(closes_df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy("ticker").orderBy(F.desc("date"))
        )
        recent_df = closes_df.withColumn("recency", recency_rank).filter(
            F.col("recency") <= ROLLING_WINDOW + 1
        )
        daily_return = relative_change(F.col("close"), F.col("prev_close"))
        volatility = F.when(
            F.count(daily_return) == ROLLING_WINDOW,
            annualized_pct(F.stddev_samp(daily_return)),
        )
        return (
            with_previous(recent_df, ["ticker"], ["date"], "close")
            .groupBy("ticker")
            .agg(
                F.max("date").alias("date"),
                F.max_by("close", "date").alias("close"),
                F.count(daily_return).alias("obs_count"),
                volatility.alias("volatility_30d_annualized_pct"),
                F.expr("collect_list(struct(date, bar_id, close)) AS recent"),
            )
        )


class LiveOverlay(LiveTable):
    """Latest closes joined with the six macro indicators, including revisions from both feeds.

    The two streams share one query, so the joined table has a single writer.
    """

    name = "macro_overlay"

    def __init__(
        self, warehouse: Warehouse, snapshot_df: DataFrame, series_lookup: Lookup
    ) -> None:
        super().__init__(warehouse)
        self.snapshot = to_stored_macro(self._indicators(snapshot_df))
        self.series = series_lookup
        indicators_ddl = ", ".join(
            f"{name} DOUBLE" for name in OVERLAY_COLUMNS.values()
        )
        self.delivered = warehouse.table(
            "state/overlay_values", STORED_MACRO, period="year"
        )
        self.overlay = warehouse.table(
            "live/macro_overlay",
            f"{_CLOSES_SCHEMA}, {indicators_ddl}",
            sort_by=["ticker", "date"],
        )

    def prepare(self, bars_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
        return _filter_valid_closes(bars_df).unionByName(
            self._indicators(payloads_df), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Rewrite months with new closes and all months from the earliest macro change onward."""
        payloads_df = batch_df.filter("payload_id IS NOT NULL").drop("date")
        existing_df = with_observations(self.snapshot, self.delivered.read())
        incoming_df = explode_observations(
            validate_payloads(with_metric_name(payloads_df, self.series()))
        )
        with (
            materialized(
                _deduplicate_closes(batch_df.filter("bar_id IS NOT NULL"))
            ) as closes_df,
            materialized(
                with_observations(existing_df, incoming_df).dropna(subset="value")
            ) as macro_df,
        ):
            months = {
                *self.overlay.periods_of(closes_df),
                *self._revised_months(existing_df, macro_df),
            }
            merged_closes_df = _upsert_closes(self.overlay.read(months), closes_df)
            self.overlay.replace(
                months, with_series_values(merged_closes_df, macro_df, OVERLAY_COLUMNS)
            )
            # Save state last so that a batch retried after a failure detects the same revisions.
            updates_df = macro_df.join(
                existing_df, [*MACRO_KEY, "payload_id"], "left_anti"
            )
            self.delivered.merge(updates_df, with_observations)

    def read(self) -> DataFrame:
        return self.overlay.read().drop("bar_id")

    def _revised_months(self, before_df: DataFrame, after_df: DataFrame) -> list[date]:
        existing_months = self.overlay.periods()
        revised_df = after_df.join(before_df, [*MACRO_KEY, "value"], "left_anti")
        start_month = (
            revised_df.agg(F.trunc(F.min("date"), "month")).first()[0]
            if existing_months
            else None
        )
        return [
            month for month in existing_months if start_month and month >= start_month
        ]

    @staticmethod
    def _indicators(df: DataFrame) -> DataFrame:
        return df.filter(F.col("series_id").isin(*OVERLAY_COLUMNS))
