"""Change history lost in upserts: earlier versions, revisions and missed corporate actions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import DAILY_INTERVAL
from barloom.functions.numbers import is_finite_sql, nullify_non_finite
from barloom.models.bars import (
    MIN_DELIVERY_ID,
    accepted_bars,
    accepted_daily_bars,
    dated_bars,
)
from barloom.models.payloads import validate_payloads, explode_observations
from barloom.operators.asof import linked_asof_join
from barloom.operators.upsert import keep_latest
from barloom.operators.versions import value_versions
from barloom.schemas import ACTIONS, MACRO_KEY, OHLCV, PRICE_KEY
from barloom.sources.scratch import materialize


def build_bar_versions(fetches: DataFrame, bars: DataFrame) -> DataFrame:
    """Build the version history of accepted daily bars, with ``bar_id`` validity ranges."""
    daily_bars = accepted_daily_bars(fetches, bars).select(*PRICE_KEY, "bar_id", *OHLCV)
    return value_versions(daily_bars, PRICE_KEY, "bar_id", OHLCV).selectExpr(
        *PRICE_KEY,
        "version_no",
        *OHLCV,
        "bar_id AS from_bar_id",
        "replaced_at AS to_bar_id",
    )


def _union_macro_records(raw_macro: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming macro values, treating stored rows as the earliest arrivals."""
    columns = (*MACRO_KEY, "value", "extracted_at")
    stored = raw_macro.filter(is_finite_sql("value")).selectExpr(
        *columns, f"{MIN_DELIVERY_ID}L AS payload_id", "0 AS entry_no"
    )
    return stored.unionByName(incoming.select(*columns, "payload_id", "entry_no"))


def find_macro_revisions(
    raw_macro: DataFrame, payloads: DataFrame, series: DataFrame
) -> DataFrame:
    """Find incoming values that differ from the previous value for the same series and date."""
    incoming = explode_observations(
        validate_payloads(payloads.join(series, "series_id", "left_semi"))
    )
    records = _union_macro_records(raw_macro, incoming)
    deduplicated = materialize(
        keep_latest(records, [*MACRO_KEY, "payload_id"], "entry_no")
    )
    return (
        value_versions(deduplicated, MACRO_KEY, "payload_id", ["value"])
        .filter("version_no > 1")
        .selectExpr(
            "series_id",
            "date",
            "version_no - 1 AS revision_no",
            "previous.value AS old_value",
            "value AS new_value",
            "payload_id",
            "extracted_at",
        )
    )


def join_point_in_time_macro(
    bars: DataFrame, instruments: DataFrame, raw_macro: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Join each session in ``bars`` to the point-in-time value of its ticker's macro series.

    A record becomes known on the later of its observation and extraction dates. Records are
    reduced to the latest per series and ``known_from`` date, and the running latest is as-of joined
    to each session. This avoids look-ahead bias from later releases and revisions.
    """
    records = _union_macro_records(
        raw_macro, explode_observations(validate_payloads(payloads), start=None)
    )
    latest_record = F.max("record").over(
        Window.partitionBy("series_id").orderBy("known_from")
    )
    point_in_time = (
        records.filter("extracted_at IS NOT NULL")
        .groupBy(
            "series_id", F.expr("greatest(date, date(extracted_at)) AS known_from")
        )
        .agg(
            F.expr(
                "max(struct(date, extracted_at, payload_id, entry_no, value)) AS record"
            )
        )
        .select(
            "series_id",
            F.col("known_from").alias("date"),
            latest_record.alias("record"),
        )
    )
    sessions = dated_bars(bars).filter("date IS NOT NULL").select(*PRICE_KEY).distinct()
    ticker_series = instruments.select("ticker", "series_id")
    joined = linked_asof_join(
        sessions, ticker_series, point_in_time, fact_dates=dated_bars(bars)
    )
    return joined.filter("series_id IS NOT NULL").selectExpr(
        *PRICE_KEY,
        "series_id",
        "record.date AS observation_date",
        "record.value",
        "record.extracted_at AS known_at",
    )


def find_missed_corporate_actions(
    fetches: DataFrame, bars: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Find dividends and splits whose first value, kept by the upsert, differs from the latest."""
    aggregates, stack_rows = [], []
    for action in ACTIONS:
        bar_id_sql = f"IF(bar_interval = '{DAILY_INTERVAL}' AND {action} IS NOT NULL, bar_id, NULL)"
        aggregates += [
            F.expr(f"min_by({action}, bar_id) AS first_{action}"),
            F.expr(f"max_by({action}, {bar_id_sql}) AS last_{action}"),
            F.expr(f"max({bar_id_sql}) AS {action}_bar_id"),
        ]
        stored_value_sql = f"coalesce(IF(is_stored, {action}, first_{action}), 0D)"
        stack_rows.append(
            f"'{action}', {stored_value_sql}, last_{action}, {action}_bar_id"
        )
    stored = nullify_non_finite(
        raw_prices.selectExpr(*PRICE_KEY, *ACTIONS, "true AS is_stored")
    )
    aliases = "action_name, stored_value, delivered_value, bar_id"
    return (
        accepted_bars(fetches, bars)
        .groupBy(*PRICE_KEY)
        .agg(*aggregates)
        .join(stored, list(PRICE_KEY), "left")
        .selectExpr(
            *PRICE_KEY,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({aliases})",
        )
        .filter("stored_value != delivered_value")
    )


def find_stale_overwrites(
    fetches: DataFrame, bars: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Find keys where the last bar to arrive, kept by the upsert, differs from a newer extract.

    Only versions of the same bar are compared: daily bars, including the snapshot row, or intraday
    bars with the same interval and time. The snapshot row has no ``bar_id``.
    """
    columns = (
        *PRICE_KEY,
        "close",
        "extracted_at",
        f"struct({', '.join(OHLCV)}) AS numbers",
    )
    time_sql = f"IF(bar_interval = '{DAILY_INTERVAL}', NULL, replace(bar_time, ' ', 'T')) AS bar_time"
    interval_sql = f"'{DAILY_INTERVAL}' AS bar_interval"
    snapshot = nullify_non_finite(raw_prices).selectExpr(*columns, interval_sql)
    incoming = accepted_bars(fetches, bars).selectExpr(
        *columns, "bar_interval", time_sql, "bar_id"
    )
    pruned_snapshot = snapshot.filter(
        F.col("date") >= dated_bars(bars).agg(F.min("date")).scalar()
    )
    fields = ("bar_id", "close", "extracted_at")
    return (
        incoming.unionByName(pruned_snapshot, allowMissingColumns=True)
        .groupBy(*PRICE_KEY, "bar_interval", "bar_time")
        .agg(
            F.expr("max(struct(bar_id, extracted_at, close, numbers)) AS stored"),
            F.expr("max(struct(extracted_at, bar_id, close, numbers)) AS freshest"),
        )
        .groupBy(*PRICE_KEY)
        .agg(F.expr("max(struct(stored, freshest, bar_interval)) AS kept"))
        .select(*PRICE_KEY, "kept.*")
        .filter("NOT stored.numbers <=> freshest.numbers")
        .selectExpr(
            *PRICE_KEY,
            "bar_interval",
            *(
                f"{side}.{name} {side}_{name}"
                for side in ("stored", "freshest")
                for name in fields
            ),
        )
    )
