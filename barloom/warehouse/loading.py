"""Merge deliveries into the stored price and macro tables."""

from collections.abc import Callable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import nullify_non_finite
from barloom.models.bars import MIN_DELIVERY_ID, validate_fetches
from barloom.models.payloads import validate_payloads, with_metric_name
from barloom.operators.checks import QualityError
from barloom.operators.rows import id_range_predicate
from barloom.operators.sieve import bloom_anti_join
from barloom.operators.upsert import keep_latest, replace_keys, upsert, upsert_series
from barloom.schemas import (
    ACTIONS,
    MACRO_COLUMNS,
    MACRO_KEY,
    OHLCV,
    PRICE_COLUMNS,
    PRICE_KEY,
)
from barloom.session import run_concurrently
from barloom.sources.scratch import materialized
from barloom.warehouse import gates, landing
from barloom.warehouse.layout import STORED_PRICES, Warehouse

# Returns the initial rows of a stored table. Only called if the table does not exist yet.
Snapshot = Callable[[], DataFrame]

# These columns keep the values of a price key's first bar; all others take those of the latest.
_INSERT_ONLY = (*ACTIONS, "first_bar_id")
_MACRO_ORDER = "struct(payload_id, entry_no)"


def _to_stored_prices(snapshot: DataFrame) -> DataFrame:
    min_id_sql = f"{MIN_DELIVERY_ID}L"
    return nullify_non_finite(snapshot).selectExpr(
        *PRICE_COLUMNS, f"{min_id_sql} AS bar_id", f"{min_id_sql} AS first_bar_id"
    )


def to_stored_macro(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to the stored macro schema, ranked as older than every delivery."""
    return nullify_non_finite(snapshot).selectExpr(
        *MACRO_COLUMNS, f"{MIN_DELIVERY_ID}L AS payload_id", "0 AS entry_no"
    )


def _upsert_bars(stored: DataFrame, normalized: DataFrame) -> DataFrame:
    incoming = normalized.withColumn("first_bar_id", F.col("bar_id"))
    return upsert(stored, incoming, PRICE_KEY, "bar_id", _INSERT_ONLY, "first_bar_id")


def with_observations(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the stored macro rows with ``delivered`` upserted, keeping the latest per key."""
    return upsert(stored, delivered, MACRO_KEY, _MACRO_ORDER)


def init_price_table(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Create the stored price table from a snapshot if it does not exist."""
    if not warehouse.prices.is_created():
        warehouse.prices.create_if_absent(
            _to_stored_prices(snapshot()), rebalance=False
        )


def init_macro_table(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Create the stored macro table from a snapshot if it does not exist."""
    if not warehouse.macro.is_created():
        warehouse.macro.create_if_absent(to_stored_macro(snapshot()), rebalance=False)


def merge_bars(warehouse: Warehouse, normalized: DataFrame) -> None:
    """Upsert normalized bars, reading and rewriting only the affected month partitions."""

    def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
        incoming = batch.withColumn("first_bar_id", F.col("bar_id"))
        return upsert_series(
            stored, incoming, "ticker", "bar_id", _INSERT_ONLY, "first_bar_id"
        )

    warehouse.prices.merge(normalized, merge_batch, rebalance=False)


def merge_observations(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Upsert observations, reading and rewriting only the affected year partitions."""

    def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return upsert_series(stored, batch, "series_id", _MACRO_ORDER, long_runs=True)

    warehouse.macro.merge(delivered, merge_batch, rebalance=False)


def _force_upsert(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the stored prices with one bar per key upserted, regardless of arrival order."""
    combined = stored.withColumn("step", F.lit(0)).unionByName(
        latest.withColumn("step", F.lit(1))
    )
    aggs = {
        name: f"max_by({name}, step)"
        for name in stored.columns
        if name not in PRICE_KEY
    }
    aggs |= {name: f"min_by({name}, step)" for name in ACTIONS}
    # Keep each key's highest and lowest bar IDs, so replaying its bars cannot revert the upsert.
    aggs |= {"bar_id": "max(bar_id)", "first_bar_id": "min(first_bar_id)"}
    return combined.groupBy(*PRICE_KEY).agg(
        *(F.expr(sql).alias(name) for name, sql in aggs.items())
    )


def impose_bars(warehouse: Warehouse, normalized: DataFrame) -> None:
    """Like :func:`merge_bars`, but overwrite stored prices even if they arrived later."""
    warehouse.prices.merge(
        _upsert_bars(warehouse.prices.read([]), normalized), _force_upsert
    )


def upsert_history(warehouse: Warehouse, bars: DataFrame) -> None:
    """Upsert one downloaded bar per key. Later deliveries overwrite it; earlier ones do not."""
    warehouse.prices.merge(_to_stored_prices(bars), _force_upsert)


def impose_observations(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Upsert observations, overwriting stored values even if those arrived later."""

    def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return replace_keys(
            stored, with_observations(stored.limit(0), batch), MACRO_KEY
        )

    warehouse.macro.merge(delivered, merge_batch)


def merge_bars_with_outcomes(warehouse: Warehouse, normalized: DataFrame) -> DataFrame:
    """Upsert normalized bars, and report each of their keys as inserted, updated or unchanged."""
    table = warehouse.prices
    with materialized(_upsert_bars(table.read([]), normalized)) as batch:
        months = table.periods_of(batch)
        stored = table.read(months)
        ohlcv_sql = f"struct({', '.join(OHLCV)})"
        outcome_sql = f"""CASE WHEN before IS NULL THEN 'inserted'
                           WHEN before <=> {ohlcv_sql} THEN 'unchanged' ELSE 'updated' END"""
        matched = stored.join(batch, list(PRICE_KEY), "left_semi")
        changes = warehouse.save(
            "reports/last_price_upsert",
            upsert(matched, batch, PRICE_KEY, "bar_id", _INSERT_ONLY, "first_bar_id")
            .join(
                matched.selectExpr(*PRICE_KEY, f"{ohlcv_sql} AS before"),
                list(PRICE_KEY),
                "left",
            )
            .selectExpr(*stored.columns, f"{outcome_sql} AS outcome"),
        )
    unmatched = stored.join(changes, list(PRICE_KEY), "left_anti")
    table.replace(months, unmatched.unionByName(changes.drop("outcome")))
    return changes.select(*PRICE_COLUMNS, "outcome")


def validate_and_land_prices(
    warehouse: Warehouse, fetches: DataFrame, bars: DataFrame, strict: bool = False
) -> DataFrame:
    """Validate and land price deliveries, check the manifest, and return the landed bars.

    Every accepted fetch must be merged, so all same-day reruns are kept in the landing zone.
    """

    def land_accepted() -> list[date]:
        with suppress(landing.EmptyBatchError):
            run_dates = landing.land_price_batch(
                warehouse, validated, bars, keep_reruns=True
            )
            landing.update_manifest(warehouse, run_dates)
            landing.require_landed(warehouse, validated, run_dates)
            return run_dates
        return []

    def record_rejected() -> None:
        gates.record_rejections(warehouse, "price_fetches", validated, strict)

    existing_runs = set(warehouse.landed_prices.periods())
    in_id_range = id_range_predicate(fetches, "fetch_id")
    bars = bars.filter(in_id_range)
    verdicts = validate_fetches(fetches, bars).select(
        "fetch_id", "ticker", "run_date", "verdict"
    )
    with materialized(verdicts) as validated:
        if strict:
            record_rejected()
            run_dates = land_accepted()
        else:
            run_dates, _ = run_concurrently(
                warehouse.spark, land_accepted, record_rejected
            )
    landed = warehouse.landed_prices.read(run_dates).filter(in_id_range)
    return (
        landed.join(fetches, "fetch_id", "semi")
        if existing_runs & set(run_dates)
        else landed
    )


def validate_and_land_macro(
    warehouse: Warehouse, payloads: DataFrame, strict: bool = False
) -> DataFrame:
    """Validate and land labelled payloads, and return the landed observations.

    If ``strict``, raise when there are payloads but none passes validation.
    """

    def land_accepted() -> list[date]:
        with suppress(landing.EmptyBatchError):
            return landing.land_macro_batch(warehouse, validated, keep_reruns=True)
        if strict:
            gates.require_any_passing(validated)
        return []

    def record_rejected() -> None:
        gates.record_rejections(warehouse, "macro_payloads", validated)

    existing_runs = set(warehouse.landed_macro.periods())
    with materialized(validate_payloads(payloads)) as validated:
        run_dates, _ = run_concurrently(warehouse.spark, land_accepted, record_rejected)
    landed = warehouse.landed_macro.read(run_dates)
    return (
        landed.join(payloads, "payload_id", "semi")
        if existing_runs & set(run_dates)
        else landed
    )


def load_prices(
    warehouse: Warehouse,
    fetches: DataFrame,
    bars: DataFrame,
    snapshot: Snapshot,
    strict: bool = False,
) -> None:
    """Validate, land and upsert the new price deliveries into the stored table."""
    unprocessed = gates.get_unprocessed_deliveries(warehouse, "price_fetches", fetches)
    landed, _ = run_concurrently(
        warehouse.spark,
        lambda: validate_and_land_prices(warehouse, unprocessed, bars, strict),
        lambda: init_price_table(warehouse, snapshot),
    )
    merge_bars(warehouse, landed)
    gates.mark_processed(warehouse, "price_fetches", unprocessed)


def load_macro(
    warehouse: Warehouse, payloads: DataFrame, series: DataFrame, snapshot: Snapshot
) -> None:
    """Validate, land and upsert the new payloads of the configured series.

    Raises if none of the configured series has a payload, or if there are new payloads but none
    passes validation.
    """
    payloads = with_metric_name(payloads, series)
    unprocessed = gates.get_unprocessed_deliveries(
        warehouse, "macro_payloads", payloads
    )
    landed, _, all_series_missing = run_concurrently(
        warehouse.spark,
        lambda: validate_and_land_macro(warehouse, unprocessed, strict=True),
        lambda: init_macro_table(warehouse, snapshot),
        lambda: payloads.isEmpty() and not series.isEmpty(),
    )
    if all_series_missing:
        raise QualityError("Every configured macro series failed: none answered")
    merge_observations(warehouse, landed)
    gates.mark_processed(warehouse, "macro_payloads", unprocessed)


def restore_prices(
    warehouse: Warehouse, snapshot: DataFrame, last_run: date
) -> DataFrame:
    """Replay the landed runs up to ``last_run`` on a snapshot, in order, into a new table.

    Only the latest fetch per ticker and run is applied, whether or not earlier ones were landed.
    """
    run_dates = [day for day in warehouse.landed_prices.periods() if day <= last_run]
    landed = warehouse.landed_prices.read(run_dates)
    fetches = landed.select("run_date", "fetch_ticker", "fetch_id").distinct()
    older_ids = fetches.join(
        landing.get_latest_fetches(fetches), "fetch_id", "anti"
    ).select("fetch_id")
    restored = warehouse.table(
        f"restored/raw_prices_{last_run:%Y%m%d}",
        STORED_PRICES,
        sort_by=["ticker", "date"],
    )
    stored = _to_stored_prices(snapshot).withColumn(
        "run_date", F.lit(None).cast("date")
    )
    upsert_args = PRICE_KEY, "struct(run_date, bar_id)", _INSERT_ONLY
    with materialized(older_ids) as superseded_ids:
        bars = bloom_anti_join(landed, superseded_ids, ["fetch_id"])
        replayed = upsert(
            stored.limit(0),
            bars.withColumn("first_bar_id", F.col("bar_id")),
            *upsert_args,
        )
        # With one bar per key, a ticker's size is bounded by the number of dates, so one task can
        # write its full history.
        histories = stored.unionByName(replayed).repartition("ticker")
        restored.overwrite(keep_latest(histories, *upsert_args), rebalance=False)
    return restored.read().select(*PRICE_COLUMNS)
