"""Publish the staging views and marts, as a full refresh or incrementally for changed bars."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.defaults import ROLLING_WINDOW
from barloom.functions.text import CLEAN_TICKER_SQL
from barloom.models import marts
from barloom.models.staging import StagingModel
from barloom.operators import incremental
from barloom.operators.series import repartition_by_series
from barloom.schemas import INPUT_TABLES, MARTS, PAIR, PRICE_KEY
from barloom.session import run_concurrently
from barloom.sources.scratch import materialized
from barloom.warehouse.layout import Warehouse


def publish_staging(
    warehouse: Warehouse, model: StagingModel, source_path: str
) -> DataFrame:
    """Register the raw table at ``source_path``, then publish and return its staging view."""
    catalog = warehouse.catalog
    catalog.publish_table(model.source, source_path, INPUT_TABLES[model.source])
    catalog.publish_view(model.name, model.query(catalog.full_name(model.source)))
    return catalog.table(model.name)


def publish_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a mart, record its row counts per date, and read it back from the catalog.

    The window functions already partition by series, so rows are written without another shuffle.
    """
    warehouse.mart(name).overwrite(df, rebalance=False)
    warehouse.published_counts(name).overwrite(
        _count_rows_per_date(warehouse.mart(name).read())
    )
    return _register_mart(warehouse, name)


def publish_returns(warehouse: Warehouse, prices: DataFrame) -> DataFrame:
    """Overwrite the returns mart and the price calendar used to plan incremental updates."""
    closes = repartition_by_series(
        prices.select(*PRICE_KEY, "close", "volume", "extracted_at"), ["ticker"]
    )
    returns, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_mart(
            warehouse, "fct_daily_returns", marts.daily_returns(closes)
        ),
        lambda: warehouse.calendar("stg_prices").overwrite(
            incremental.build_calendar(prices)
        ),
    )
    return returns


def _count_rows_per_date(df: DataFrame) -> DataFrame:
    return df.groupBy("date").agg(F.count("*").alias("row_count"))


def _register_mart(warehouse: Warehouse, name: str) -> DataFrame:
    warehouse.catalog.publish_table(name, warehouse.mart(name).path, MARTS[name])
    return warehouse.catalog.table(name)


def has_marts(warehouse: Warehouse) -> bool:
    """Return whether all four marts have been fully built."""
    completion_tables = [
        warehouse.calendar("stg_prices"),
        *map(warehouse.published_counts, MARTS),
    ]
    return all(table.is_created() for table in completion_tables)


def rebuild_marts(
    warehouse: Warehouse, prices: DataFrame, macro: DataFrame, pairs: DataFrame
) -> None:
    """Rebuild all four marts from staged data: returns first, then its three downstream marts."""
    returns = publish_returns(warehouse, prices)
    pair_returns = marts.align_pair_returns(returns, pairs)
    return_values = returns.selectExpr(
        *PRICE_KEY, "double(daily_return) AS daily_return"
    )
    volatility = marts.volatility(repartition_by_series(return_values, ["ticker"]))
    run_concurrently(
        warehouse.spark,
        lambda: publish_mart(
            warehouse,
            "fct_correlations",
            marts.compute_rolling_correlations(pair_returns),
        ),
        lambda: publish_mart(warehouse, "fct_volatility", volatility),
        lambda: publish_mart(
            warehouse, "fct_macro_overlay", marts.macro_overlay(returns, macro)
        ),
    )


def update_marts(
    warehouse: Warehouse,
    changed_keys: DataFrame,
    read_prices: Callable[[Collection[date]], DataFrame],
    macro: DataFrame,
    pairs: DataFrame,
) -> None:
    """Incrementally update the marts after ``changed_keys`` were merged into the stored prices.

    ``read_prices`` returns the staged prices for the given months. A close affects the next return,
    which affects the following 29 windows, so a change propagates 30 dates forward. Only the months
    containing those dates are recomputed, and only for the affected tickers and pairs. The update
    is planned from the batch's keys rather than a diff against the marts, so it is safe to rerun
    after an interruption.
    """
    changed_keys = changed_keys.select("date", F.expr(CLEAN_TICKER_SQL).alias("ticker"))
    months = warehouse.prices.periods_of(changed_keys)
    if not months:
        return
    calendar_table = warehouse.calendar("stg_prices")
    calendar_table.replace_months(
        months, incremental.build_calendar(read_prices(months))
    )
    with (
        materialized(
            incremental.with_change_mask(calendar_table.read(), changed_keys)
        ) as calendar,
        materialized(
            incremental.plan_months_to_read(calendar, ["ticker"], ROLLING_WINDOW)
        ) as plan,
    ):
        closes = incremental.filter_planned_months(
            read_prices(incremental.collect_plan_months(plan)), plan, ["ticker"]
        )
        with materialized(marts.daily_returns(closes)) as returns:

            def update_mart(name: str, recomputed: DataFrame, horizon: int) -> None:
                _replace_mart_months(
                    warehouse, name, recomputed, plan, ["ticker"], horizon
                )

            def update_returns_and_correlations() -> None:
                update_mart("fct_daily_returns", returns, 1)
                _update_correlations(
                    warehouse, incremental.extend_changes_to_next_date(calendar), pairs
                )

            run_concurrently(
                warehouse.spark,
                update_returns_and_correlations,
                lambda: update_mart(
                    "fct_volatility", marts.volatility(returns), ROLLING_WINDOW
                ),
                lambda: update_mart(
                    "fct_macro_overlay", marts.macro_overlay(returns, macro), 1
                ),
            )
    for name in MARTS:
        _register_mart(warehouse, name)


def _update_correlations(
    warehouse: Warehouse, calendar: DataFrame, pairs: DataFrame
) -> None:
    """Update correlations with their own plan, as windows count only dates both tickers share."""
    horizon = ROLLING_WINDOW - 1
    pair_tickers = pairs.withColumn("ticker", F.explode(F.array(*PAIR)))
    affected_pairs = (
        pair_tickers.join(calendar.filter("changed > 0"), "ticker", "semi")
        .select(*PAIR)
        .distinct()
    )
    pair_calendar = incremental.build_pair_calendar(calendar, affected_pairs)
    with materialized(
        incremental.plan_months_to_read(pair_calendar, PAIR, horizon)
    ) as plan:
        returns = warehouse.mart("fct_daily_returns").read(
            incremental.collect_plan_months(plan)
        )
        recomputed = marts.compute_rolling_correlations(
            marts.align_pair_returns_in_months(returns, plan)
        )
        _replace_mart_months(
            warehouse, "fct_correlations", recomputed, plan, PAIR, horizon
        )


def _replace_mart_months(
    warehouse: Warehouse,
    name: str,
    recomputed: DataFrame,
    plan: DataFrame,
    keys: Sequence[str],
    horizon: int,
) -> None:
    """Replace the affected months of a mart and their published row counts."""
    mart = warehouse.mart(name)
    months = incremental.replace_months(mart, recomputed, plan, keys, horizon)
    warehouse.published_counts(name).replace_months(
        months, _count_rows_per_date(mart.read(months))
    )
