"""Jobs that publish the staging views and the marts.

The published models use decimals, which are cast to doubles in the returned DataFrames.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import LATEST_RUN_DATE, SNAPSHOT_DATE
from barloom.functions.numbers import cast_decimals_to_double
from barloom.models import marts, staging
from barloom.models.bars import arrival_batch_predicates
from barloom.operators.checks import raise_on_failures
from barloom.plans import shared
from barloom.session import run_concurrently
from barloom.sources.inputs import read_table, read_tables, table_path
from barloom.warehouse import gates, loading, publishing, reporting
from barloom.warehouse.layout import Warehouse

# For each model, the column whose absolute values are summed in the refresh summary.
_SUMMARY_MEASURES = {
    "stg_prices": "close",
    "stg_macro": "value",
    "fct_daily_returns": "daily_return",
    "fct_volatility": "volatility_30d_annualized_pct",
    "fct_correlations": "correlation_30d",
    "fct_macro_overlay": "treasury_10y_yield",
}


def _publish_view(
    warehouse: Warehouse, data_dir: str, model: staging.StagingModel
) -> DataFrame:
    return publishing.publish_staging(
        warehouse, model, table_path(data_dir, model.source)
    )


def _publish_mart(output_dir: str | None, name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.at(df.sparkSession, output_dir)
    return cast_decimals_to_double(publishing.publish_mart(warehouse, name, df))


def stg_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the view of valid stored bars, with cleaned tickers and prices to six decimal places."""
    view = _publish_view(Warehouse.at(spark, output_dir), data_dir, staging.PRICES)
    return cast_decimals_to_double(view)


def stg_macro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the view of stored macro observations that have a finite value."""
    view = _publish_view(Warehouse.at(spark, output_dir), data_dir, staging.MACRO)
    return cast_decimals_to_double(view)


def fct_daily_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of simple close-to-close returns."""
    warehouse = Warehouse.at(spark, output_dir)
    prices = shared.staged_prices(spark, data_dir)
    return cast_decimals_to_double(publishing.publish_returns(warehouse, prices))


def fct_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of rolling 30-session volatility, annualized and daily."""
    volatility = marts.volatility(shared.daily_returns(spark, data_dir, carried=()))
    return _publish_mart(output_dir, "fct_volatility", volatility)


def fct_correlations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_pairs: bool = False,
) -> DataFrame:
    """Rebuild the mart of rolling 30-session correlations between tickers that share a watchlist.

    ``all_pairs`` uses every ticker pair instead, which is only practical for a small universe.
    """
    pair_returns = marts.align_pair_returns(
        *shared.returns_and_pairs(spark, data_dir, all_pairs)
    )
    return _publish_mart(
        output_dir, "fct_correlations", marts.compute_rolling_correlations(pair_returns)
    )


def fct_macro_overlay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart that joins daily returns to six forward-filled macro indicators."""
    returns = shared.daily_returns(spark, data_dir, carried=("volume",))
    macro = shared.staged_macro(spark, data_dir)
    dates = read_table(spark, data_dir, "raw_prices")
    overlay = marts.macro_overlay(returns, macro, dates)
    return _publish_mart(output_dir, "fct_macro_overlay", overlay)


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Publish and validate both staging views and all four marts, then read back and summarize each.

    Failed checks are reported; if ``strict`` they also fail the job.
    """
    with reporting.alerting_job(spark, output_dir, "refresh_marts", as_of) as warehouse:
        prices = _publish_view(warehouse, data_dir, staging.PRICES)
        macro = _publish_view(warehouse, data_dir, staging.MACRO)
        publishing.rebuild_marts(
            warehouse, prices, macro, shared.watched_pairs(spark, data_dir)
        )
        reference_tables = read_tables(spark, data_dir, "instruments", "macro_series")
        report = reporting.check_published_models(warehouse, *reference_tables, as_of)
        if strict:
            raise_on_failures(report)
    summaries = (
        warehouse.catalog.table(model).selectExpr(
            f"'{model}' AS model_name",
            "count(*) AS row_count",
            "min(date) AS first_date",
            "max(date) AS last_date",
            f"coalesce(double(sum(abs({measure}))), 0) AS measure_sum",
        )
        for model, measure in _SUMMARY_MEASURES.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    as_of: date = LATEST_RUN_DATE,
) -> DataFrame:
    """Merge new price deliveries in batches, updating only the mart rows each batch can affect.

    The result is equivalent to a full rebuild. Returns the volatility mart.
    """

    def read_staged_prices(months: Collection[date] | None = None) -> DataFrame:
        return staging.stage_prices(warehouse.prices.read(months))

    def init_tables() -> None:
        loading.init_price_table(
            warehouse, lambda: read_table(spark, data_dir, "raw_prices")
        )
        if not publishing.has_marts(warehouse):
            publishing.rebuild_marts(warehouse, read_staged_prices(), macro, pairs)

    with reporting.alerting_job(
        spark, output_dir, "incremental_mart_refresh", as_of
    ) as warehouse:
        fetches, bars = read_tables(spark, data_dir, "price_fetches", "delivered_bars")
        macro = shared.staged_macro(spark, data_dir)
        pairs = shared.watched_pairs(spark, data_dir)
        # Track mart progress separately, since other jobs merge deliveries without updating marts.
        new_fetches = gates.get_unprocessed_deliveries(
            warehouse, "mart_fetches", fetches
        )
        _, landed_bars, batch_predicates = run_concurrently(
            spark,
            init_tables,
            lambda: loading.validate_and_land_prices(warehouse, new_fetches, bars),
            lambda: arrival_batch_predicates(new_fetches, batches),
        )
        for batch in map(landed_bars.where, batch_predicates):
            loading.merge_bars(warehouse, batch)
            publishing.update_marts(warehouse, batch, read_staged_prices, macro, pairs)
        gates.mark_processed(warehouse, "mart_fetches", new_fetches)
    return cast_decimals_to_double(warehouse.mart("fct_volatility").read())
