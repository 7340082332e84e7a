"""Test physical plans with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest

from barloom.cli import jobs
from barloom.models import marts
from barloom.operators.rows import filter_by_ids
from barloom.plans import quality, shared
from barloom.schemas import MARTS
from barloom.sources import scratch
from barloom.sources.inputs import read_table
from tests.support import (
    list_data_files,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

SINGLE_TICKER_SHUFFLE_JOBS = [
    "anomaly_schedule_replay",
    "dividend_yield",
    "ewma_volatility",
    "flat_price_runs",
    "garch_volatility",
    "layer_reconciliation",
    "log_returns",
    "max_drawdown",
    "resample_bars",
    "split_adjusted_prices",
    "total_returns",
    "trailing_period_returns",
]
JOBS_WITH_JOINS = [
    "linked_series_asof",
    "macro_sensitivity",
    "manifest_check",
    "point_in_time_indicator",
    "rolling_beta",
    "session_gaps",
    "watchlist_performance",
]


@pytest.fixture(autouse=True)
def no_small_tables(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def get_shuffle_keys(df):
    return [
        re.sub(r"#\d+L?|, \d+", "", keys)
        for keys in re.findall(r"Exchange \w+\((.*?)\)", get_physical_plan(df))
    ]


@pytest.mark.parametrize("name", SINGLE_TICKER_SHUFFLE_JOBS)
def test_per_ticker_jobs_shuffle_once(spark, awkward_dir, name):
    assert len(get_shuffle_keys(jobs()[name](spark, awkward_dir))) == 1


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_joins_are_equi_joins(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        get_physical_plan(jobs()[name](spark, awkward_dir)),
    )


def test_volatility_prunes_columns_and_uses_no_python_udfs(spark, awkward_dir):
    volatility_df = marts.volatility(
        shared.daily_returns(spark, awkward_dir, carried=())
    )
    assert get_shuffle_keys(volatility_df) == ["ticker"]
    assert (
        "struct<date:date,ticker:string,high:double,low:double,close:double>"
        in get_physical_plan(volatility_df)
    )
    assert "GreaterThan(close,0.0)" in get_physical_plan(volatility_df)
    assert "Python" not in get_physical_plan(volatility_df)


def test_macro_overlay_does_not_reshuffle_returns(spark, awkward_dir):
    overlay_df = marts.macro_overlay(
        shared.daily_returns(spark, awkward_dir),
        shared.staged_macro(spark, awkward_dir),
    )
    assert "SortMergeJoin" not in get_physical_plan(overlay_df)
    assert "In(series_id" in get_physical_plan(overlay_df)


def test_ewma_volatility_uses_no_python_udfs(spark, awkward_dir):
    assert "Python" not in get_physical_plan(
        jobs()["ewma_volatility"](spark, awkward_dir)
    )


def test_correlations_reuse_materialized_returns_and_pairs(spark, awkward_dir):
    aligned_df = marts.align_pair_returns(*shared.returns_and_pairs(spark, awkward_dir))
    assert not re.search(
        "raw_prices|watchlists",
        get_physical_plan(marts.compute_rolling_correlations(aligned_df)),
    )


def test_marts_validated_together_reuse_materialized_returns(spark, awkward_dir):
    models = quality._build_derived_models(spark, awkward_dir, set(MARTS))
    assert not any("raw_prices" in get_physical_plan(df) for df in models.values())


@pytest.mark.parametrize("name", ["extract_prices_bulk", "dividend_history"])
def test_ticker_filter_is_pushed_down(spark, awkward_dir, name):
    result_df = jobs()[name](spark, awkward_dir, tickers=("ALFA", "TWIN"))
    assert "In(ticker, [ALFA,TWIN])" in get_physical_plan(result_df)
    assert set(collect_rows(result_df, "ticker")) == {("ALFA",), ("TWIN",)}


def test_fetch_id_range_is_pushed_down_to_bars_scan(spark, awkward_dir):
    fetch_ids_df = make_df(spark, "fetch_id BIGINT", [(7,), (9,)])
    bars_df = filter_by_ids(
        read_table(spark, awkward_dir, "delivered_bars"), fetch_ids_df, "fetch_id"
    )
    assert (
        "GreaterThanOrEqual(fetch_id,7), LessThanOrEqual(fetch_id,9)"
        in get_physical_plan(bars_df)
    )


def test_top_movers_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(jobs()["top_movers"](spark, awkward_dir)),
    )


def test_anomaly_lookback_filter_is_pushed_down(spark, awkward_dir):
    assert "GreaterThanOrEqual(date,2024-09-25)" in get_physical_plan(
        jobs()["anomaly_digest"](spark, awkward_dir)
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    with scratch.materialized(spark.range(3)) as df:
        checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
        assert df.count() == 3 and all(
            checkpoint_dir in path for path in df.inputFiles()
        )


def test_scratch_deletes_tables_and_restores_session_conf(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark)
    original_setting = spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING)
    files_before = list_data_files(checkpoint_dir)
    with scratch.Scratch(spark) as outer_scratch, scratch.Scratch(spark):
        first_df = outer_scratch.save(spark.range(3, numPartitions=1))
        assert (
            outer_scratch.save(first_df.filter("id > 0"), replacing=first_df).count()
            == 2
        )
        assert len(list_data_files(checkpoint_dir) - files_before) == 1
    assert (
        list_data_files(checkpoint_dir) == files_before
        and spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == original_setting
    )
