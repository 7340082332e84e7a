"""Test what jobs shuffle with automatic broadcast joins disabled to simulate large tables."""

import re
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from barloom.cli import jobs
from barloom.models import marts
from barloom.operators import checks, incremental, series, upsert
from barloom.session import SORT_TASK_CONF, sorting_tasks
from barloom.warehouse import landing
from tests.support import make_df, collect_rows, settings


def describe_shuffles(df):
    """Return each shuffle's columns and whether a Bloom filter prefilters its input."""
    with redirect_stdout(StringIO()) as explain_output:
        df.explain("formatted")
    shuffles, is_filtered = [], False
    for node in re.split(r"\n\(\d+\) ", explain_output.getvalue())[1:]:
        is_filtered |= (
            node.startswith("Filter") and "_bits" in node and ": NOT" not in node
        )
        if node.startswith("Exchange"):
            shuffles.append(
                (re.findall(r"(\w+)#\d+", node.splitlines()[1]), is_filtered)
            )
            is_filtered = False
    return shuffles


def count_unfiltered_shuffles(shuffles, column):
    """Count the shuffles that include the column and have no preceding Bloom filter."""
    return sum(
        column in columns and not is_filtered for columns, is_filtered in shuffles
    )


@pytest.fixture(autouse=True)
def no_small_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffles_of(spark, awkward_dir, monkeypatch):
    """Return a function that runs a job and lists the shuffles of its writes to matching paths."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    def get_job_shuffles(job_name, path_pattern=""):
        monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
        jobs()[job_name](spark, awkward_dir)
        matching_dfs = [df for path, df in writes if re.search(path_pattern, path)]
        assert matching_dfs
        return [shuffle for df in matching_dfs for shuffle in describe_shuffles(df)]

    return get_job_shuffles


def test_hourly_stream_does_not_shuffle_daily_bars(shuffles_of):
    # The two unfiltered shuffles (merge by key, write by day) only receive minute bars.
    assert (
        count_unfiltered_shuffles(
            shuffles_of("stream_hourly_bars", "minute_bars|waiting_bars"), "open"
        )
        == 2
    )


def test_price_stream_validates_bars_without_full_shuffle(shuffles_of):
    shuffles = shuffles_of("stream_price_ingest", "raw_prices")
    assert (
        count_unfiltered_shuffles(
            [shuffle for shuffle in shuffles if "fetch_id" in shuffle[0]], "close"
        )
        == 0
    )


def test_revision_history_shuffles_non_skewed_keys_once(shuffles_of):
    assert (
        count_unfiltered_shuffles(shuffles_of("price_revision_history"), "close") == 1
    )


def test_bad_bar_scores_shuffles_full_rows_only_for_alerting_sessions(shuffles_of):
    shuffles = shuffles_of("bad_bar_scores")
    assert [is_filtered for columns, is_filtered in shuffles if "high" in columns][
        -2:
    ] == [True, False]
    assert count_unfiltered_shuffles(shuffles, "high") == 1


def test_landing_deduplicates_bars_and_uses_fetch_metadata_despite_mismatches(
    spark, warehouse
):
    run_date = date(2024, 10, 2)
    extracted_at = datetime(2024, 10, 2, 1)
    verdicts = [
        (fetch_id, "A", run_date, "ok" if fetch_id < 7 else "empty")
        for fetch_id in range(1, 8)
    ]
    verdicts_df = make_df(
        spark, "fetch_id BIGINT, ticker STRING, run_date DATE, verdict STRING", verdicts
    )
    regular_bars = [(1, 1, "A", extracted_at), (2, 1, "A", extracted_at)]
    edge_case_bars = [
        (3, 2, "A", extracted_at),
        (4, 3, "A", extracted_at),
        (68, 3, "A", extracted_at),
        (5, 4, "b", extracted_at),
    ]
    edge_case_bars += [
        (6, 4, "A", extracted_at),
        (7, 5, "A", datetime(2024, 10, 3)),
        (8, 6, None, None),
    ]
    duplicate_bar = edge_case_bars[0]
    rejected_bar = (9, 7, "A", extracted_at)
    orphan_bar = (10, 8, "A", extracted_at)
    columns = ("bar_id", "fetch_id", "ticker", "extracted_at")
    bars = [
        dict(zip(columns, bar))
        for bar in (
            *regular_bars,
            *edge_case_bars,
            duplicate_bar,
            rejected_bar,
            orphan_bar,
        )
    ]
    landing.land_price_batch(
        warehouse, verdicts_df, make_df(spark, "delivered_bars", bars), True
    )
    assert collect_rows(
        warehouse.landed_prices.read(), *columns, "fetch_ticker", "run_date"
    ) == [(*bar, "A", run_date) for bar in sorted(regular_bars + edge_case_bars)]


@pytest.mark.parametrize("feed, period", [("prices", "month"), ("macro", "year")])
def test_merge_is_written_without_extra_shuffle(shuffles_of, feed, period):
    shuffles = shuffles_of(f"ingest_{feed}", f"raw_{feed}")
    # A column shuffled as arrays appears as "buf" in the plan.
    assert (
        count_unfiltered_shuffles(shuffles, period) == 0
        and count_unfiltered_shuffles(shuffles, "date")
        + count_unfiltered_shuffles(shuffles, "buf")
        == 1
    )


@pytest.mark.parametrize("long_runs", [False, True])
def test_upsert_series_matches_upsert_for_skewed_and_non_skewed_keys(spark, long_runs):
    schema = "date DATE, k STRING, arrival INT, v DOUBLE, kept STRING"
    existing_df = make_df(
        spark, schema, [(date(2024, 1, 1), key, -1, 1.0, None) for key in "AD"]
    )
    updates = [
        (date(2024, 1, 1 + n % 2), key, n, n / 2 if n % 3 else None, str(n))
        for n, key in enumerate([*"AAAAAAABBC", None])
    ]
    batch_df = make_df(spark, schema, updates)
    upsert_args = ("arrival", ["kept"])
    merged_df = upsert.upsert_series(
        existing_df, batch_df, "k", *upsert_args, long_runs=long_runs, max_rows=3
    )
    assert collect_rows(merged_df) == collect_rows(
        upsert.upsert(existing_df, batch_df, ["date", "k"], *upsert_args)
    )


def test_repartition_by_series_preserves_rows_and_nulls(spark):
    values = [
        (date(1970, 1, 1), 1970, ""),
        (None, 2, None),
        (date(2024, 1, 1), None, "x"),
    ]
    rows = [(key, *row) for key in ("A", "A", None) for row in values]
    df = make_df(spark, "k STRING, date DATE, n BIGINT, text STRING", rows).repartition(
        3
    )
    assert collect_rows(series.repartition_by_series(df, ["k"])) == collect_rows(df)


def test_correlations_do_not_shuffle_daily_pair_rows(shuffles_of):
    shuffles = shuffles_of("fct_correlations", "marts/")
    assert not any(
        {"ticker_a", "ticker_b", "date"} <= set(columns) for columns, _ in shuffles
    )


def test_align_pair_returns_matches_inner_join(spark):
    days = [None, date(2023, 12, 29), *(date(2024, 1, day) for day in (2, 3, 3, 4))]
    returns = {
        "A": [0.1, 0.25, None, -0.00000001, 0.5, 0.0],
        "B": [0.1, 1 / 3, 0.2, 0.3, None],
        "C": [0.1, None, 99.0, 0.01],
        "D": [0.1, 0.2],
    }
    rows = [
        (day, ticker, value)
        for ticker in returns
        for day, value in zip(days, returns[ticker])
    ]
    pairs = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "D"), ("C", "E"), ("A", None)]
    aligned_df = marts.align_pair_returns(
        make_df(spark, "date DATE, ticker STRING, daily_return DOUBLE", rows),
        make_df(spark, "ticker_a STRING, ticker_b STRING", pairs),
    )
    expected_rows = [
        (day, a, b, x, y)
        for day, a, x in rows
        for other_day, b, y in rows
        if day and day == other_day and (a, b) in pairs
    ]
    schema = (
        "date DATE, ticker_a STRING, ticker_b STRING, return_a DOUBLE, return_b DOUBLE"
    )
    expected_df = make_df(spark, schema, expected_rows)
    assert collect_rows(aligned_df, *expected_df.columns) == collect_rows(expected_df)


def test_sorting_tasks_restores_conf_and_preserves_explicit_settings(spark):
    session, (unset_key, explicit_key) = spark.newSession(), SORT_TASK_CONF
    session.conf.unset(unset_key)
    session.conf.set(explicit_key, "1g")
    with sorting_tasks(session):
        with sorting_tasks(session):
            assert session.conf.get(explicit_key) == "1g"
        assert session.conf.get(unset_key) == SORT_TASK_CONF[unset_key]
    assert (
        session.conf.get(unset_key, None) is None
        and session.conf.get(explicit_key) == "1g"
    )


def test_keep_latest_shuffles_composite_sort_key_once_for_all_columns(spark):
    df = make_df(
        spark, "k INT, a INT, b INT, v STRING", [(1, 1, 2, "old"), (1, 2, 1, None)]
    )
    latest_df = upsert.keep_latest(df, ["k"], "struct(a, b)")
    assert [len(columns) for columns, _ in describe_shuffles(latest_df)] == [3]
    assert collect_rows(latest_df) == [(1, 2, 1, None)]


def test_mart_is_written_without_extra_shuffle(shuffles_of):
    assert len(shuffles_of("fct_volatility", "marts/")) == 1


def test_find_duplicate_keys_counts_only_months_with_duplicates(spark):
    month_start = date(2024, 1, 1)
    month_end = date(2024, 1, 31)
    duplicate_keys = [(None, "A"), (month_start, None), (month_end, "B")]
    unique_keys = [
        (None, "B"),
        (month_start, "B"),
        (month_start, "C"),
        (month_end, "C"),
        (date(2024, 2, 1), "C"),
    ]
    df = make_df(spark, "date DATE, ticker STRING", 3 * duplicate_keys + unique_keys)
    duplicates_df = checks.find_duplicate_keys(df, ["date", "ticker"])
    assert count_unfiltered_shuffles(describe_shuffles(duplicates_df), "date") == 0
    assert collect_rows(duplicates_df) == duplicate_keys


def test_filter_planned_months_reuses_series_partitioning(spark):
    rows = [(ticker, date(2024, month, 9)) for ticker in "AB" for month in (1, 2)]
    df = make_df(spark, "ticker STRING, date DATE", rows)
    plan_df = make_df(spark, "ticker STRING, month DATE", [("A", date(2024, 1, 1))] * 2)
    filtered_df = incremental.filter_planned_months(
        df.repartition("ticker"), plan_df, ["ticker"]
    )
    assert count_unfiltered_shuffles(describe_shuffles(filtered_df), "date") == 1
    assert collect_rows(filtered_df) == rows[:1]
    assert (
        collect_rows(incremental.exclude_planned_months(df, plan_df, ["ticker"]))
        == rows[1:]
    )
