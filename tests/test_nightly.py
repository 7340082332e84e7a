"""Test the nightly run and incremental refresh, including recovery from interruptions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barloom.defaults import TICKERS
from barloom.functions.numbers import cast_decimals_to_double
from barloom.models import marts, staging
from barloom.operators.checks import QualityError
from barloom.plans.marts import incremental_mart_refresh
from barloom.plans.nightly import daily_run
from barloom.plans.quality import published_mart_audit
from barloom.plans.reports import log_returns
from barloom.schemas import MARTS
from barloom.sources.inputs import OPTIONAL_TABLES_SETTING, read_tables
from barloom.warehouse import publishing
from tests.awkward import make_edge_case_tables
from tests.support import (
    SimulatedInterruption,
    add_file,
    assert_same_rows,
    list_data_files,
    make_df,
    collect_rows,
    run_statement,
    stopping_at_write,
    write_tables,
)

pytestmark = pytest.mark.concurrent


def assert_marts_match_full_rebuild(warehouse, data_dir):
    for name in MARTS:
        assert_same_rows(
            cast_decimals_to_double(warehouse.mart(name).read()),
            run_statement(data_dir, name),
        )


def make_monthly_price_reader(prices, months_read=None):
    """Return a reader that filters staged prices by month and records months in ``months_read``."""

    def read(months):
        if months_read is not None:
            months_read.update(f"{month:%Y-%m}" for month in months)
        return prices.filter(
            F.trunc("date", "month").isin([str(month) for month in months])
        )

    return read


def test_daily_run_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    for write_number in (7, 16):
        with stopping_at_write(warehouse.root, write_number), pytest.raises(
            SimulatedInterruption
        ):
            daily_run(spark, awkward_dir, warehouse.root)
    assert_same_rows(
        daily_run(spark, awkward_dir, warehouse.root),
        run_statement(awkward_dir, "daily_run"),
    )
    alerts = collect_rows(warehouse.outbox.read(), "kind", "subject")
    assert len(alerts) == len(set(alerts))
    assert {
        ("anomaly", "raw_prices/1"),
        ("check", "raw_prices"),
        ("check", "mart_models"),
        ("task", "load_deliveries"),
    } <= set(alerts)

    loaded_files = list_data_files(f"{warehouse.root}/landing") | list_data_files(
        f"{warehouse.root}/raw"
    )
    assert_same_rows(
        daily_run(spark, awkward_dir, warehouse.root),
        run_statement(awkward_dir, "daily_run"),
    )
    assert collect_rows(warehouse.outbox.read(), "kind", "subject") == alerts
    assert loaded_files <= list_data_files(
        warehouse.root
    ), "a repeated run must land and merge nothing"


def test_consecutive_daily_runs_require_only_delivery_tables(
    spark, tmp_path, warehouse
):
    columns = ["Date", "Open", "High", "Low", "Close", "Volume"]
    for run_index, days in enumerate([range(35), range(32, 37)]):
        optional_snapshots = "" if run_index else ",raw_prices,raw_macro"
        spark.conf.set(
            OPTIONAL_TABLES_SETTING,
            "instruments,watchlists,macro_series" + optional_snapshots,
        )
        extracted_at, input_dir = datetime(2024, 3, 1 + run_index), tmp_path / str(
            run_index
        )
        fetch_ids = {ticker: 10 * run_index + i for i, ticker in enumerate(TICKERS)}
        bars = [
            (
                100 * fetch_id + day,
                fetch_id,
                ticker,
                str(date(2024, 1, 1) + timedelta(days=day)),
            )
            + (
                100.0,
                110.0,
                90.0,
                100.0 + day % (2 + fetch_id % 10),
                5,
                0.0,
                0.0,
                extracted_at,
            )
            for ticker, fetch_id in fetch_ids.items()
            for day in days
        ]
        payload = '{"observations":[{"date":"2023-10-01","value":"%d"}]}' % run_index
        add_file(input_dir, "delivered_bars", bars)
        add_file(
            input_dir,
            "price_fetches",
            [(fetch_ids[t], t, "5d", "1d", columns, extracted_at) for t in fetch_ids],
        )
        add_file(
            input_dir, "macro_payloads", [(run_index, "GDP", payload, extracted_at)]
        )
        overlay = daily_run(
            spark, str(input_dir), warehouse.root, extracted_at.date(), strict=True
        )

    assert collect_rows(overlay, "gdp", "cpi") == [(1.0, None)] * 5 * 36
    assert warehouse.catalog.table("fct_correlations").count() == 10 * 7
    assert warehouse.outbox.read().isEmpty()
    assert log_returns(spark, f"{warehouse.root}/raw").count() == 5 * 36


def test_strict_run_alerts_and_fails_before_publishing_invalid_prices(
    spark, awkward_dir, warehouse
):
    with pytest.raises(QualityError, match="raw_prices"):
        daily_run(spark, awkward_dir, warehouse.root, strict=True)
    assert ("check", "raw_prices") in collect_rows(
        warehouse.outbox.read(), "kind", "subject"
    )
    assert not list_data_files(f"{warehouse.root}/marts")


def test_historical_corrections_rewrite_only_affected_partitions(
    spark, awkward_dir, tmp_path, warehouse
):
    tables = make_edge_case_tables()
    prices, macro, watchlists = read_tables(
        spark, awkward_dir, "raw_prices", "raw_macro", "watchlists"
    )
    macro_and_pairs = staging.stage_macro(macro), marts.get_watchlist_pairs(watchlists)
    publishing.rebuild_marts(warehouse, staging.stage_prices(prices), *macro_and_pairs)
    files_before = list_data_files(f"{warehouse.root}/marts")

    # Invalidate one ticker's earliest bars, which drops its first full windows; reprice another.
    invalidated = [
        row
        for row in tables["raw_prices"]
        if row["ticker"] == "TWIN" and row["date"] < date(2024, 4, 4)
    ]
    repriced = [
        row
        for row in tables["raw_prices"]
        if row["ticker"] == "alfa" and row["date"].month == 5
    ]
    for row in invalidated + repriced:
        row["close"] = None if row in invalidated else 1234.5
    corrected_df = staging.stage_prices(
        make_df(spark, "raw_prices", tables["raw_prices"])
    )
    publishing.update_marts(
        warehouse,
        make_df(spark, "raw_prices", invalidated + repriced),
        make_monthly_price_reader(corrected_df),
        *macro_and_pairs,
    )

    assert invalidated and repriced
    assert_marts_match_full_rebuild(
        warehouse, write_tables(tmp_path / "corrected", **tables)
    )
    unaffected_files = {path for path in files_before if "month=2024-09" in path}
    assert unaffected_files and unaffected_files <= list_data_files(
        f"{warehouse.root}/marts"
    )


def test_update_marts_removes_bar_that_becomes_first_for_its_ticker(spark, warehouse):
    def make_staged_df(rows):
        return staging.stage_prices(make_df(spark, "raw_prices", rows))

    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(33)]
    bars_a, bars_b = (
        [(day, ticker, 1.0, 9.0, 1.0, 2.0 + day.day % 3) for day in days]
        for ticker in "AB"
    )
    macro = staging.stage_macro(make_df(spark, "raw_macro", []))
    pairs = make_df(spark, "ticker_a STRING, ticker_b STRING", [("A", "B")])
    publishing.rebuild_marts(warehouse, make_staged_df(bars_a + bars_b), macro, pairs)
    assert warehouse.mart("fct_correlations").read().count() == 3

    publishing.update_marts(
        warehouse,
        make_staged_df(bars_b[:-1]),
        make_monthly_price_reader(make_staged_df(bars_a + bars_b[-1:])),
        macro,
        pairs,
    )
    assert collect_rows(warehouse.mart("fct_correlations").read()) == []
    assert set(collect_rows(warehouse.mart("fct_daily_returns").read(), "ticker")) == {
        ("A",)
    }


def test_sparse_changes_and_new_ticker_skip_intermediate_partitions(
    spark, tmp_path, warehouse
):
    def make_staged_df(bars_by_key):
        return staging.stage_prices(make_df(spark, "raw_prices", bars_by_key.values()))

    def make_bars(keys, base_price):
        return {
            key: (*key, 1.0, 99.0, 1.0, base_price + key[0].day % ord(key[1]) % 7)
            for key in keys
        }

    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(600)]
    existing = make_bars([(day, ticker) for day in days for ticker in "AB"], 20.0)
    updates = make_bars(
        [(date(2023, 1, 10), "A"), (days[-1], "A"), (days[-1], "N")], 30.0
    )
    macro = staging.stage_macro(make_df(spark, "raw_macro", []))
    pairs = make_df(spark, "ticker_a STRING, ticker_b STRING", [("A", "B")])
    publishing.rebuild_marts(warehouse, make_staged_df(existing), macro, pairs)
    files_before = list_data_files(f"{warehouse.root}/marts")
    months_read = set()

    read_prices = make_monthly_price_reader(
        make_staged_df(existing | updates), months_read
    )
    publishing.update_marts(
        warehouse, make_staged_df(updates), read_prices, macro, pairs
    )
    months_rewritten = {
        path.split("month=")[1][:7]
        for path in files_before - list_data_files(warehouse.root)
    }
    assert months_rewritten == {"2023-01", "2023-02", "2024-08"}
    assert months_read == months_rewritten | {"2024-07"}
    tables = {
        "raw_prices": (existing | updates).values(),
        "watchlists": [(1, "A"), (1, "B")],
    }
    assert_marts_match_full_rebuild(
        warehouse, write_tables(tmp_path / "merged", **tables)
    )


def test_audit_detects_corrupted_mart_without_raw_tables(spark, tmp_path, warehouse):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(33)]
    bars = make_df(
        spark, "raw_prices", [(d, "A", 1.0, 9.0, 1.0, 5.0 + d.day % 3, 7) for d in days]
    )
    macro = staging.stage_macro(make_df(spark, "raw_macro", []))
    empty_pairs = make_df(spark, "ticker_a STRING, ticker_b STRING", [])
    publishing.rebuild_marts(warehouse, staging.stage_prices(bars), macro, empty_pairs)
    add_file(tmp_path, "instruments", [("A",)])
    assert (
        published_mart_audit(spark, str(tmp_path), warehouse.root, strict=True).count()
        == 49
    )

    returns_mart = warehouse.mart("fct_daily_returns")
    february = [date(2024, 2, 1)]
    first_day_df = returns_mart.read(february).filter("date = '2024-02-01'")
    returns_mart.replace(february, first_day_df.unionAll(first_day_df))
    with pytest.raises(QualityError, match="rows_per_date"):
        published_mart_audit(spark, str(tmp_path), warehouse.root, strict=True)
    failed_checks = spark.read.parquet(f"{warehouse.root}/reports/mart_audit").filter(
        "NOT success"
    )
    assert collect_rows(failed_checks, "check_name", "unexpected_count") == [
        ("rows_per_date", 2),
        ("unique_key", 1),
    ]
    assert collect_rows(warehouse.outbox.read(), "subject") == [
        ("published_mart_audit",)
    ]
