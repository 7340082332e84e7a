"""Test that streaming output is independent of batching, file order, replays and restarts."""

import shutil
from datetime import date, datetime

import pytest

from barloom.cli import jobs
from barloom.plans import streams
from tests.awkward import make_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    list_data_files,
    collect_rows,
    run_statement,
    write_tables,
)

pytestmark = pytest.mark.concurrent

STREAMING_JOBS = [name for name in jobs() if name.startswith("stream_")]


def run_batches_with_restart(spark, base_dir, job_name):
    """Process three interleaved batches and a replay in two runs separated by a lost commit."""
    tables = make_edge_case_tables()
    bars = tables.pop("delivered_bars")
    payloads = tables.pop("macro_payloads")
    failures = tables.pop("task_failures")
    batches = [
        {
            "delivered_bars": [bar for bar in bars if bar["fetch_id"] % 3 == bucket],
            "macro_payloads": [
                payload for payload in payloads if payload[0] % 3 == bucket
            ],
            "task_failures": failures[bucket::3],
        }
        for bucket in (2, 0, 1, 2)
    ]
    data_dir = write_tables(base_dir / "in", **tables, **batches[0])
    output_dir = base_dir / "out"
    jobs()[job_name](spark, data_dir, str(output_dir))
    # Simulate a crash after the job writes its tables but before it commits the batch.
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        shutil.rmtree(commits_dir)
    for batch in batches[1:]:
        for table, rows in batch.items():
            add_file(data_dir, table, rows)
    jobs()[job_name](spark, data_dir, str(output_dir), files_per_batch=1)
    files_before = list_data_files(str(output_dir))
    result = jobs()[job_name](spark, data_dir, str(output_dir)).toArrow()
    assert (
        list_data_files(str(output_dir)) == files_before
    ), "a start without new files must write nothing"
    return result


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_independent_of_batching_order_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    assert_same_rows(
        run_batches_with_restart(spark, tmp_path, name),
        run_statement(awkward_dir, name),
    )


@pytest.mark.parametrize("name", ["stream_price_ingest", "stream_hourly_bars"])
def test_bars_can_arrive_before_or_after_their_fetch(
    spark, awkward_dir, tmp_path, warehouse, name
):
    tables = make_edge_case_tables()
    bars = tables.pop("delivered_bars")
    fetches = tables.pop("price_fetches")
    data_dir = write_tables(tmp_path / "in", **tables)
    for parity in (0, 1):
        add_file(
            data_dir,
            "delivered_bars",
            [row for row in bars if row["fetch_id"] % 2 == parity],
        )
        add_file(
            data_dir,
            "price_fetches",
            [row for row in fetches if row["fetch_id"] % 2 != parity],
        )
        result_df = jobs()[name](spark, data_dir, warehouse.root)
    assert_same_rows(result_df, run_statement(awkward_dir, name))
    if name == "stream_price_ingest":
        verdicts = collect_rows(
            run_statement(awkward_dir, "ohlcv_gate"), "fetch_id", "verdict"
        )
        rejections = collect_rows(
            warehouse.rejections("price_fetches").read(), "delivery_id", "reason"
        )
        assert rejections == [row for row in verdicts if row[1] != "ok"]
        assert "empty" in dict(rejections).values()


def make_close_record(bar_id, bar_time, close):
    return {
        "bar_id": bar_id,
        "fetch_id": bar_id,
        "ticker": "A",
        "bar_time": bar_time,
        "close": close,
        "extracted_at": datetime(2024, 12, 1),
    }


def test_late_bars_raise_move_and_retract_alert(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "in")
    steps = [
        (
            [
                make_close_record(1, "2024-01-31", 100.0),
                make_close_record(2, "2024-11-01", 115.0),
            ],
            [date(2024, 11, 1)],
        ),
        ([make_close_record(3, "2024-06-14", 114.0)], [date(2024, 6, 14)]),
        ([make_close_record(4, "2024-01-31", 110.0)], []),
        ([make_close_record(0, "2024-01-31", 50.0)], []),
    ]
    for bars, expected_dates in steps:
        add_file(data_dir, "delivered_bars", bars)
        active_alerts_df = streams.stream_anomaly_alerts(
            spark, data_dir, warehouse.root
        )
        assert [
            day for (day,) in collect_rows(active_alerts_df, "date")
        ] == expected_dates


def test_macro_revision_updates_existing_rows_without_new_bars(
    spark, tmp_path, warehouse
):
    bars = [
        make_close_record(1, "2024-08-30", 1.0),
        make_close_record(2, "2024-09-30", 1.0),
        make_close_record(3, "2024-11-01", 1.0),
    ]
    data_dir = write_tables(
        tmp_path / "in", delivered_bars=bars, macro_series=[("GDP", "output")]
    )
    streams.stream_macro_overlay(spark, data_dir, warehouse.root)
    august_files = list_data_files(
        f"{warehouse.root}/live/macro_overlay/month=2024-08-01"
    )
    for payload_id, value, expected_gdp in (
        (5, "1.5", 1.5),
        (9, "1.5", 1.5),
        (7, "2.5", 1.5),
        (10, "3.5", 3.5),
    ):
        payload = '{"observations":[{"date":"2024-09-15","value":"%s"}]}' % value
        add_file(
            data_dir,
            "macro_payloads",
            [(payload_id, "GDP", payload, datetime(2024, 12, 2))],
        )
        overlay_df = streams.stream_macro_overlay(spark, data_dir, warehouse.root)
        assert [gdp for _, gdp in collect_rows(overlay_df, "date", "gdp")] == [
            None,
            expected_gdp,
            expected_gdp,
        ]
    assert august_files and august_files <= list_data_files(warehouse.root)
