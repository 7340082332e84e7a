"""Idempotency tests for landing, upserts, the alert outbox and the database export."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from barloom.plans import alerts, deliveries
from barloom.warehouse.landing import require_landed
from tests.support import (
    assert_same_rows,
    run_statement,
    write_tables,
)

pytestmark = pytest.mark.concurrent

COLUMNS = ["Open", "High", "Low", "Close", "Volume"]
DAY = date(2024, 9, 30)


def write_price_inputs(data_dir, *fetches, **extra_tables):
    """Write input tables with one bar per (id, ticker, run day, close, dividend) fetch."""
    return write_tables(
        data_dir,
        price_fetches=[
            (fetch_id, ticker, "5d", "1d", COLUMNS, datetime(2024, 10, run_day))
            for fetch_id, ticker, run_day, _, _ in fetches
        ],
        delivered_bars=[
            (
                fetch_id,
                fetch_id,
                ticker,
                str(DAY),
                1.0,
                2.0,
                1.0,
                close,
                10,
                dividend,
                None,
                datetime(2024, 10, run_day),
            )
            for fetch_id, ticker, run_day, close, dividend in fetches
        ],
        **extra_tables,
    )


def write_observation_inputs(data_dir, *payloads):
    """Write input tables with one observation per (id, series, run day, value) payload."""
    template = '{"observations":[{"date":"2024-09-30","value":"%s"}]}'
    return write_tables(
        data_dir,
        macro_series=[("GDP", "output"), ("CPI", "prices")],
        macro_payloads=[
            (payload_id, series, template % value, datetime(2024, 10, run_day))
            for payload_id, series, run_day, value in payloads
        ],
    )


def test_alert_outbox_is_idempotent(spark, awkward_dir, warehouse):
    for _ in range(2):
        outbox = alerts.alert_outbox(spark, awkward_dir, warehouse.root)
    assert_same_rows(outbox, run_statement(awkward_dir, "alert_outbox"))
