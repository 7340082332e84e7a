"""Test jobs on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from barloom.cli import jobs
from tests.support import collect_rows, write_tables

pytestmark = pytest.mark.concurrent

COLUMNS = ["Open", "High", "Low", "Close", "Volume"]
WEEKDAY_EXCHANGE = [("X", False, [date(2024, 7, 4)])]


def run_job(spark, data_dir, name, options=None, **tables):
    return jobs()[name](
        spark, write_tables(data_dir, **tables), **options or {}
    ).toArrow()


def july_date(day):
    return date(2024, 7, day)


def make_bar(bar_date, close, ticker="A", **overrides):
    return {
        "date": bar_date,
        "ticker": ticker,
        "high": 1e9,
        "low": 0.0,
        "close": close,
    } | overrides


def deliveries(*bars):
    """Build one fetch per (ticker, bar_time, interval, run_day, values) bar, in arrival order."""
    fetches, delivered_bars = [], []
    for fetch_id, (ticker, bar_time, interval, run_day, values) in enumerate(bars):
        extracted_at = datetime(2024, 7, run_day)
        fetches.append((fetch_id, ticker, "5d", interval, COLUMNS, extracted_at))
        metadata = {
            "bar_id": fetch_id,
            "fetch_id": fetch_id,
            "extracted_at": extracted_at,
        }
        delivered_bars.append(
            {"ticker": ticker, "bar_time": bar_time, **metadata, **values}
        )
    return {"price_fetches": fetches, "delivered_bars": delivered_bars}


def test_refetch_plan_selects_shortest_covering_period(spark, tmp_path):
    missing_dates = {
        "1d": date(2024, 9, 27),
        "5d": date(2024, 9, 23),
        "1mo": date(2024, 9, 20),
        "6mo": date(2024, 3, 29),
        "ytd": date(2024, 3, 19),
        "1y": date(2023, 12, 29),
    }
    prices = [
        make_bar(day + timedelta(n), 1.0, ticker)
        for ticker, day in missing_dates.items()
        for n in (-1, 1)
    ]
    instruments = [{"ticker": ticker, "exchange_code": "X"} for ticker in missing_dates]
    tables = {
        "raw_prices": prices,
        "instruments": instruments,
        "exchanges": WEEKDAY_EXCHANGE,
    }
    plan = run_job(spark, tmp_path, "refetch_plan", **tables)
    assert collect_rows(plan, "ticker", "fetch_period") == sorted(
        zip(missing_dates, missing_dates)
    )


def test_session_gaps_skip_weekends_and_holidays(spark, tmp_path):
    prices = [make_bar(july_date(day), 1.0) for day in (2, 6, 9, 10, 12, 15)]
    instruments = [{"ticker": "A", "exchange_code": "X"}]
    tables = {
        "raw_prices": prices,
        "instruments": instruments,
        "exchanges": WEEKDAY_EXCHANGE,
    }
    gaps = run_job(spark, tmp_path, "session_gaps", **tables)
    assert collect_rows(gaps) == [
        ("A", july_date(3), july_date(8), 3),
        ("A", july_date(11), july_date(11), 1),
    ]


def test_total_returns_include_corporate_actions_from_dropped_bars(spark, tmp_path):
    prices = [
        make_bar(july_date(1), 100.0),
        make_bar(july_date(2), None, stock_splits=2.0),
        make_bar(july_date(3), 51.0),
    ]
    prices += [
        make_bar(july_date(4), 50.0, high=-1.0, dividends=1.0),
        make_bar(july_date(5), 50.0),
    ]
    assert collect_rows(
        run_job(spark, tmp_path, "total_returns", raw_prices=prices)
    ) == [
        (july_date(3), "A", approx(-0.49), approx(0.02), approx(1.02)),
        (july_date(5), "A", approx(-1 / 51), approx(0), approx(1.02)),
    ]


def test_stale_overwrites_compare_only_versions_of_same_bar(spark, tmp_path):
    tables = deliveries(
        ("LATE", "2024-07-01", "1d", 3, {"close": 2.0}),
        ("LATE", "2024-07-01T00:00:00-04:00", "1d", 2, {"close": 1.0}),
        ("MIXED", "2024-07-01", "1d", 3, {"close": 2.0}),
        ("MIXED", "2024-07-01T11:00", "1h", 3, {"close": 3.0}),
        ("MIXED", "2024-07-01T10:00", "1h", 2, {"close": 1.0}),
        ("STORED", "2024-07-01", "1d", 2, {"close": 1.0}),
    )
    prices = [make_bar(july_date(1), 5.0, "STORED", extracted_at=datetime(2024, 7, 9))]
    stale_overwrites = run_job(
        spark, tmp_path, "stale_overwrites", raw_prices=prices, **tables
    )
    assert collect_rows(
        stale_overwrites, "ticker", "stored_bar_id", "freshest_bar_id", "freshest_close"
    ) == [
        ("LATE", 1, 0, 2.0),
        ("STORED", 5, None, 5.0),
    ]


def test_digest_page_header_counts_toward_line_limit_and_shows_total(spark, tmp_path):
    prices = [
        make_bar(date(2024, 9, 25 + n), float(n), f"T{t:03}")
        for t in range(107)
        for n in (1, 2)
    ]
    pages = collect_rows(
        run_job(spark, tmp_path, "anomaly_digest_pages", raw_prices=prices)
    )
    page_lines = [message.split("\n") for _, _, message in pages]
    assert list(map(len, page_lines)) == [50, 50, 10]
    assert page_lines[1][:2] == [
        "Price anomaly detected (107 event(s)), page 2 of 3:",
        "  T049 on 2024-09-27: 100.00% (close=2.00, prev=1.00)",
    ]


def test_payload_must_be_exactly_one_json_value(spark, tmp_path):
    valid_json = '{"observations":[{"date":"2024-01-01","value":"1"}]}'
    bodies = [
        f" {valid_json}\n",
        valid_json + ',"x":1',
        '{"error":1},"body":' + valid_json,
        f"{valid_json},{valid_json}",
    ]
    bodies += [
        valid_json + ',{"seal":"0"}]}',
        valid_json + '],"items":[' + valid_json,
        f"[{valid_json}]",
    ]
    payloads = [(n, "GDP", body, datetime(2024, 7, 1)) for n, body in enumerate(bodies)]
    verdicts = collect_rows(
        run_job(spark, tmp_path, "macro_payload_gate", macro_payloads=payloads)
    )
    assert [row[2] for row in verdicts] == ["ok"] + ["no_observations"] * 6


def test_returns_of_very_high_prices_are_rounded_once(spark, tmp_path):
    closes = {"BELOW": (200000.000001, 200000.001001), "HALF": (200000.0, 199999.999)}
    prices = [
        make_bar(july_date(1 + n), pair[n], ticker)
        for ticker, pair in closes.items()
        for n in (0, 1)
    ]
    returns = run_job(spark, tmp_path, "fct_daily_returns", raw_prices=prices)
    assert collect_rows(returns, "ticker", "daily_return") == [
        ("BELOW", 0.0),
        ("HALF", -1e-8),
    ]


def test_max_drawdown(spark, tmp_path):
    closes = [100.0, 120.0, 120.0, 90.0, 60.0, 110.0, 120.0, 130.0, 104.0]
    prices = [make_bar(july_date(day), close) for day, close in enumerate(closes, 1)]
    drawdown = run_job(spark, tmp_path, "max_drawdown", raw_prices=prices)
    assert collect_rows(drawdown) == [
        ("A", -0.5, july_date(2), july_date(5), july_date(7))
    ]


def test_dividend_yield_excludes_payments_after_365_days(spark, tmp_path):
    prices = [
        make_bar(date(2023, 7, 3), 50.0, dividends=1.0),
        make_bar(july_date(1), 40.0, dividends=0.5),
    ]
    yields = run_job(
        spark,
        tmp_path,
        "dividend_yield",
        raw_prices=[*prices, make_bar(july_date(2), 25.0)],
    )
    assert collect_rows(yields, "date", "payment_count", "yield_pct") == [
        (date(2023, 7, 3), 1, 2.0),
        (july_date(1), 2, 3.75),
        (july_date(2), 1, 2.0),
    ]


def test_resample_bars_across_month_boundary(spark, tmp_path):
    prices = [
        (july_date(30), "A", 10.0, 12.0, 9.0, 11.0, 100, 0.5),
        (july_date(31), "A", 11.0, 15.0, 10.0, 14.0, -1),
        (date(2024, 8, 1), "A", 14.0, 14.0, 8.0, 9.0, 300, 0.25),
    ]
    assert collect_rows(
        run_job(spark, tmp_path, "resample_bars", raw_prices=prices)
    ) == [
        ("A", "1mo", july_date(1), 10.0, 15.0, 9.0, 14.0, 100, 0.5, 2),
        ("A", "1mo", date(2024, 8, 1), 14.0, 14.0, 8.0, 9.0, 300, 0.25, 1),
        ("A", "1wk", july_date(29), 10.0, 15.0, 8.0, 9.0, 400, 0.75, 3),
    ]


def test_point_in_time_indicator_ignores_future_releases_and_revisions(spark, tmp_path):
    revision = '{"observations":[{"date":"2024-06-01","value":"2"}]}'
    tables = deliveries(
        *(("A", f"2024-07-0{day}", "1d", 9, {}) for day in (1, 3, 8))
    ) | {
        "instruments": [{"ticker": "A", "series_id": "GDP"}],
        "raw_macro": [(date(2024, 6, 1), "GDP", "output", 1.0, datetime(2024, 7, 2))],
        "macro_payloads": [(1, "GDP", revision, datetime(2024, 7, 5))],
    }
    indicator = run_job(spark, tmp_path, "point_in_time_indicator", **tables)
    assert collect_rows(indicator, "date", "value") == [
        (july_date(1), None),
        (july_date(3), 1.0),
        (july_date(8), 2.0),
    ]


def test_missed_corporate_actions(spark, tmp_path):
    tables = deliveries(
        ("A", "2024-07-01", "1d", 2, {"stock_splits": 2.0}),
        ("A", "2024-07-01", "1d", 3, {"stock_splits": 2.0, "dividends": 0.5}),
        ("A", "2024-07-01T10:00", "1h", 4, {"stock_splits": 0.0, "dividends": 0.0}),
    )
    missed_actions = run_job(spark, tmp_path, "missed_corporate_actions", **tables)
    assert collect_rows(missed_actions) == [
        (july_date(1), "A", "dividends", 0.0, 0.5, 1)
    ]


def test_macro_sensitivity_recovers_known_coefficients(spark, tmp_path):
    market_close = 1e5
    ticker_close = 1e5
    yield_level = 4.0
    prices = []
    yields = []
    for offset in range(60):
        day = july_date(1) + timedelta(offset)
        market_return = (offset % 3 - 1) / 100
        yield_change = (offset % 5 - 2) / 10
        market_close = market_close * (1 + market_return)
        yield_level = yield_level + yield_change
        ticker_close *= 1 + 2 * market_return - 0.05 * yield_change
        prices += [
            make_bar(day, market_close, "MAININDEX"),
            make_bar(day, ticker_close),
        ]
        yields.append((day, "DGS10", "yield", yield_level))
    fit = run_job(
        spark, tmp_path, "macro_sensitivity", raw_prices=prices, raw_macro=yields
    )
    assert collect_rows(fit)[0] == (
        "A",
        58,
        approx(0, abs=1e-8),
        approx(2),
        approx(-0.05),
    )


@pytest.mark.parametrize("decay", [0.5, 1e-40])
def test_ewma_volatility_matches_recurrence_across_blocks(spark, tmp_path, decay):
    closes = [100.0, 110.0, 110.0, 110.0, 110.0, 110.0, 55.0, 55.0]
    prices = [make_bar(july_date(day), close) for day, close in enumerate(closes, 1)]
    variances = [0.01 * decay**lag for lag in range(5)]
    variances += [
        (decay * variances[-1] + (1 - decay) * 0.25) * decay**lag for lag in range(2)
    ]
    actual = collect_rows(
        run_job(spark, tmp_path, "ewma_volatility", {"decay": decay}, raw_prices=prices)
    )
    expected = [100 * math.sqrt(252 * variance) for variance in variances]
    assert [row[-1] for row in actual] == approx(expected, abs=0, rel=1e-9)


def test_macro_growth_rates_forward_fill_missing_months(spark, tmp_path):
    values = {
        date(2023, 1, 1): 100.0,
        date(2023, 1, 20): 200.0,
        date(2024, 2, 1): 210.0,
    }
    observations = [(day, "CPI", "prices", value) for day, value in values.items()]
    first_month, *filled_months, last_month = collect_rows(
        run_job(spark, tmp_path, "macro_growth_rates", raw_macro=observations)
    )
    assert first_month == ("CPI", date(2023, 1, 1), 2, 150.0, 200.0, None, None)
    assert len(filled_months) == 12 and filled_months[-1] == (
        "CPI",
        date(2024, 1, 1),
        0,
        None,
        200.0,
        0,
        0,
    )
    assert last_month == ("CPI", date(2024, 2, 1), 1, 210.0, 210.0, 10.0, 5.0)


def test_nightly_health_report(spark, tmp_path):
    closes = [
        ("A", 1.0),
        ("A", 0.0),
        ("B", 0.0),
        ("B", 1.0),
        ("C", 0.0),
        ("UNTRACKED", 1.0),
    ]
    failed_attempts = [("load", 1), ("load", 4), ("check", 2)]
    tables = deliveries(
        *((ticker, "2024-07-01", "1d", 2, {"close": close}) for ticker, close in closes)
    ) | {
        "instruments": [(ticker,) for ticker in "ABCDE"],
        "macro_series": [("GDP", "output")],
        "macro_payloads": [(1, "GDP", "<html>", datetime(2024, 7, 2))],
        "task_failures": [
            (n, "d", task, "r", n, datetime(2024, 7, 3)) for task, n in failed_attempts
        ],
    }
    assert collect_rows(
        run_job(spark, tmp_path, "nightly_health_report", **tables)
    ) == [
        (july_date(2), 1, 1, 1, 2, 0, 1, 0, 0),
        (july_date(3), 0, 0, 0, 5, 0, 0, 1, 1),
    ]
