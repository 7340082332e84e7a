"""Small synthetic input tables with a high rate of edge cases and data quality issues."""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from barloom.defaults import MACRO_SERIES

LONG_TICKER = "AVERYLONGTICKERNAME1"
TICKERS = [
    "MAININDEX",
    "MAINCOIN-USD",
    "ALFA",
    "BRAVO",
    "FLAT",
    "STEADY",
    "TINY",
    "TWIN",
    "YOUNG",
    "ÉCLAIR",
    "A/B=C",
    LONG_TICKER,
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    fetches, bars = _make_deliveries(rng)
    return {
        "raw_prices": _make_stored_prices(rng),
        "price_fetches": fetches,
        "delivered_bars": bars,
        "history_files": _make_history_files(),
        "raw_macro": _make_stored_macro(rng),
        "macro_payloads": _make_payloads(rng),
        "macro_series": [*MACRO_SERIES.items(), ("SILENT", "never_delivered")],
        "instruments": [
            {
                "ticker": ticker,
                "asset_class": rng.choice(["equity", "crypto", None]),
                "sector": rng.choice(["energy", "all", "unknown", None]),
                "exchange_code": (
                    "COIN"
                    if "COIN" in ticker
                    else rng.choice(["WEST"] * 4 + ["GONE", None])
                ),
                "series_id": rng.choice(
                    ["DGS10", "DGS10", "GDP", "SILENT", "EXTRA", None]
                ),
            }
            for ticker in [*TICKERS[:-1], "UNPRICED"]
        ],
        "exchanges": [
            ("WEST", False, [date(2024, 7, 4), date(2024, 9, 2)]),
            ("COIN", True, []),
        ],
        "watchlists": [
            *(
                (1, ticker)
                for ticker in ["MAININDEX", "ALFA", "BRAVO", "ALFA", None, "alfa"]
            ),
            *(
                (2, ticker)
                for ticker in ["BRAVO", "ALFA", "MAINCOIN-USD", "TINY", "FLAT"]
            ),
            *(
                (3, ticker)
                for ticker in ["TWIN", "ÉCLAIR", "MAININDEX", "NOWHERE", LONG_TICKER]
            ),
            (4, "BRAVO"),
            (5, None),
        ],
        "landing_manifest": [
            (
                date(2024, 9, day),
                ticker,
                rng.choice(["prices/key", "prices/key", " ", "", None]),
            )
            for day in (24, 25, 26)
            for ticker in rng.choices([*TICKERS, "DROPPED"], k=18)
        ],
        "task_failures": [
            (
                index,
                "load",
                "fetch",
                f"run_{index}",
                1 + index % 6,
                datetime(2024, 9, 1 + index % 3),
                error,
            )
            for index, error in enumerate(
                [None, "", 'said "no"\\\t100%s', "zwei\nZeilen ü 📉", "timeout"] * 4
            )
            for _ in range(1 + index % 2)
        ],
        "bar_labels": [
            {
                "label_id": label_id,
                "date": date(2024, 3, 20) + timedelta(days=3 * label_id),
                "ticker": rng.choice([*TICKERS, "UNPRICED"]),
                "cause": rng.choice(["market", "market", "split", None]),
                **_make_bar(rng, rng.uniform(1, 300), 0.3),
            }
            for label_id in range(60)
        ],
    }


def _make_bar(rng: random.Random, close: float, invalid_rate: float) -> dict:
    bar = {
        "open": close * 0.99,
        "high": close * 1.02,
        "low": close * 0.97,
        "close": close,
        "volume": rng.choice([100, 200, 300, 0, -1, None]),
        "dividends": rng.choice([0.0] * 12 + [0.25, 0.1234565, -0.1, None, math.nan]),
        "stock_splits": rng.choice([0.0] * 60 + [2.0, 0.5, None, math.inf]),
    }
    if rng.random() < invalid_rate:
        bar[rng.choice(["open", "high", "low", "close"])] = rng.choice(
            EDGE_CASE_NUMBERS
        )
    return bar


def _make_stored_prices(rng: random.Random) -> list[dict]:
    days = [date(2024, 4, 1) + timedelta(days=offset) for offset in range(181)]
    days = [date(2023, 9, 28), date(2023, 9, 29), *days, date(2025, 1, 2)]
    market_returns = {
        day: 0 if day.month in (5, 6) else rng.gauss(0, 0.02) for day in days
    }
    rows = {}
    for ticker in TICKERS:
        price = rng.uniform(20, 200)
        trading_days = [
            day
            for day in days
            if day.weekday() < 5 or "COIN" in ticker or rng.random() < 0.03
        ]
        for day_index, day in enumerate(
            trading_days[-12:] if ticker == "YOUNG" else trading_days
        ):
            ticker_returns = {
                "MAININDEX": market_returns[day],
                "TWIN": market_returns[day] + rng.gauss(0, 0.0005),
                "FLAT": 0 if day.month > 6 else rng.gauss(0, 0.01),
                "STEADY": 0.001,
            }
            price *= 1 + ticker_returns.get(
                ticker, market_returns[day] + rng.gauss(0, 0.05)
            )
            if rng.random() < 0.03:
                continue
            ticker_variants = [ticker]
            if ticker in ("ALFA", "BRAVO", LONG_TICKER) and (
                day_index == 0 or day.day == 16 or rng.random() < 0.02
            ):
                ticker_variants += [
                    ticker.lower(),
                    ticker + (" " if len(ticker) < 20 else "X"),
                    ticker + "\t",
                ]
            for variant in ticker_variants:
                close = round(
                    price * (1 if variant == ticker else rng.choice([1, 1, 1.5])), 7
                )
                if ticker == "TINY" and day.day in (5, 6, 7):
                    close = 3e-7
                extracted_at = rng.choice(
                    [None, datetime.combine(day, time(1, 0, 0, rng.randrange(10**6)))]
                )
                bar = _make_bar(
                    rng, close, 0 if ticker in ("TWIN", "MAININDEX") else 0.04
                )
                rows[day, variant] = {
                    "date": day,
                    "ticker": variant,
                    "extracted_at": extracted_at,
                    **bar,
                }
    return rng.sample(list(rows.values()), len(rows))


def _make_deliveries(rng: random.Random) -> tuple[list[dict], list[dict]]:
    header = ["Date", "Open", "High", "Low", "Close", "Volume"]
    invalid_times = [
        None,
        "",
        "NaT",
        "2024-02-30",
        "2024-10-1T00:00",
        "2024",
        " 2024-10-01",
        "10/01/2024",
    ]
    run_dates = [
        date(2024, 10, 1),
        date(2024, 10, 31),
        date(2024, 11, 3),
        date(2024, 12, 7),
    ]
    fetches, bars = [], []
    for fetch_id in range(-5, 230):
        ticker = rng.choice(
            [*TICKERS, *["MAINCOIN-USD"] * 5, "alfa", "NEW", LONG_TICKER + "X"]
        )
        run_date = rng.choice(run_dates)
        extracted_at = datetime.combine(
            run_date, time(rng.randrange(4), rng.randrange(60))
        )
        interval = rng.choice(["1d"] * 6 + ["1h", "15m", "5m"])
        columns = rng.choice(
            [header] * 20
            + [
                None,
                [],
                header[:-1],
                [*header, None],
                [name.lower() for name in header],
            ]
        )
        if rng.random() > 0.03:
            fetches.append(
                {
                    "fetch_id": fetch_id,
                    "ticker": ticker,
                    "fetch_period": "5d",
                    "bar_interval": interval,
                    "column_names": columns,
                    "extracted_at": extracted_at,
                }
            )
        if interval == "1d":
            end_date = run_date - timedelta(
                days=rng.choice([0, 1, 1, 1, 1, 1, 1, 20, 130])
            )
            suffix = rng.choice(["T00:00:00+09:00", " 00:00:00-04:00", ""])
            bar_times = [
                f"{end_date - timedelta(days=days_back)}{suffix}"
                for days_back in range(rng.choice([0, 5, 5, 5, 5, 22]))
            ]
        else:
            times_of_day = [
                "T09:30",
                "T09:45",
                "T10:00",
                "T23:45",
                " 09:30",
                "T24:00",
                "T9:30:",
            ]
            bar_times = [
                f"{run_date}{hh_mm}:00-05:00"
                for hh_mm in rng.choices(times_of_day, k=6)
            ]
        for bar_time in bar_times:
            bars.append(
                {
                    "bar_id": len(bars) - 20,
                    "fetch_id": fetch_id,
                    "ticker": ticker if rng.random() > 0.02 else "MAINCOIN-USD",
                    "bar_time": (
                        bar_time if rng.random() > 0.015 else rng.choice(invalid_times)
                    ),
                    "extracted_at": extracted_at - timedelta(days=rng.random() < 0.01),
                    **_make_bar(
                        rng, rng.choice([100.0, 100.0, 100.0, 104.25, 125.675]), 0.06
                    ),
                    "volume": rng.choice([500] * 8 + [-1, None]),
                }
            )
    bars += rng.choices(bars, k=150)
    return fetches, rng.sample(bars, len(bars))


def _make_history_files() -> list[tuple]:
    header = "Date,Open,High,Low,Close,Volume"
    contents = [
        f"{header}\n2024-01-02 00:00:00+09:00,1,2,0.5,1.5,10\n\n2024-01-02,.5,2e0,+0.5,1.,-1\n",
        f"\r\n{header},Dividends,Stock Splits\r\n2024-01-03,null,NaN,,1.5,1.5,0.25,x\r\n",
        "Volume,Close,Close,Low,High,Open,Datetime,Extra\n7,3,-9,1d,1e999, 1,2024-01-04T09:30,x",
        f"Datetime,{header}\nNaT,2024-01-05,1,2,1,Infinity,99999999999999999999",
        f"{header}\n2024-01-02,1,2,1,1,1\n2024-01-03,1,2",
        f"{header}\n2024-01-02,1,2,1,1,1,",
        f"{header}\n2024-13-02,1,2,1,1,1",
        f"{header}\n2024-01-02,1,1,2,1,1",
        f"{header}\n2024-01-02,1,2,1,0,1",
        "Date,Open,High,Low,close,Volume\n2024-01-02,1,2,1,1,1",
        "Open,High,Low,Close,Volume\n1,2,1,1,1",
        header,
        "\n\n",
        "",
        None,
    ]
    tickers = ["ALFA"] * len(contents) + ["TWIN", "TWIN", LONG_TICKER + "X"]
    csv_template = (
        header + ",Dividends\n2024-04-02,1,2,1,{0},1,{0}\n2024-03-01,1,2,1,{0},1,{0}"
    )
    contents += map(csv_template.format, (1, 2, 3))
    return [
        (i, tickers[i], text, datetime(2024, 10, 1)) for i, text in enumerate(contents)
    ]


def _make_stored_macro(rng: random.Random) -> list[tuple]:
    rows = []
    for series_id in [*MACRO_SERIES, "EXTRA", "dgs10", "GDP "]:
        step = 2 if series_id in ("DGS10", "T10Y2Y") else 37
        for offset in range(rng.randrange(20), 170, step):
            day = date(2024, 4, 6) + timedelta(days=offset)
            value = rng.choice([round(rng.gauss(0, 2), 7)] * 20 + EDGE_CASE_NUMBERS)
            extracted_at = rng.choice(
                [None, datetime(2024, 9, 28, 1), datetime(2024, 6, 1, 1)]
            )
            rows.append(
                (day, series_id, rng.choice(["old_name", None]), value, extracted_at)
            )
    return rows


def _make_payloads(rng: random.Random) -> list[tuple]:
    days = [
        "2019-12-31",
        "2024-06-01",
        "2024-09-21",
        "2024-10-01",
        "2024-10-30",
        "2024-11-20",
    ]

    def make_json(*extra_observations: object) -> str:
        observations = [
            {
                "date": day,
                "value": rng.choice(["1.5", "1.50", "-2", "+.5e1", "0", "."]),
                "vintage": 1,
            }
            for day in rng.choices(days, k=6)
        ]
        return json.dumps(
            {"count": 6, "observations": [*observations, *extra_observations]},
            indent=rng.choice([None, 1]),
        )

    payloads = [make_json() for _ in range(50)]
    payloads += [
        make_json({"date": "2024-01-01", "value": invalid_value})
        for invalid_value in ["1,5", " 1", "1\n", "NaN", "1e999", "1d", "", None]
    ]
    payloads += [
        make_json({"date": invalid_date, "value": "1"})
        for invalid_date in ["2024-1-1", "2024-02-30", "2024-01-01T00", None]
    ]
    payloads += [
        make_json({"date": "unknown", "value": "."}),
        make_json(7),
        make_json(None),
        make_json([1]),
        make_json({}),
    ]
    payloads += [
        make_json()[:-1],
        make_json()[:40],
        make_json() + " trailing",
        make_json() + "}",
        f"[{make_json()}]",
    ]
    payloads += [
        make_json().replace('"', "'"),
        None,
        "",
        "null",
        "<html>",
        '{"error":1}',
        '{"observations":[]}',
    ]
    payloads += [
        '{"observations":null}',
        '{"observations":"[]"}',
        '{"observations":{"date":"2024-01-01","value":"1"}}',
    ]
    payloads += ['{"observations":[{"date":"2024-01-01","value":"."}]}']
    return [
        (
            index - 3,
            rng.choice([*MACRO_SERIES, "EXTRA"]),
            payload,
            datetime(2024, *rng.choice([(10, 1), (10, 31), (11, 3)]), rng.randrange(2)),
        )
        for index, payload in enumerate(rng.sample(payloads, len(payloads)))
    ]
