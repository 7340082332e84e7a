"""Test that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from barloom.models import sketches
from barloom.plans import estimates
from barloom.plans.statements import load_statement
from tests.support import collect_rows, run_sql

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_return_quantiles(spark, folders, tables):
    data_dir = folders[tables]
    sql = f"""
        SELECT coalesce(asset_class, 'unknown') AS class, date_trunc('month', date)::DATE AS month,
               list(daily_return ORDER BY daily_return) AS returns
        FROM ({load_statement("usable_returns")}) LEFT JOIN instruments USING (ticker) GROUP BY ALL"""
    groups = {
        (asset_class, month): returns
        for asset_class, month, returns in collect_rows(run_sql(data_dir, sql))
    }
    actual = collect_rows(estimates.return_quantiles_approx(spark, data_dir))
    assert [row[:2] for row in actual] == list(groups)
    for asset_class, month, count, *quantiles in actual:
        returns = groups[asset_class, month]
        assert count == len(returns) and quantiles == sorted(quantiles)
        for probability, quantile in zip([0.01, 0.05, 0.5, 0.95, 0.99], quantiles):
            min_rank = max(math.floor((probability - 0.001) * count), 1)
            max_rank = min(math.ceil((probability + 0.001) * count + 1), count)
            assert returns[min_rank - 1] <= quantile <= returns[max_rank - 1]


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_distinct_keys(spark, folders, tables):
    data_dir = folders[tables]
    sql = f"""
        SELECT b.extracted_at::DATE AS run_date, date, b.ticker, count(*) AS copies
        FROM delivered_bars JOIN ({load_statement("dated_bars")}) b USING (bar_id)
        WHERE date IS NOT NULL GROUP BY ALL"""
    runs = run_sql(data_dir, sql).to_pandas().groupby("run_date")
    actual = collect_rows(estimates.distinct_keys_approx(spark, data_dir))
    seen_keys = set()
    for (run_date, keys), row in zip(runs, actual, strict=True):
        seen_keys.update(zip(keys.date, keys.ticker))
        assert row[:2] == (run_date, keys.copies.sum())
        assert row[2:] == pytest.approx(
            (keys.ticker.nunique(), len(keys), len(seen_keys)), rel=0.05, abs=2
        )


def assert_heavy_hitters(actual, exact_counts):
    assert len({row[:2] for row in actual}) == len(actual) > 0
    for run_date, ticker, estimate, total in actual:
        assert total == exact_counts[run_date].total()
        assert exact_counts[run_date][ticker] >= 0.009 * total
        assert abs(estimate - exact_counts[run_date][ticker]) <= 0.001 * total
    for run_date, ticker_counts in exact_counts.items():
        threshold = 0.01 * ticker_counts.total()
        assert {
            (run_date, ticker)
            for ticker in ticker_counts
            if ticker_counts[ticker] > threshold
        } <= {row[:2] for row in actual}


def count_tickers_by_run_date(rows):
    counts = defaultdict(Counter)
    for run_date, ticker, count in rows:
        counts[run_date][ticker] = count
    return counts


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_heavy_tickers(spark, folders, tables):
    data_dir = folders[tables]
    sql = "SELECT extracted_at::DATE, ticker, count(*) FROM delivered_bars GROUP BY ALL"
    assert_heavy_hitters(
        collect_rows(estimates.heavy_tickers_approx(spark, data_dir)),
        count_tickers_by_run_date(collect_rows(run_sql(data_dir, sql))),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ticker_expr = """CASE WHEN id % 3 = 0 THEN 'FLOOD' WHEN id < 3060 THEN 'ABOVE'
                     WHEN id > 197350 THEN 'BELOW' ELSE string(id) END"""
    bars = spark.range(200_000).selectExpr(
        f"{ticker_expr} AS ticker", "TIMESTAMP_NTZ '2024-10-01' AS extracted_at"
    )
    exact_counts = (
        bars.selectExpr("date(extracted_at) AS run_date", "ticker")
        .groupBy("run_date", "ticker")
        .count()
    )
    assert_heavy_hitters(
        collect_rows(sketches.find_heavy_hitters(bars)),
        count_tickers_by_run_date(collect_rows(exact_counts)),
    )
