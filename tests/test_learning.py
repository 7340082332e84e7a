"""Test fitted models for holdout accuracy, look-ahead bias and agreement with brute force."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from barloom.models import learning
from barloom.plans import risk
from tests.support import (
    add_file,
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    run_statement,
)

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def returns(large_dir):
    return (
        run_statement(large_dir, "usable_returns")
        .to_pandas()
        .sort_values(["ticker", "date"])
    )


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def copy_with_modified_prices_after(data_dir, cutoff_date, output_dir):
    close_expr = (
        f"if(date > DATE '{cutoff_date}', close * (1 + dayofmonth(date) % 3), close)"
    )
    sql = f"SELECT * REPLACE ({close_expr} AS close) FROM raw_prices"
    add_file(output_dir, "raw_prices", run_sql(data_dir, sql))
    return str(output_dir)


def test_volatility_forecast_outperforms_median_baseline(spark, large_dir, returns):
    forecasts = (
        risk.volatility_forecast(spark, large_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    train_counts = returns[returns.date <= date(2024, 8, 30)].groupby("ticker").size()
    assert forecasts.train_count.to_dict() == train_counts[train_counts >= 30].to_dict()
    assert forecasts.forecast_pct.between(0, math.inf, inclusive="neither").all()

    holdout = (
        returns[returns.date.between(date(2024, 8, 31), date(2024, 9, 28))]
        .groupby("ticker")
        .daily_return
    )
    realized_vol = (holdout.std() * math.sqrt(252) * 100)[holdout.size() >= 15]
    realized_vol = realized_vol[
        (realized_vol > 0) & realized_vol.index.isin(forecasts.index)
    ]
    error = (
        np.log(forecasts.forecast_pct[realized_vol.index] / realized_vol).abs().median()
    )
    assert len(realized_vol) > 500
    assert error <= 0.9 * np.log(realized_vol.median() / realized_vol).abs().median()


def test_volatility_forecast_ignores_future_prices(spark, sample_dir, tmp_path):
    modified_dir = copy_with_modified_prices_after(
        sample_dir, date(2024, 8, 30), tmp_path
    )
    before, after = (
        collect_rows(
            risk.volatility_forecast(spark, data_dir), "ticker", "forecast_pct"
        )
        for data_dir in (sample_dir, modified_dir)
    )
    assert dict(after) == pytest.approx(dict(before), rel=1e-9)


def test_large_move_risk_auc_and_calibration(spark, large_dir, returns):
    predictions = (
        risk.large_move_risk(spark, large_dir)
        .toPandas()
        .sort_values(["ticker", "date"])
    )
    holdout = returns[
        (returns.groupby("ticker").cumcount() >= 30)
        & (returns.date > date(2024, 6, 30))
    ]
    assert list(
        zip(predictions.ticker, predictions.date, predictions.is_large)
    ) == list(zip(holdout.ticker, holdout.date, holdout.daily_return.abs() > 0.1))
    assert predictions.probability.between(0, 1).all()
    assert area_under_curve(predictions.probability, predictions.is_large) >= 0.75
    assert 0.5 <= predictions.probability.mean() / predictions.is_large.mean() <= 2


def test_large_move_risk_ignores_target_date_prices(spark, sample_dir, tmp_path):
    modified_dir = copy_with_modified_prices_after(
        sample_dir, date(2024, 7, 31), tmp_path
    )
    before, after = (
        collect_rows(
            risk.large_move_risk(spark, data_dir).where("date = '2024-08-01'"),
            "ticker",
            "probability",
        )
        for data_dir in (sample_dir, modified_dir)
    )
    assert before and dict(after) == pytest.approx(dict(before), rel=1e-9)


def test_risk_segments_converge_to_compact_clusters(spark, large_dir, returns):
    actual = (
        risk.ticker_risk_segments(spark, large_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    by_ticker = returns.assign(
        move=returns.daily_return.abs(),
        jump=returns.daily_return.abs() > 0.1,
        volume=returns.volume.where(returns.volume >= 0),
    ).groupby("ticker")
    expected = np.column_stack(
        [
            np.log(0.001 + by_ticker.move.median()),
            np.log1p(by_ticker.volume.mean().fillna(0)),
            by_ticker.jump.mean(),
        ]
    )[by_ticker.size() >= 30]
    np.testing.assert_allclose(actual.drop(columns="segment"), expected, rtol=1e-9)

    points = (expected - expected.mean(axis=0)) / expected.std(axis=0)
    assert set(actual.segment) == set(range(5))
    centroids = np.array(
        [points[actual.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), actual.segment]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.99
    assert assigned_sq_distances.sum() <= 0.6 * (points**2).sum()


def reference_garch_recursion(history, alpha, beta):
    """Return the GARCH(1,1) loss and one-step variance forecast; alpha and beta may be arrays."""
    long_run_variance = variance = np.mean(history**2)
    loss = 0
    for value in history:
        loss = loss + np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return loss / len(history), variance


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_garch_loss_is_no_worse_than_grid_search(spark, folders, tables):
    data_dir = folders[tables]
    returns_pdf = (
        run_statement(data_dir, "usable_returns").to_pandas().sort_values("date")
    )
    histories = {
        ticker: group.to_numpy()
        for ticker, group in returns_pdf.groupby("ticker").daily_return
    }
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T * 0.05
    actual = collect_rows(risk.garch_volatility(spark, data_dir))
    assert [row[0] for row in actual] == [
        ticker
        for ticker, history in histories.items()
        if len(history) >= 100 and history.any()
    ]
    for ticker, count, alpha, beta, loss, forecast in actual:
        expected_loss, variance = reference_garch_recursion(
            histories[ticker], alpha, beta
        )
        assert count == len(histories[ticker])
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert (loss, forecast) == pytest.approx(
            (expected_loss, math.sqrt(252 * variance) * 100), rel=1e-8
        )
        assert (
            loss <= reference_garch_recursion(histories[ticker], *grid)[0].min() + 1e-9
        )


def test_forecast_stays_near_baseline_with_few_training_examples(spark):
    days = [date(2024, 8, 30) - timedelta(days=offset) for offset in range(90)]
    rows = [(day, "A", 0.01 * (-1) ** i) for i, day in enumerate(days)]
    baseline = 1.25 * 0.0101 * math.sqrt(252) * 100
    forecasts = [
        learning.forecast_volatility(
            make_df(
                spark, "date DATE, ticker STRING, daily_return DOUBLE", rows[:count]
            ),
            days[0],
        ).first()[-1]
        for count in (30, 90)
    ]
    # With no training examples, the forecast equals the heuristic baseline. The longer history
    # yields one example, which is enough to adjust it.
    assert (
        forecasts[0] == pytest.approx(baseline)
        and baseline / 1.25 < forecasts[1] < 0.95 * baseline
    )


def test_bad_bar_scores_outperform_move_size_baseline_on_holdout(spark, large_dir):
    scores = risk.bad_bar_scores(spark, large_dir).toArrow()
    assert_same_rows(
        scores.drop_columns("error_probability"),
        run_statement(large_dir, "large_bar_moves"),
    )
    labels_sql = (
        "SELECT 'reviewed' AS origin, label_id AS row_id, cause FROM bar_labels"
    )
    labelled = scores.to_pandas().merge(
        run_sql(large_dir, labels_sql).to_pandas().dropna()
    )
    holdout = labelled[labelled.date > date(2024, 6, 30)]
    is_error = holdout.cause != "market"
    baseline_auc = area_under_curve(holdout.price_move.abs(), is_error)
    assert min(is_error.sum(), (~is_error).sum()) >= 100
    assert area_under_curve(holdout.error_probability, is_error) >= max(
        0.95, baseline_auc + 0.15
    )


def test_bad_bar_scores_ignore_future_prices_and_labels(spark, sample_dir, tmp_path):
    modified_dir = copy_with_modified_prices_after(
        sample_dir, date(2024, 8, 31), tmp_path
    )
    labels_sql = "SELECT * REPLACE (if(date > '2024-06-30', 'market', cause) AS cause) FROM bar_labels"
    add_file(modified_dir, "bar_labels", run_sql(sample_dir, labels_sql))
    for table_name in ("price_fetches", "delivered_bars"):
        add_file(modified_dir, table_name, run_sql(sample_dir, f"FROM {table_name}"))
    before, after = (
        risk.bad_bar_scores(spark, data_dir).where("date <= '2024-08-31'")
        for data_dir in (sample_dir, modified_dir)
    )
    assert_same_rows(after, before)
