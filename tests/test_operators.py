"""Test relational operators against brute-force results, with low limits to split hot keys."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from barloom.operators import incremental
from barloom.operators.asof import (
    asof_join,
    forward_fill_daily,
    linked_asof_join,
    with_series_values,
)
from barloom.operators.ranking import exact_medians, with_global_row_number, rank_values
from barloom.operators.rolling import rolling_correlation, rolling_deviation
from barloom.operators.skew import fan_out_join, lookup_join
from barloom.operators.upsert import keep_latest
from barloom.operators.versions import value_versions
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

START_DATE = date(2023, 12, 20)


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def lookups(rng):
    """Return facts dated before, between and long after sparse and dense observations."""
    observations = [
        (key, START_DATE + timedelta(days=offset), rng.random())
        for key, count in (("dense", 150), ("sparse", 3))
        for offset in rng.sample(range(30, 230), count)
    ]
    facts = [
        (
            fact_id,
            rng.choice(["dense", "sparse", "absent", None]),
            START_DATE + timedelta(days=rng.randrange(400)),
        )
        for fact_id in range(400)
    ]
    return [*facts, (400, "sparse", date(9999, 12, 31))], observations


def get_latest_observation_as_of(observations, key, as_of_date):
    return max(
        ((d, v) for k, d, v in observations if k == key and d <= as_of_date),
        default=(None, None),
    )


def test_asof_join(spark, lookups):
    facts, observations = lookups
    joined_df = asof_join(
        make_df(spark, "id INT, series_id STRING, date DATE", facts),
        make_df(spark, "series_id STRING, date DATE, value DOUBLE", observations),
        ["series_id"],
    )
    assert collect_rows(joined_df) == [
        (*fact, *get_latest_observation_as_of(observations, *fact[1:]))
        for fact in facts
    ]


def test_linked_asof_join_handles_skewed_series(spark, lookups):
    facts, observations = lookups
    facts_df = make_df(spark, "ticker INT, series_id STRING, date DATE", facts)
    joined_df = linked_asof_join(
        facts_df.drop("series_id"),
        facts_df.drop("date").filter("series_id IS NOT NULL OR ticker % 2 = 0"),
        make_df(spark, "series_id STRING, date DATE, value DOUBLE", observations),
        slice_tickers=10,
    )
    actual = collect_rows(joined_df, *facts_df.columns, "observation_date", "value")
    assert actual == [
        (*fact, *get_latest_observation_as_of(observations, *fact[1:]))
        for fact in facts
    ]


def test_far_future_observation_does_not_extend_forward_fill(spark):
    observations = [("s", START_DATE, 1.0), ("s", date(9999, 12, 31), 2.0)]
    filled_df = forward_fill_daily(
        make_df(spark, "series_id STRING, date DATE, value DOUBLE", observations),
        {"s": "level"},
        make_df(spark, "date DATE", [(START_DATE,), (date(2024, 5, 1),)] * 2),
    )
    assert collect_rows(filled_df) == [(START_DATE, 1.0), (date(2024, 5, 1), 1.0)]


def test_with_series_values(spark, lookups):
    facts, observations = lookups
    series_columns = {"dense": "a", "sparse": "b", "absent": "c"}
    joined_df = with_series_values(
        make_df(spark, "id INT, other STRING, date DATE", facts),
        make_df(spark, "series_id STRING, date DATE, value DOUBLE", observations),
        series_columns,
    )
    assert collect_rows(joined_df) == [
        (
            *fact,
            *(
                get_latest_observation_as_of(observations, key, fact[2])[1]
                for key in series_columns
            ),
        )
        for fact in facts
    ]


def test_keep_latest_overwrites_with_nulls_and_preserves_insert_only_columns(spark):
    rows = [
        ("k", 2, None, "b"),
        ("k", 1, 5.0, None),
        ("k", 2, None, "b"),
        ("j", -7, 1.0, "c"),
    ]
    latest_df = keep_latest(
        make_df(spark, "key STRING, n INT, x DOUBLE, y STRING", rows),
        ["key"],
        "n",
        ["y"],
    )
    assert collect_rows(latest_df) == [("j", -7, 1.0, "c"), ("k", 2, None, None)]


def test_fan_out_join_matches_inner_join_and_spreads_hot_key_across_partitions(
    spark, rng
):
    keys = ["hot"] * 5 + ["a", "b", "unmatched", None]
    requests_df = make_df(
        spark,
        "key STRING, request INT",
        [(rng.choice(keys), n // 2) for n in range(600)],
    )
    records_df = make_df(
        spark,
        "key STRING, row INT",
        [(key, n) for key in ("hot", "a", "b", None) for n in range(5)],
    )
    joined_df = fan_out_join(
        requests_df, records_df, "key", slice_size=10, max_slices=20
    ).select("key", "request", "row")
    assert_same_rows(joined_df, requests_df.join(records_df, "key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        key_partitions = collect_rows(joined_df.select("key", F.spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 2
    )


def test_value_ranks_and_median(spark, rng):
    def generate_value():
        return rng.choice(
            [
                0.0,
                0.0,
                1e-9,
                -1e12,
                round(rng.gauss(0, 0.02), 3),
                rng.lognormvariate(0, 5),
            ]
        )

    groups = {
        name: [generate_value() for _ in range(size)]
        for name, size in {"a": 1, "b": 2, "c": 301, "d": 400}.items()
    }
    df = make_df(
        spark, "g STRING, x DOUBLE", [(g, x) for g, xs in groups.items() for x in xs]
    )
    ranks_df = rank_values(df, ["g"], "x")
    assert collect_rows(ranks_df) == sorted(
        (g, x, xs.count(x), sum(y < x for y in xs), len(xs))
        for g, xs in groups.items()
        for x in set(xs)
    )
    medians_df = exact_medians(df, ["g"], "x", "median")
    assert dict(collect_rows(medians_df)) == {
        g: statistics.median(xs) for g, xs in groups.items()
    }


def test_global_row_number_across_partitions(spark, rng):
    values = rng.sample(range(10_000), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            make_df(spark, "x INT", [(x,) for x in values]), [F.desc("x")], "n"
        )
    assert collect_rows(numbered_df, "n", "x") == list(
        enumerate(sorted(values, reverse=True), 1)
    )


@pytest.mark.parametrize("block_rows", [3, 25, 10_000])
def test_value_versions(spark, rng, block_rows):
    rows = [
        (
            rng.choice(["hot"] * 8 + ["a", "b"]),
            sequence,
            rng.choice([1.0] * 6 + [2.0, None]),
        )
        for sequence in rng.sample(range(-1000, 1000), 300)
    ]
    rows += rng.choices(rows, k=50) + [("copies", 5, None)] * 40
    histories = defaultdict(list)
    for key, sequence, x in sorted(set(rows), key=lambda row: row[:2]):
        if not histories[key] or histories[key][-1][1] != x:
            histories[key].append((sequence, x))
    expected = []
    for key, history in histories.items():
        padded = [(None, None), *history, (None, None)]
        expected += [
            (key, n, *padded[n], padded[n - 1][1], padded[n + 1][0])
            for n in range(1, len(history) + 1)
        ]

    versions_df = value_versions(
        make_df(spark, "key STRING, n BIGINT, x DOUBLE", rows),
        ["key"],
        "n",
        ["x"],
        block_rows,
    )
    actual_df = versions_df.selectExpr(
        "key", "version_no", "n", "x", "previous.x AS old", "replaced_at"
    )
    assert collect_rows(actual_df) == expected


@pytest.mark.parametrize("size", [2, 7, 30])
def test_rolling_statistics(spark, rng, size):
    def generate_value(day):
        if 60 <= day < 100:
            return 0.1
        return (
            None
            if 120 <= day < 150
            else rng.choice([None, 1e6] + [rng.gauss(5, 0.01)] * 30)
        )

    pairs = [(generate_value(day), generate_value(day + 5)) for day in range(200)]
    df = make_df(
        spark,
        "key INT, day INT, x DOUBLE, y DOUBLE",
        [(1, day, *pair) for day, pair in enumerate(pairs)],
    )
    deviations = collect_rows(
        rolling_deviation(df, ["key"], ["day"], size, "x"),
        "day",
        "obs_count",
        "deviation",
    )
    correlations = dict(
        collect_rows(
            rolling_correlation(df, ["key"], ["day"], size, "x", "y"),
            "day",
            "correlation",
        )
    )
    assert len(deviations) == len(pairs)
    for day, obs_count, deviation in deviations:
        window = pairs[max(day + 1 - size, 0) : day + 1]
        xs = [x for x, _ in window if x is not None]
        assert obs_count == len(window)
        assert deviation == (
            pytest.approx(statistics.stdev(xs), rel=1e-10, abs=0)
            if len(xs) > 1
            else None
        )
        samples = list(zip(*(pair for pair in window if None not in pair)))
        has_variance = samples and all(len(set(sample)) > 1 for sample in samples)
        assert correlations[day] == (
            pytest.approx(statistics.correlation(*samples), abs=1e-10)
            if has_variance
            else None
        )


def test_lookup_join_allows_aqe_skew_join(spark):
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS x"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, skew_join_conf):
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("further", [0, 1])
def test_plan_months_to_read_counts_observed_dates_across_gaps(spark, rng, further):
    def sample_dates(count):
        return sorted(
            {START_DATE + timedelta(days=rng.randrange(500)) for _ in range(count)}
        )

    lookback, history, changes, expected = 3, [], [], []
    for ticker in range(80):
        dates, changed_dates = sample_dates(rng.choice([0, 2, 20, 300])), sample_dates(
            rng.choice([0, 1, 3])
        )
        history += [(ticker, day) for day in dates]
        changes += [(ticker, day) for day in changed_dates]
        affected_dates = sum(
            (
                [d for d in dates if d > day][: lookback + further]
                for day in changed_dates
            ),
            changed_dates,
        )
        affected_months = {day.replace(day=1) for day in affected_dates}
        lookback_months = {
            d.replace(day=1)
            for m in affected_months
            for d in [d for d in dates if d < m][-lookback:]
        }
        expected += [
            (ticker, month, month in affected_months)
            for month in sorted(affected_months | lookback_months)
        ]
    history, changes = (
        make_df(spark, "ticker INT, date DATE", rows) for rows in (history, changes)
    )
    calendar_df = incremental.with_change_mask(
        incremental.build_calendar(history), changes
    )
    calendar_df = (
        incremental.extend_changes_to_next_date(calendar_df) if further else calendar_df
    )
    plan_df = incremental.plan_months_to_read(calendar_df, ["ticker"], lookback)
    assert (
        collect_rows(
            plan_df.selectExpr("ticker", "month", f"(distance < {lookback}) IS TRUE")
        )
        == expected
    )
