"""Backward as-of joins: match each row to the latest observation on or before its date.

The lookback is unbounded. Neither operator sorts or range-joins the fact rows. Observations have
one row per series and date, so window partition size is bounded by the number of dates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.skew import salt_join_inputs


def forward_fill_daily(
    observations: DataFrame, columns: Mapping[str, str], dates: DataFrame
) -> DataFrame:
    """Return one row per distinct ``date`` in ``dates``, with each series forward-filled.

    ``columns`` maps each ``series_id`` to the output column for its ``value``.
    """
    selected = observations.filter(F.col("series_id").isin(*columns))
    spine = (
        dates.select("date")
        .distinct()
        .withColumn("series_id", F.explode(F.lit([*columns])))
    )
    combined = selected.selectExpr(
        "date", "series_id", "struct(value) AS observed"
    ).unionByName(spine, allowMissingColumns=True)
    series_window = Window.partitionBy("series_id").orderBy("date")
    pivot_exprs = [
        F.max(F.when(F.col("series_id") == series_id, F.col("latest.value"))).alias(
            name
        )
        for series_id, name in columns.items()
    ]
    return (
        combined.withColumn(
            "latest", F.last("observed", ignorenulls=True).over(series_window)
        )
        .filter("observed IS NULL")
        .groupBy("date")
        .agg(*pivot_exprs)
    )


def with_series_values(
    facts: DataFrame,
    observations: DataFrame,
    columns: Mapping[str, str],
    fact_dates: DataFrame | None = None,
) -> DataFrame:
    """Add one column per named series to every fact row, without shuffling the facts.

    The broadcast table has one row per fact date, regardless of the size of either input.
    ``fact_dates`` is an optional, cheaper DataFrame containing all the fact dates.
    """
    by_day = forward_fill_daily(
        observations, columns, facts if fact_dates is None else fact_dates
    )
    return facts.join(F.broadcast(by_day), "date", "left").select(
        *facts.columns, *columns.values()
    )


def asof_join(
    facts: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    fact_dates: DataFrame | None = None,
) -> DataFrame:
    """Left-join each fact to the latest observation matching ``keys``, for any number of series.

    The observation's date is returned as ``observation_date``. Each observation is replicated to
    the months its validity interval covers, giving an equi-join on key and month with at most 31
    candidates per fact. ``fact_dates`` is an optional, cheaper DataFrame containing all the fact
    dates.
    """
    dates = facts if fact_dates is None else fact_dates
    fact_months = dates.agg(F.collect_set(F.trunc("date", "month"))).scalar()
    next_date = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    valid_months_sql = """
        filter(_months, month -> month >= trunc(observation_date, 'month')
                                 AND (_until IS NULL OR month < _until))"""
    key_aliases = {key: f"_their_{key}" for key in keys}
    intervals = (
        observations.withColumn("_until", next_date)
        .withColumnsRenamed({"date": "observation_date", **key_aliases})
        .withColumn("_months", fact_months)
        .withColumn("_month", F.explode(F.expr(valid_months_sql)))
    )
    join_condition = f"""
        {" AND ".join(map(" = ".join, key_aliases.items()))} AND trunc(date, 'month') = _month
        AND date >= observation_date AND (_until IS NULL OR date < _until)"""
    joined = facts.join(intervals, F.expr(join_condition), "left")
    return joined.drop(*key_aliases.values(), "_until", "_months", "_month")


def linked_asof_join(
    facts: DataFrame,
    links: DataFrame,
    observations: DataFrame,
    fact_dates: DataFrame | None = None,
    slice_tickers: int = 1024,
) -> DataFrame:
    """Run :func:`asof_join` on the ``series_id`` that ``links`` maps each fact's ``ticker`` to.

    The join is salted to limit skew: a series is replicated once per ``slice_tickers`` linked
    tickers, so no join key has more than a month of rows for that many tickers.
    """
    links, replicated = salt_join_inputs(
        links, observations, "series_id", slice_tickers
    )
    linked_facts = facts.join(links, "ticker", "left")
    linked_facts = linked_facts.withColumn(
        "_slice", F.coalesce("_slice", F.xxhash64("ticker"))
    )
    return asof_join(
        linked_facts, replicated, ["series_id", "_slice"], fact_dates
    ).drop("_slice")
