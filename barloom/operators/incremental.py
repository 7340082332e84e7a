"""Incremental refresh of windowed tables, recomputing only the months affected by a change.

Windows are row-based, so the date range a change affects depends on the gaps in its series. Gaps
are read from a *calendar*: one row per series and ``month``, with a ``days`` bitmask of the dates
present. The history itself is then read only for the required months.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.sieve import filter_candidates
from barloom.operators.skew import fan_out_join
from barloom.schemas import PAIR
from barloom.sources.dated_table import DatePartitionedTable


def build_calendar(df: DataFrame) -> DataFrame:
    """Build a calendar from ``ticker`` and ``date``. Bit 0 is the first day of the month."""
    day_mask = F.expr("bit_or(shiftleft(1L, dayofmonth(date) - 1)) AS days")
    return df.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(day_mask)


def with_change_mask(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``changed``, a bitmask of each month's days through its last insert, update or delete."""
    change_mask = F.expr("shiftleft(1L, max(dayofmonth(date))) - 1 AS changed")
    months = changes.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        change_mask
    )
    return calendar.join(months, ["ticker", "month"], "full").fillna(
        0, ["days", "changed"]
    )


def extend_changes_to_next_date(calendar: DataFrame) -> DataFrame:
    """Extend each change to its ticker's next date, as a changed close affects the next return."""
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    carries_over = F.lag(F.expr("changed > 0 AND days <= changed")).over(ticker_window)
    later_days = "(days & ~changed)"
    extended_mask = f"IF((changed > 0 OR carried) AND {later_days} > 0, {later_days} ^ ({later_days} - 1), changed)"
    return calendar.withColumn("carried", carries_over).selectExpr(
        "ticker", "month", "days", f"{extended_mask} AS changed"
    )


def build_pair_calendar(calendar: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build a calendar of each pair's common dates, merging their change masks if present."""
    mask_columns = [name for name in ("days", "changed") if name in calendar.columns]
    calendar_a, calendar_b = (
        calendar.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("ticker", *mask_columns)}
        )
        for side in "ab"
    )
    mask_exprs = ["days_a & days_b AS days", "changed_a | changed_b AS changed"][
        : len(mask_columns)
    ]
    joined = fan_out_join(pairs, calendar_a, "ticker_a").join(
        calendar_b, ["ticker_b", "month"]
    )
    return joined.selectExpr(*PAIR, "month", *mask_exprs)


def plan_months_to_read(
    calendar: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Select each series' months within ``reach`` dates after a change, plus their lookback.

    ``distance`` counts the dates between a month's start and the last change before it. It is zero
    or negative in a changed month, and null before the first change. Months with a distance below
    ``reach`` must be replaced; the others only supply the ``reach`` dates of lookback needed to
    recompute them. Unaffected months between distant changes are skipped.
    """
    asc_window = Window.partitionBy(*keys).orderBy("month")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("month"))
    last_change = F.expr(
        "max(IF(changed > 0, before + bit_count(days & changed), NULL))"
    )
    next_affected_start = F.expr(f"min(IF(distance < {reach}, before, NULL))")
    return (
        calendar.withColumn("through", F.sum(F.bit_count("days")).over(asc_window))
        .withColumn("before", F.col("through") - F.bit_count("days"))
        .withColumn("distance", F.col("before") - last_change.over(asc_window))
        .withColumn("lead_in", next_affected_start.over(desc_window) - F.col("through"))
        .filter(F.col("lead_in") < reach)
        .select(*keys, "month", "distance")
    )


def collect_plan_months(plan: DataFrame) -> list[date]:
    """Collect the plan's distinct months in order. The date range bounds the result size."""
    return sorted(month for (month,) in plan.select("month").distinct().collect())


def filter_planned_months(
    df: DataFrame, plan: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose series and month are in the plan.

    The join uses only the series keys, so it shares a shuffle with adjacent window operations.
    """
    months = plan.groupBy(*keys).agg(F.collect_set("month").alias("_months"))
    is_planned = F.array_contains("_months", F.trunc("date", "month"))
    return df.join(months, list(keys)).filter(is_planned).select(*df.columns)


def exclude_planned_months(
    df: DataFrame, plan: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose series and month are in the plan, most of them before the shuffle."""
    with_month = df.withColumn("month", F.trunc("date", "month"))
    month_key = [*keys, "month"]
    unplanned = with_month.select(*month_key).distinct().join(plan, month_key, "anti")
    return (
        filter_candidates(with_month, unplanned, month_key)
        .join(plan, month_key, "anti")
        .select(*df.columns)
    )


def replace_months(
    table: DatePartitionedTable,
    updates: DataFrame,
    plan: DataFrame,
    keys: Sequence[str],
    reach: int,
) -> list[date]:
    """Overwrite each series' months within ``reach`` with ``updates`` and return those months.

    Existing rows for those series and months are deleted even if ``updates`` has no replacements.
    """
    affected = plan.filter(F.col("distance") < reach)
    months = collect_plan_months(affected)
    unchanged = exclude_planned_months(table.read(months), affected, keys)
    table.replace(
        months,
        unchanged.unionByName(filter_planned_months(updates, affected, keys)),
        rebalance=False,
    )
    return months
