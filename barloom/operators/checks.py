"""Declarative data-quality checks, evaluated together in one pass over each table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import as_column, sql_string_literal
from barloom.operators.sieve import filter_candidates


class QualityError(RuntimeError):
    """Raised in strict mode when data fails a check or a quality gate."""


@dataclass(frozen=True, eq=False)
class RowCheck:
    """Fails every row where the ``fails`` predicate (Column or SQL) is true; null passes."""

    name: str
    fails: Column | str


@dataclass(frozen=True, eq=False)
class LookupCheck:
    """Fails every row whose non-null ``column`` is missing from that column of ``allowed``."""

    name: str
    column: str
    allowed: DataFrame


@dataclass(frozen=True, eq=False)
class UniqueCheck:
    """Fails once for each duplicated value of ``key``."""

    key: tuple[str, ...]
    name: str = "unique_key"


@dataclass(frozen=True, eq=False)
class RowCountCheck:
    """Fails once unless the table has more than ``more_than`` rows."""

    name: str = "not_empty"
    more_than: int = 0


@dataclass(frozen=True, eq=False)
class QueryCheck:
    """Fails once for each row returned by ``sql``.

    ``{table}`` refers to the checked table; ``others`` maps any other placeholders to DataFrames.
    """

    name: str
    sql: str
    others: Mapping[str, DataFrame] = field(default_factory=dict)


Check = RowCheck | LookupCheck | UniqueCheck | RowCountCheck | QueryCheck

# (suite name, check) pairs.
_CheckEntries = list[tuple[str, Check]]


@dataclass(frozen=True)
class Suite:
    """A named list of checks on one model. Suites on several models may share a name."""

    name: str
    model: str
    checks: Sequence[Check]


def not_null(*columns: str) -> list[RowCheck]:
    """Build one ``not_null_<column>`` check per column."""
    return [RowCheck(f"not_null_{column}", f"{column} IS NULL") for column in columns]


def in_set(name: str, column: str, allowed: DataFrame | Iterable) -> Check:
    """Build an accepted-values check from literal values or the same column of a lookup table."""
    if isinstance(allowed, DataFrame):
        return LookupCheck(name, column, allowed)
    return RowCheck(name, F.col(column).isNotNull() & ~F.col(column).isin(*allowed))


def between(
    name: str,
    column: str,
    low: float,
    high: float | None = None,
    strict_low: bool = False,
) -> RowCheck:
    """Build a range check with inclusive bounds; ``strict_low`` makes the lower bound exclusive."""
    too_low = f"{column} {'<=' if strict_low else '<'} {low}"
    return RowCheck(
        name, too_low if high is None else f"{too_low} OR {column} > {high}"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated values of ``key``, which must include ``date``.

    A series can only have duplicates in a month with more rows than distinct dates. The first scan
    finds those months, so the second shuffles few rows.
    """
    keys_df = df.select(*key, F.trunc("date", "month").alias("_month"))
    month_key = [name for name in keys_df.columns if name != "date"]
    day_count_sql = "coalesce(bit_count(bit_or(shiftleft(1L, dayofmonth(date)))), 0)"
    candidates = (
        keys_df.groupBy(*month_key)
        .agg(F.expr(f"count(*) > {day_count_sql} AS _crowded"))
        .filter("_crowded")
    )
    return (
        filter_candidates(keys_df, candidates, month_key)
        .groupBy(*key)
        .count()
        .filter("count > 1")
        .select(*key)
    )


def for_stored_table(suite: Suite, df: DataFrame) -> Suite:
    """Adapt a suite for a table that is cheap to rescan.

    Uniqueness checks whose key includes ``date`` are rewritten to use :func:`find_duplicate_keys`.
    """

    def rewrite_check(check: Check) -> Check:
        if not (isinstance(check, UniqueCheck) and "date" in check.key):
            return check
        duplicate_keys = find_duplicate_keys(df, check.key)
        return QueryCheck(
            check.name, "SELECT * FROM {repeated}", {"repeated": duplicate_keys}
        )

    return replace(suite, checks=[rewrite_check(check) for check in suite.checks])


def run_suites(tables: Mapping[str, DataFrame], suites: Iterable[Suite]) -> DataFrame:
    """Run the suites and return one report row per check, without stopping on failures.

    Columns: ``suite_name``, ``model_name``, ``check_name``, ``element_count``,
    ``unexpected_count`` and ``success``. All suites on a model share one scan. An extra scan is
    needed only for a query check, a second unique key or a key that omits a lookup column.
    """
    by_model: dict[str, _CheckEntries] = {}
    for suite in suites:
        by_model.setdefault(suite.model, []).extend(
            (suite.name, check) for check in suite.checks
        )
    reports = [
        _build_scan_report(tables[model], model, key, entries)
        for model, model_entries in by_model.items()
        for key, entries in _group_checks_by_scan(model_entries).items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _group_checks_by_scan(
    entries: _CheckEntries,
) -> dict[tuple[str, ...], _CheckEntries]:
    """Group checks by the grouping key of the scan that evaluates them."""
    lookup_columns = {
        check.column for _, check in entries if isinstance(check, LookupCheck)
    }
    unique_keys = [check.key for _, check in entries if isinstance(check, UniqueCheck)]
    shared_key = next((key for key in unique_keys if lookup_columns <= set(key)), ())
    scans: dict[tuple[str, ...], _CheckEntries] = {}
    for suite_name, check in entries:
        key = check.key if isinstance(check, UniqueCheck) else shared_key
        scans.setdefault(key, []).append((suite_name, check))
    return scans


def _build_scan_report(
    df: DataFrame, model: str, key: tuple[str, ...], entries: _CheckEntries
) -> DataFrame:
    """Build one report row for each check in a scan."""
    checks = {f"_failed_{i}": check for i, (_, check) in enumerate(entries)}
    stack_args = ", ".join(
        f"{sql_string_literal(suite_name)}, {sql_string_literal(model)}, {sql_string_literal(check.name)}, _rows, {alias}, {alias} = 0"
        for alias, (suite_name, check) in zip(checks, entries)
    )
    report_columns = (
        "suite_name, model_name, check_name, element_count, unexpected_count, success"
    )
    totals = _count_failures(df, key, checks)
    return totals.selectExpr(
        f"stack({len(entries)}, {stack_args}) AS ({report_columns})"
    )


def _count_failures(
    df: DataFrame, key: tuple[str, ...], checks: dict[str, Check]
) -> DataFrame:
    """Return a single row with the row count, ``_rows``, and one failure count column per check.

    Counts are aggregated in stages: per key, to detect duplicates; per lookup value, so a frequent
    value costs no more to look up than a rare one; and then over the whole table.
    """

    def get_checks(check_type: type) -> dict:
        return {
            alias: check
            for alias, check in checks.items()
            if isinstance(check, check_type)
        }

    def sum_counts(counts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        count_columns = [
            name for name in counts.columns if name == "_rows" or name in checks
        ]
        sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns]
        return counts.groupBy(*group_columns).agg(*sums)

    lookup_columns = sorted(
        {check.column for check in get_checks(LookupCheck).values()}
    )
    failure_counts = [
        F.count_if(as_column(check.fails)).alias(alias)
        for alias, check in get_checks(RowCheck).items()
    ]
    counts = df.groupBy(*(key or lookup_columns)).agg(
        F.count("*").alias("_rows"), *failure_counts
    )
    if key:
        duplicate_flags = dict.fromkeys(
            get_checks(UniqueCheck), F.expr("int(_rows > 1)")
        )
        counts = sum_counts(counts.withColumns(duplicate_flags), lookup_columns)
    for alias, check in get_checks(LookupCheck).items():
        counts = _flag_unknown(counts, check, alias)
        counts = counts.withColumn(alias, F.expr(f"IF({alias}, _rows, 0)"))
    totals = sum_counts(counts, [])
    for alias, check in get_checks(RowCountCheck).items():
        totals = totals.withColumn(alias, F.expr(f"bigint(_rows <= {check.more_than})"))
    for alias, check in get_checks(QueryCheck).items():
        failing_rows = df.sparkSession.sql(check.sql, table=df, **check.others)
        totals = totals.withColumn(alias, failing_rows.agg(F.count("*")).scalar())
    return totals


def _flag_unknown(df: DataFrame, check: LookupCheck, flag_column: str) -> DataFrame:
    allowed = check.allowed.selectExpr(f"{check.column} AS _allowed").distinct()
    return (
        df.join(allowed, F.expr(f"{check.column} = _allowed"), "left")
        .withColumn(
            flag_column, F.expr(f"{check.column} IS NOT NULL AND _allowed IS NULL")
        )
        .drop("_allowed")
    )


def get_failing_rows(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return rows that fail a row or lookup check, with sorted check names in ``failed_checks``."""
    flagged_df, name_exprs = df, []
    for i, check in enumerate(sorted(checks, key=lambda check: check.name)):
        if isinstance(check, LookupCheck):
            flagged_df = _flag_unknown(flagged_df, check, f"_unknown_{i}")
            name_exprs.append(F.when(F.col(f"_unknown_{i}"), check.name))
        elif isinstance(check, RowCheck):
            name_exprs.append(F.when(as_column(check.fails), check.name))
    failed_checks = F.concat_ws(",", *name_exprs).alias("failed_checks")
    return flagged_df.select(*df.columns, failed_checks).filter("failed_checks != ''")


def summarize(report: DataFrame) -> DataFrame:
    """Return one row per suite with its check count, failure count and sorted failed checks."""
    # Qualify check names with the model, as they are ambiguous in a suite spanning several models.
    name_sql = (
        "IF(model_name = suite_name, check_name, concat(model_name, '.', check_name))"
    )
    return report.groupBy("suite_name").agg(
        F.count("*").alias("check_count"),
        F.expr("count_if(NOT success) AS failed_count"),
        F.expr(
            f"array_join(sort_array(collect_list(IF(success, NULL, {name_sql}))), ',') AS failed_checks"
        ),
        F.bool_and("success").alias("success"),
    )


def raise_on_failures(report: DataFrame) -> None:
    """Raise :class:`QualityError` with the number and names of the failed checks, if any."""
    failed_suites = sorted(summarize(report).filter("NOT success").collect())
    if failed_suites:
        raise QualityError(
            "; ".join(
                f"{suite.suite_name}: {suite.failed_count} failed check(s): {suite.failed_checks}"
                for suite in failed_suites
            )
        )
