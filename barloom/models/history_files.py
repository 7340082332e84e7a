"""Parse and validate price history CSVs, whose vendor columns vary in name, order and presence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.defaults import (
    VENDOR_ACTION_COLUMNS,
    VENDOR_OHLCV_COLUMNS,
    VENDOR_TIME_COLUMNS,
)
from barloom.functions.dates import session_date
from barloom.functions.numbers import parse_integer, parse_number, nullify_non_finite
from barloom.functions.text import verdict
from barloom.models.bars import TICKER_TOO_LONG_SQL, filter_accepted
from barloom.operators.rows import with_column_once
from barloom.operators.upsert import keep_latest
from barloom.schemas import ACTIONS, OHLCV, PRICE_COLUMNS, PRICE_KEY


def _column_positions() -> Column:
    """Return a struct of each expected column's 1-based position in ``header``; null if absent."""

    def position_sql(vendor_name: str) -> str:
        return f"nullif(int(array_position(header, '{vendor_name}')), 0)"

    column_mapping = VENDOR_OHLCV_COLUMNS | VENDOR_ACTION_COLUMNS
    positions = [
        f"coalesce({', '.join(map(position_sql, VENDOR_TIME_COLUMNS))}) AS date"
    ]
    positions += [
        f"{position_sql(vendor_name)} AS {name}"
        for vendor_name, name in column_mapping.items()
    ]
    return F.expr(f"struct({', '.join(positions)})")


def _parse_bar(fields: Column) -> Column:
    parsers = dict.fromkeys((*OHLCV, *ACTIONS), parse_number)
    parsers |= {"date": session_date, "volume": parse_integer}
    values = [
        parse(F.try_element_at(fields, f"places.{name}")).alias(name)
        for name, parse in parsers.items()
    ]
    return F.struct(*values, F.size(fields).alias("field_count"))


def validate_files(
    history_files: DataFrame, check_ticker_length: bool = False
) -> DataFrame:
    """Validate each CSV file and return it with its parsed ``bars`` and a file-level ``verdict``.

    Each file is parsed and validated within a single row, so no shuffle is needed. With
    ``check_ticker_length``, the ticker must also fit the stored table's key column.
    """
    lines = F.array_remove(F.split("content", r"\r?\n"), "")
    files = with_column_once(history_files, "lines", lines)
    files = files.withColumn("header", F.expr("split(get(lines, 0), ',')"))
    files = with_column_once(files, "places", _column_positions())
    records = F.expr(
        "transform(filter(lines, (line, place) -> place > 0), line -> split(line, ','))"
    )
    files = with_column_once(files, "bars", F.transform(records, _parse_bar))
    rejection_rules = {
        "empty": "bars IS NULL OR size(bars) = 0",
        "missing_columns": " OR ".join(
            f"places.{name} IS NULL" for name in ("date", *OHLCV)
        ),
        "ragged_line": "exists(bars, bar -> bar.field_count != size(header))",
        "bad_date": "exists(bars, bar -> bar.date IS NULL)",
        "high_below_low": "exists(bars, bar -> bar.high < bar.low)",
        "non_positive_close": "exists(bars, bar -> bar.close <= 0)",
        "long_ticker": TICKER_TOO_LONG_SQL if check_ticker_length else "false",
    }
    return files.withColumn("verdict", verdict(rejection_rules)).selectExpr(
        "file_id",
        "ticker",
        "extracted_at",
        "date(extracted_at) AS run_date",
        "bars",
        "verdict",
    )


def imported_bars(validated: DataFrame) -> DataFrame:
    """Explode accepted files into one row per data line, in the stored price schema."""
    return (
        filter_accepted(validated)
        .selectExpr(
            "file_id", "ticker", "extracted_at", "posexplode(bars) AS (place, bar)"
        )
        .select("*", "bar.*")
        .selectExpr("file_id", "place + 1 AS line_no", *PRICE_COLUMNS)
        .fillna(0.0, list(ACTIONS))
    )


def get_latest_bars(validated: DataFrame) -> DataFrame:
    """Deduplicate by key in file and line order, keeping the last prices and the first actions."""
    return keep_latest(
        imported_bars(validated), PRICE_KEY, "struct(file_id, line_no)", ACTIONS
    )


def backfill_outcomes(
    stored: DataFrame, latest: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Tag stored prices with the applied ``file_id`` and the upsert outcome versus ``snapshot``."""
    join_keys = list(PRICE_KEY)
    ohlcv_struct = f"struct({', '.join(OHLCV)})"
    before = nullify_non_finite(snapshot).selectExpr(
        *join_keys, f"{ohlcv_struct} AS before"
    )
    upserted = latest.select(*join_keys, "file_id").join(before, join_keys, "left")
    outcome = f"""CASE WHEN file_id IS NULL THEN 'untouched' WHEN before IS NULL THEN 'inserted'
        WHEN before <=> {ohlcv_struct} THEN 'unchanged' ELSE 'updated' END AS outcome"""
    return stored.join(upserted, join_keys, "left").selectExpr(
        *PRICE_COLUMNS, "file_id", outcome
    )
