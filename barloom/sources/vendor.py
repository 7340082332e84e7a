"""Adapters that convert vendor client output to the input table schemas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.defaults import (
    VENDOR_ACTION_COLUMNS,
    VENDOR_OHLCV_COLUMNS,
    VENDOR_TIME_COLUMNS,
)
from barloom.functions.dates import session_date
from barloom.functions.numbers import nullify_non_finite
from barloom.operators.ranking import with_global_row_number
from barloom.schemas import ACTIONS, PRICE_COLUMNS

# Document table name -> (file extension, ID column, symbol column, content column).
_DOCUMENT_FORMATS = {
    "history_files": ("csv", "file_id", "ticker", "content"),
    "macro_payloads": ("json", "payload_id", "series_id", "payload"),
}


def read_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Recursively read ``SYMBOL.csv`` or ``SYMBOL.json`` files as the named input table.

    ``extracted_at`` is the file's modification time. IDs are assigned in that order, so they are
    stable as long as the directory is append-only.
    """
    extension, id_column, symbol_column, content_column = _DOCUMENT_FORMATS[name]
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
    )
    documents_df = files_df.select(
        "path",
        F.regexp_extract("path", rf"([^/]*)\.{extension}$", 1).alias(symbol_column),
        F.col("content").cast("string").alias(content_column),
        F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND"
        ).alias("extracted_at"),
    )
    numbered_df = with_global_row_number(
        documents_df, ["extracted_at", "path"], id_column
    )
    return numbered_df.select(id_column, symbol_column, content_column, "extracted_at")


def normalize_history(
    history_df: DataFrame, extracted_at: datetime, ticker: str | None = None
) -> DataFrame:
    """Convert bars with vendor column names, from any Spark source, to the stored price schema.

    If ``ticker`` is omitted, the DataFrame must have that column. Extra columns are dropped, and
    missing dividends and splits default to 0. The time column should be a string or timezone-naive
    to preserve the exchange-local date.
    """
    time_column = next(
        (name for name in VENDOR_TIME_COLUMNS if name in history_df.columns), "Date"
    )
    missing_columns = [
        name
        for name in (time_column, *VENDOR_OHLCV_COLUMNS)
        if name not in history_df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"The price history lacks the columns {', '.join(missing_columns)}"
        )
    columns = {
        name: (
            history_df[vendor_name] if vendor_name in history_df.columns else F.lit(0)
        ).try_cast("bigint" if name == "volume" else "double")
        for vendor_name, name in (VENDOR_OHLCV_COLUMNS | VENDOR_ACTION_COLUMNS).items()
    }
    columns["date"] = session_date(history_df[time_column].cast("string"))
    columns["ticker"] = F.lit(ticker) if ticker else history_df["ticker"]
    columns["extracted_at"] = F.lit(extracted_at.isoformat()).cast("timestamp_ntz")
    bars_df = history_df.select(*(columns[name].alias(name) for name in PRICE_COLUMNS))
    return nullify_non_finite(bars_df).fillna(0.0, list(ACTIONS))
