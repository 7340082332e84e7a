"""Batch and streaming readers that load input tables by name with their declared schemas."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import MACRO_SERIES, TICKERS
from barloom.operators.rows import ensure_min_partitions
from barloom.schemas import INPUT_TABLES, column_names
from barloom.sources import files

logger = logging.getLogger(__name__)

# Comma-separated names of the configuration tables and snapshots that may be missing.
OPTIONAL_TABLES_SETTING = "spark.barloom.optionalTables"

# Text compresses so well that a file too small to split can still be expensive to parse.
_DOCUMENT_TABLES = ("macro_payloads", "history_files")

# Fallback rows for missing tables that are configured as optional.
_DEFAULT_ROWS = {
    "raw_prices": [],
    "raw_macro": [],
    "instruments": [{"ticker": ticker} for ticker in TICKERS],
    "watchlists": [(1, ticker) for ticker in TICKERS],
    "macro_series": [
        (series_id, name, None) for series_id, name in MACRO_SERIES.items()
    ],
}


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path: a Parquet file or an optionally partitioned directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. A missing table raises an error unless it is configured as optional."""
    schema = INPUT_TABLES[name]
    path = table_path(data_dir, name)
    optional_tables = _DEFAULT_ROWS.keys() & spark.conf.get(
        OPTIONAL_TABLES_SETTING, ""
    ).split(",")
    if name in optional_tables and not files.exists(spark, path):
        logger.warning(
            "%s does not exist; using %d built-in rows", path, len(_DEFAULT_ROWS[name])
        )
        return spark.createDataFrame(_DEFAULT_ROWS[name], schema)
    df = spark.read.schema(schema).parquet(path).selectExpr(*column_names(schema))
    return ensure_min_partitions(df) if name in _DOCUMENT_TABLES else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # Moved files keep their original modification time, so files must not be filtered by age.
    reader = spark.readStream.schema(INPUT_TABLES[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file as a glob, so wrap the file name in braces.
    return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", table_path(data_dir, name)))
