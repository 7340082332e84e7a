"""Shared test helpers for building small tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.plans.statements import load_statement
from barloom.schemas import INPUT_TABLES
from barloom.sources.dated_table import DatePartitionedTable


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples in column order; missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a small DataFrame; ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_TABLES.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def add_file(
    data_dir: Path | str, name: str, rows: pa.Table | Iterable[Mapping | tuple]
) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(INPUT_TABLES[name], rows)
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables, using an empty table for any not provided."""
    for name in INPUT_TABLES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def list_data_files(folder: str) -> set[str]:
    """Recursively list the Parquet part files in a local directory."""
    return {
        str(file) for file in Path(folder.removeprefix("file:")).rglob("part-*.parquet")
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


class SimulatedInterruption(Exception):
    """Raised to simulate a job being interrupted."""


_countdowns: dict[str, Iterator[int]] = {}
_write = DatePartitionedTable._write


def _write_or_interrupt(table: DatePartitionedTable, *arguments, **options) -> None:
    for folder, countdown in list(_countdowns.items()):
        if table.path.startswith(folder) and next(countdown) == 1:
            raise SimulatedInterruption("stopped for the test")
    _write(table, *arguments, **options)


@contextmanager
def stopping_at_write(folder: str, number: int) -> Iterator[None]:
    """Within this context, fail the n-th write to a date-partitioned table under ``folder``."""
    # Leave the patch in place on exit, since tests on other threads may still be counting writes.
    DatePartitionedTable._write = _write_or_interrupt
    _countdowns[folder] = count(number, -1)
    try:
        yield
    finally:
        del _countdowns[folder]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the input tables."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def run_statement(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return its result."""
    return run_sql(data_dir, load_statement(name))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows in any row order, with a tolerance for doubles."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_cols.__contains__)
    ]
    actual_sorted = actual.sort_by(sort_keys)
    expected_sorted = expected.sort_by(sort_keys)
    for name in actual.column_names:
        left = actual_sorted[name]
        right = expected_sorted[name]
        if name in double_cols:
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-11
            )
        else:
            matches = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(matches | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        assert (
            actual_sorted.take(mismatches[:3]).to_pylist()
            == expected_sorted.take(mismatches[:3]).to_pylist()
        )
