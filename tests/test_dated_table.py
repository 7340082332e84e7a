"""Test that date-partitioned tables rewrite only affected partitions and survive failed writes."""

from datetime import date
from pathlib import Path

import pytest

from barloom.operators.upsert import upsert
from barloom.sources.dated_table import DatePartitionedTable
from tests.support import (
    SimulatedInterruption,
    list_data_files,
    make_df,
    collect_rows,
    stopping_at_write,
)

SCHEMA = "date DATE, key STRING, arrival INT"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
STORED = [(JANUARY, "a", 0), (FEBRUARY, "a", 0), (FEBRUARY, "b", 0)]
BATCH_ROWS = [(FEBRUARY, "a", 1), (MARCH, "c", 1)]
EXPECTED_MERGED_ROWS = [
    (JANUARY, "a", 0),
    (FEBRUARY, "a", 1),
    (FEBRUARY, "b", 0),
    (MARCH, "c", 1),
]


@pytest.fixture(params=["month", "day"])
def table(spark, tmp_path, request):
    table = DatePartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, period=request.param
    )
    table.create_if_absent(make_df(spark, SCHEMA, STORED))
    return table


def merge_batch(table):
    batch_df = make_df(table.spark, SCHEMA, BATCH_ROWS)
    return table.merge(
        batch_df, lambda old, new: upsert(old, new, ["date", "key"], "arrival")
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    assert (
        collect_rows(DatePartitionedTable(spark, str(tmp_path / "none"), SCHEMA).read())
        == []
    )


def test_read_from_prunes_earlier_partitions(table):
    assert collect_rows(table.read_from(date(2023, 1, 1))) == STORED
    assert collect_rows(table.read_from(date(2024, 1, 2))) == STORED[1:]
    assert all(str(FEBRUARY) in path for path in table.read_from(FEBRUARY).inputFiles())


def test_create_if_absent_is_noop_when_table_exists(table):
    table.create_if_absent(make_df(table.spark, SCHEMA, BATCH_ROWS))
    assert collect_rows(table.read()) == STORED


def test_merge_preserves_other_partitions_and_removes_pending_files(table):
    files_before = list_data_files(table.path)
    assert merge_batch(table) == [FEBRUARY, MARCH]
    assert collect_rows(table.read()) == EXPECTED_MERGED_ROWS
    assert list_data_files(table.path) & files_before == {
        path for path in files_before if str(JANUARY) in path
    }
    assert not list_data_files(f"{table.path}/_pending")


def test_table_is_readable_as_plain_parquet(table):
    merge_batch(table)
    assert (
        collect_rows(table.spark.read.parquet(table.path), "date", "key", "arrival")
        == EXPECTED_MERGED_ROWS
    )


def test_replace_with_no_rows_clears_partition(table):
    table.replace([FEBRUARY], table.read([FEBRUARY]).filter("arrival > 0"))
    assert collect_rows(table.read()) == STORED[:1]


def test_interrupted_staging_write_leaves_table_unchanged(table):
    with stopping_at_write(table.path, 1), pytest.raises(SimulatedInterruption):
        merge_batch(table)
    assert collect_rows(table.read()) == STORED


def test_interrupted_partition_overwrite_loses_no_data(table):
    with stopping_at_write(table.path, 2), pytest.raises(SimulatedInterruption):
        merge_batch(table)
    # Simulate the worst case for a partition overwrite: old files deleted, new ones not committed.
    for file in Path(table.path).glob(f"*={FEBRUARY}/*"):
        file.unlink()
    assert collect_rows(table.read()) == EXPECTED_MERGED_ROWS

    table.replace([MARCH], make_df(table.spark, SCHEMA, [(MARCH, "c", 2)]))
    assert collect_rows(table.read([MARCH])) == [(MARCH, "c", 2)]


def test_append_new_is_idempotent_including_null_keys(table):
    batch_df = make_df(table.spark, SCHEMA, [(FEBRUARY, "a", 5), (FEBRUARY, None, 5)])
    for _ in range(2):
        table.append_new(batch_df, ["date", "key"])
    assert collect_rows(table.read([FEBRUARY])) == [(FEBRUARY, None, 5), *STORED[1:]]


def test_append_new_ignores_uncommitted_output_of_killed_job(table):
    batch_df = make_df(table.spark, SCHEMA, [(FEBRUARY, "c", 5)])
    (partition,) = Path(table.path).glob(f"*={FEBRUARY}")
    batch_df.write.parquet(
        f"{table.path}/_temporary/0/task_0_m_000000/{partition.name}"
    )
    table.append_new(batch_df, ["date", "key"])
    assert collect_rows(table.read()) == [*STORED, (FEBRUARY, "c", 5)]
