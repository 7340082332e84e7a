"""Test reading vendor downloads directly from files."""

import os
from datetime import UTC, date, datetime

import pytest

from barloom.plans import deliveries
from barloom.sources.vendor import normalize_history
from tests.support import collect_rows

# This time falls in a DST gap, so it does not exist in the session's time zone.
EXTRACTED_AT = datetime(2024, 3, 10, 2, 30)
HISTORY_CSV = "Datetime,Close,Open,High,Low,Volume,Extra\n2024-01-02T00:00:00+09:00,1.5,NaN,2,1,7,9\n"
EXPECTED_BAR = (None, 2.0, 1.0, 1.5, 7, 0.0, 0.0, EXTRACTED_AT)


def write_vendor_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (0, EXTRACTED_AT.replace(tzinfo=UTC).timestamp()))
    return str(path)


def test_csv_import_accepts_or_rejects_entire_files(spark, tmp_path, warehouse):
    write_vendor_file(tmp_path / "in/2024/03/^N225.csv", HISTORY_CSV)
    write_vendor_file(tmp_path / "in/CUT.csv", HISTORY_CSV + "2024-01-03,1")
    write_vendor_file(tmp_path / "in/notes.txt", "no prices here")
    for _ in range(2):
        imported_df = deliveries.import_history_files(
            spark, str(tmp_path / "in"), warehouse.root, from_files=True
        )
    assert collect_rows(imported_df) == [
        (1, 1, date(2024, 1, 2), "^N225", *EXPECTED_BAR)
    ]
    assert collect_rows(
        warehouse.rejections("history_files").read(), "symbol", "reason"
    ) == [("CUT", "ragged_line")]


def test_json_files_are_parsed(spark, tmp_path):
    write_vendor_file(
        tmp_path / "GDP.json", '{"observations":[{"date":"2024-01-01","value":"1.5"}]}'
    )
    parsed_df = deliveries.macro_series_parse(spark, str(tmp_path), from_files=True)
    assert collect_rows(parsed_df) == [
        (1, 1, date(2024, 1, 1), 1.5, "GDP", EXTRACTED_AT)
    ]


def test_normalize_history_maps_and_validates_vendor_columns(spark, tmp_path):
    history_df = spark.read.csv(
        write_vendor_file(tmp_path / "A.csv", HISTORY_CSV), header=True
    )
    assert collect_rows(normalize_history(history_df, EXTRACTED_AT, "A")) == [
        (date(2024, 1, 2), "A", *EXPECTED_BAR)
    ]
    with pytest.raises(ValueError, match="Date, Low"):
        normalize_history(history_df.drop("Low", "Datetime"), EXTRACTED_AT, "A")
