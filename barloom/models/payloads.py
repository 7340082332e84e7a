"""Parsing, validation and labelling of macro JSON payloads.

Each payload is validated within its own row, so accepting or rejecting it whole needs no shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.defaults import MISSING_VALUE_MARKER, OBSERVATION_START
from barloom.functions.dates import parse_date
from barloom.functions.numbers import parse_number
from barloom.functions.text import verdict
from barloom.models.bars import filter_accepted
from barloom.operators.rows import with_column_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_SQL = "string(xxhash64(payload))"


def _parse_payload(element_type: str) -> Column:
    """Parse the payload as the first element of a JSON array, followed by a ``seal`` sentinel.

    The JSON parser ignores trailing content after the first value. The sentinel is the second and
    last element only if the payload is exactly one value. It holds the payload's hash, so a payload
    cannot spoof it.
    """
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"seal":"'), F.expr(_SENTINEL_SQL), F.lit('"}]')
    )
    schema = f"ARRAY<STRUCT<observations: ARRAY<{element_type}>, seal: STRING>>"
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def with_entries(payloads: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``entries``, its observations' raw date and value strings.

    ``entries`` is null if the payload has no observations array.
    """
    schema = "STRUCT<date: STRING, value: STRING>"

    def has_sentinel(items: Column) -> Column:
        return (F.array_size(items) == 2) & (
            F.get(items, 1)["seal"] == F.expr(_SENTINEL_SQL)
        )

    def parse_as(element_type: str) -> Column:
        parsed = F.get(F.filter(F.array(_parse_payload(element_type)), has_sentinel), 0)
        return F.get(parsed, 0)["observations"]

    # Reparse an array with non-object elements as strings to preserve its length.
    fallback = F.transform(parse_as("STRING"), lambda text: F.from_json(text, schema))
    return with_column_once(
        payloads, "entries", F.coalesce(parse_as(schema), fallback)
    ).drop("payload")


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each payload, adding its ``run_date``, typed ``entries`` and ``verdict``."""

    def parse_entry(entry: Column) -> Column:
        return F.struct(
            parse_date(entry["date"]).alias("date"),
            parse_number(entry["value"]).alias("value"),
            entry["value"].eqNullSafe(MISSING_VALUE_MARKER).alias("missing"),
        )

    rejection_rules = {
        "no_observations": "entries IS NULL",
        "empty": "size(entries) = 0",
        "bad_value": "exists(entries, entry -> NOT entry.missing AND entry.value IS NULL)",
        "bad_date": "exists(entries, entry -> NOT entry.missing AND entry.date IS NULL)",
    }
    return with_column_once(
        with_entries(payloads), "entries", F.transform("entries", parse_entry)
    ).withColumns(
        {"run_date": F.to_date("extracted_at"), "verdict": verdict(rejection_rules)}
    )


def with_metric_name(payloads: DataFrame, series: DataFrame) -> DataFrame:
    """Filter to configured series and add their ``metric_name``."""
    return payloads.join(series.select("series_id", "metric_name"), "series_id")


def get_latest_accepted(validated: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the latest accepted payload in each group, by arrival order."""
    accepted = filter_accepted(validated)
    latest_ids = accepted.groupBy(*group_keys).agg(
        F.max("payload_id").alias("payload_id")
    )
    return accepted.join(latest_ids, "payload_id", "left_semi")


def explode_observations(
    validated: DataFrame,
    start: date | None = OBSERVATION_START,
    end: date | None = None,
) -> DataFrame:
    """Explode accepted payloads into one row per non-missing observation, with its ``entry_no``.

    The ``start`` and ``end`` bounds are inclusive.
    """
    other_columns = [
        name for name in validated.columns if name not in ("entries", "verdict")
    ]
    observations = (
        filter_accepted(validated)
        .selectExpr(*other_columns, "posexplode(entries) AS (place, entry)")
        .filter("NOT entry.missing")
        .selectExpr(
            *other_columns, "place + 1 AS entry_no", "entry.date", "entry.value"
        )
    )
    if start:
        observations = observations.filter(F.col("date") >= start)
    if end:
        observations = observations.filter(F.col("date") <= end)
    return observations
