"""Session dates, wall-clock hours and trailing periods. None depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.defaults import PERIODS

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_TIME_AFTER_DATE_PATTERN = r"\A.{10}T([01]\d|2[0-3]):[0-5]\d"


def parse_date(text: Column) -> Column:
    """Exactly a valid ``yyyy-MM-dd``, else null. A plain cast would also take ``2024-1-5``."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def session_date(bar_time: Column) -> Column:
    """The exchange's own date of a bar; in UTC an Asian session would start a day earlier."""
    return parse_date(F.substring(bar_time, 1, 10))


def wall_clock_hour(bar_time: Column) -> Column:
    """The exchange-local hour of a text that starts with ``yyyy-MM-ddTHH:mm``, else null."""
    hour = F.when(
        bar_time.rlike(_TIME_AFTER_DATE_PATTERN),
        F.substring(bar_time, 12, 2).try_cast("int"),
    )
    return _at_hour(session_date(bar_time), hour)


def hour_start(stamp: Column) -> Column:
    """Start of the hour of a timestamp without zone."""
    return _at_hour(stamp.cast("date"), F.hour(stamp))


def _at_hour(day: Column, hour: Column) -> Column:
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def in_period(
    period: str, as_of: date, day: Column, recency: str = "recency"
) -> Column:
    """Whether a session up to ``as_of`` lies in a trailing period.

    ``Nd`` means the last N sessions, told by the column ``recency`` (1 for a ticker's latest).
    Months and years are calendar spans that exclude their first day; ``ytd`` starts on 1 January.
    """
    if period not in PERIODS:
        raise ValueError(
            f"Unknown period {period!r}; expected one of {', '.join(PERIODS)}"
        )
    if sessions := period_sessions(period):
        return F.col(recency) <= sessions
    return day >= period_start(period, as_of)


def period_sessions(period: str) -> int | None:
    """The N of a period of the last N sessions; none for a period that follows the calendar."""
    return int(period[:-1]) if period[:-1].isdigit() and period.endswith("d") else None


def period_start(period: str, as_of: date) -> Column:
    """The first day of a trailing period that follows the calendar."""
    if period == "max":
        return F.lit("0001-01-01").cast("date")
    if period == "ytd":
        return F.lit(date(as_of.year, 1, 1))
    months = int(period[:-2]) if period.endswith("mo") else 12 * int(period[:-1])
    return F.add_months(F.lit(as_of), -months) + 1
