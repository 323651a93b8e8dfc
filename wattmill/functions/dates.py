"""Date expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts partial dates and trailing text, so validate the format first.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse a strict ``yyyy-MM`` string as the first of the month, returning null if invalid."""
    return parse_day(F.concat(text, F.lit("-01")))


def month_of(date_col: Column | str = "period") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return F.trunc(date_col, "month").alias("month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for range windows over calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def run_day(execution_date: Column | str = "execution_date") -> Column:
    """Extract the date string before the ``T`` of an ISO timestamp, ignoring any zone offset."""
    return F.substring_index(execution_date, "T", 1)


def data_date(run_date: Column | str = "run_date") -> Column:
    """Return the date a run loads data for (the previous day), aliased as ``data_date``."""
    return F.date_sub(run_date, 1).alias("data_date")


def lag_days() -> Column:
    """Return the number of days from an incoming row's ``period`` to its ``received_at`` date."""
    return F.datediff(F.col("received_at").cast("date"), "period")


def in_range(date_col: Column | str, start: date | None, end: date | None) -> Column:
    """Check whether a date is between ``start`` and ``end`` inclusive; ``None`` is unbounded."""
    start_condition = (
        F.lit(True) if start is None else _to_column(date_col) >= _date_literal(start)
    )
    return (
        start_condition
        if end is None
        else start_condition & (_to_column(date_col) <= _date_literal(end))
    )


def is_one_of(date_col: Column | str, dates: Iterable[date]) -> Column:
    """Check whether a date is in ``dates``."""
    return _to_column(date_col).isin(sorted(map(date.isoformat, dates)))


def date_sequence(start: date, end: date) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, empty if ``start > end``."""
    if start > end:
        return F.array().cast("array<date>")
    return F.sequence(_date_literal(start), _date_literal(end))


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _date_literal(value: date) -> Column:
    """Build a date literal from its ISO string.

    PySpark cannot pass dates before the year 1000 to the JVM, and a typo can produce one.
    """
    return F.lit(value.isoformat()).cast("date")
