"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(text: Column | str) -> Column:
    """Strict month/day/year: one or two digit month and day, four digit
    year, nothing else, and a real calendar date; otherwise NULL."""
    col = _col(text)
    return F.when(col.rlike(US_DATE), F.try_to_date(col, "M/d/yyyy"))


def parse_iso_date(text: Column | str) -> Column:
    """A full ``yyyy-MM-dd`` date, NULL for any other form (``1980-05``,
    ``05/01/1980``, ``1980-05-01T00``)."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed between two dates (year(end) - year(start))."""
    return F.year(_col(end)) - F.year(_col(start))


def date_parts(d: Column | str) -> list[Column]:
    """year, month, quarter and three-letter English month name of a date."""
    col = _col(d)
    return [
        F.year(col).alias("year"),
        F.month(col).alias("month"),
        F.quarter(col).alias("quarter"),
        F.date_format(col, "MMM").alias("month_name"),
    ]
