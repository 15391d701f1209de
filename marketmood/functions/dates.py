"""Date expressions: file-name dates, English quote dates and the study's week rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December, as quote files write them.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_ENGLISH_DATE = r"^(" + "|".join(MONTHS) + r") ([0-9]{1,2}), ([0-9]{4})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_digits(name) -> Column:
    """Delete every non-digit of a file name; eight digits forming a real yyyyMMdd date give
    that date, anything else null ('2019-07-12.txt' -> 2019-07-12, '20190712_v2.txt' -> null)."""
    digits = F.regexp_replace(_col(name), "[^0-9]", "")
    return F.when(F.length(digits) == 8, F.try_to_date(digits, "yyyyMMdd"))


def file_name(path) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def first_segment(path) -> Column:
    """Path up to its first slash."""
    return F.substring_index(_col(path), "/", 1)


def english_date(text) -> Column:
    """Parse 'MMM d, yyyy' strictly (English month, one or two day digits, four-digit year).

    Spark's own month parsing is case-insensitive and lenient, so the form is checked with
    a regular expression first; impossible days such as 'Feb 30, 2019' give null.
    """
    c = _col(text)
    month = F.regexp_extract(c, _ENGLISH_DATE, 1)
    day = F.regexp_extract(c, _ENGLISH_DATE, 2)
    year = F.regexp_extract(c, _ENGLISH_DATE, 3)
    month_no = (F.instr(F.lit("".join(MONTHS)), month) + 2) / 3
    iso = F.concat_ws("-", year, F.lpad(month_no.cast("int").cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(_ENGLISH_DATE), F.try_to_date(iso, "yyyy-MM-dd"))


def week_start_sunday(d) -> Column:
    """The Sunday on or before the date (weeks run Sunday to Saturday)."""
    c = _col(d)
    return F.date_sub(c, F.dayofweek(c) - 1)


def week_of_year_yearless(d) -> Column:
    """Week number without the year: (day of year of the Saturday that ends the
    Sunday-to-Saturday week, minus 1) div 7 + 1; a week crossing New Year is week 1."""
    c = _col(d)
    saturday = F.date_add(c, 7 - F.dayofweek(c))
    return (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int")


def week_end_sunday(d) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding the date."""
    return F.next_day(F.date_sub(_col(d), 1), "Sun")


def epoch_day(d) -> Column:
    """Days since 1970-01-01, so that calendar shifts become integer additions."""
    return F.datediff(_col(d), F.lit("1970-01-01").cast("date"))


def from_epoch_day(k) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), _col(k).cast("int"))
