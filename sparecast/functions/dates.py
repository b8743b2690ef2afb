"""Month arithmetic and date parsers that return null for unexpected formats and invalid dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparecast.functions.text import full_match_or_empty

# Month index 0; the forecasts count January 2021 as month 1.
BASE_MONTH = dt.date(2020, 12, 1)


def month_index(date: Column | str) -> Column:
    """Return the number of calendar months from ``BASE_MONTH`` to the date."""
    return F.year(date) * 12 + F.month(date) - (BASE_MONTH.year * 12 + BASE_MONTH.month)


def month_start(index: Column | str) -> Column:
    """Return the first day of the month with the given index."""
    return F.add_months(F.lit(BASE_MONTH), index)


def month_label(date: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def quarter_label(date: Column | str) -> Column:
    """Format the date as a year and quarter, such as ``2024Q3``."""
    return F.concat_ws("Q", F.year(date), F.quarter(date))


def parse_month(text: Column) -> Column:
    """Parse a strict ``yyyy-MM`` string to the first day of that month."""
    return full_match_or_empty(text, r"[0-9]{4}-(?:0[1-9]|1[0-2])").try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring any trailing time component."""
    pattern = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T][0-9]{1,2}:[0-9]{2}.*)?\z"
    return F.regexp_extract(text, pattern, 1).try_cast("date")


def parse_short_date(text: Column) -> Column:
    """Parse an ``MM/dd/yy`` date, interpreting the year as 20yy."""
    matched = full_match_or_empty(text, r"[0-9]{2}/[0-9]{2}/[0-9]{2}")
    return F.regexp_replace(matched, r"(..)/(..)/(..)", "20$3-$1-$2").try_cast("date")


def parse_short_month(text: Column) -> Column:
    """Parse an ``MM/yy`` string to the first day of that month, interpreting the year as 20yy."""
    matched = full_match_or_empty(text, r"[0-9]{2}/[0-9]{2}")
    return F.regexp_replace(matched, r"(..)/(..)", "20$2-$1-01").try_cast("date")
