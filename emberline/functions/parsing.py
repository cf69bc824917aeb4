"""Column builders that turn delivered text into typed values.

All of them return null for text they cannot read instead of raising, so the
same code behaves identically with ANSI mode on or off.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters ignored around a number.
WHITESPACE = " \t\n\r\f\u000b"
# The only characters of a plain decimal number. A cast accepts other texts too, such as "1.5f", but none made of these alone.
NUMBER_PATTERN = r"^[0-9.eE+\- \t\n\r\f\x0B]++\z"
# A date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_MAX_DOUBLE = sys.float_info.max


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double.

    Surrounding white space is ignored; the rest must be a plain decimal
    number. Null, other text and values that do not fit a finite double
    (``1e400``) give null.
    """
    text = _col(c)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    # As a product, not a branch, Spark reads the text once, and the code for a whole record stays small enough to be compiled.
    return value * F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), F.lit(1.0))


def read_once(df: DataFrame, **values: Column) -> DataFrame:
    """`df` with the named `values` added, each worked out once per row.

    Spark moves filters and join keys ahead of an ordinary column and works it
    out again in each of them, which is slow for values read from text. It does
    not move them ahead of a generated row.
    """
    return df.select("*", F.inline(F.array(F.struct(*(value.alias(name) for name, value in values.items())))))


def first_number(c: Column | str, sep: str = ",") -> Column:
    """The number before the first separator: ``"7.5,2"`` gives 7.5."""
    return parse_number(F.substring_index(_col(c), sep, 1))


def parse_iso_date(c: Column | str) -> Column:
    """Date from text that is exactly ``yyyy-MM-dd`` and names a real day.

    Unpadded parts, other layouts, a time of day and impossible days such as
    ``2019-02-30`` give null.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def year_month_label(d: Column | str) -> Column:
    """``yyyy-MM`` label of a date; null for a null date."""
    return F.date_format(_col(d), "yyyy-MM")


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def acq_hour(c: Column | str) -> Column:
    """Hour from an ``HHmm`` acquisition time, or ``Hmm`` that lost its leading zero.

    Null unless the text is 3 or 4 digits with hour 0-23 and minute 0-59.
    """
    text = _col(c)
    padded = F.when(text.rlike(r"^[0-9]{4}\z"), text).when(
        text.rlike(r"^[0-9]{3}\z"), F.concat(F.lit("0"), text)
    )
    hour = F.substring(padded, 1, 2).cast("int")
    minute = F.substring(padded, 3, 2).cast("int")
    return F.when((hour <= 23) & (minute <= 59), hour)
