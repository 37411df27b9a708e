"""Event times written as ``yyyy-M-d H:m:s`` at the start of a field.

A time is valid when the field *starts* with a real calendar date-time: one or more digits per
part, a month of 1-12, a day that exists in that month (no February 30), hours 0-23 and minutes
and seconds 0-59. Anything after the seconds (``.mmm`` fractions, a zone letter) is ignored, so
the time is cut to whole seconds. Times are read as UTC and the arithmetic never consults the
session time zone, so results are the same on every executor and under every setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading date-time: year-month-day hour:minute:second, each part one or more ASCII digits.
LEADING_DATETIME = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"
_WHOLE = r"^([0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+)"


def _part(text: Column, i: int) -> Column:
    return F.regexp_extract(text, LEADING_DATETIME, i).try_cast("int")


def valid_epoch_seconds(text: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, or null when the field holds no valid time."""
    y, mo, d, h, mi, s = (_part(text, i) for i in range(1, 7))
    stamp = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    ok = (
        text.rlike(LEADING_DATETIME)
        & stamp.isNotNull()
        & (y >= 1) & (y <= 9999)
        & (h <= 23) & (mi <= 59) & (s <= 59)
    )
    days = F.unix_date(F.to_date(stamp)).cast("long")
    return F.when(ok, days * 86400 + h * 3600 + mi * 60 + s)


def with_epoch_seconds(df: DataFrame, text: str = "ts", out: str = "epoch_s") -> DataFrame:
    """Add ``out``, the valid whole-second UTC time of column ``text`` (null when invalid).

    The same rule as :func:`valid_epoch_seconds`, staged as successive projections so that the
    regular expression runs once per row and generated code stays small inside larger plans.
    """
    from clicktally.functions.logline import materialize

    whole = F.regexp_extract(F.col(text), _WHOLE, 1)
    names = ["_dt_y", "_dt_mo", "_dt_d", "_dt_h", "_dt_mi", "_dt_s"]
    staged = materialize(df, _dt_parts=F.when(whole != "", F.split(whole, "[- :]")))
    staged = materialize(staged, **{n: F.get("_dt_parts", i).try_cast("int") for i, n in enumerate(names)})
    y, mo, d, h, mi, s = (F.col(n) for n in names)
    stamp = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    ok = stamp.isNotNull() & (y >= 1) & (y <= 9999) & (h <= 23) & (mi <= 59) & (s <= 59)
    days = F.unix_date(F.to_date(stamp)).cast("long")
    staged = staged.withColumn(out, F.when(ok, days * 86400 + h * 3600 + mi * 60 + s))
    return staged.drop("_dt_parts", *names)
