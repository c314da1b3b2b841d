"""Column expressions shared by the jobs.

All are built-in Spark expressions (no Python UDF), so they stay inside whole-stage code
generation. They are written to give the same answer whatever the session time zone is:
timestamps are zone-less, keys and labels are built with arithmetic rather than
``date_format``, and bad input gives NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


# The only text shape accepted as a leg time: local date and minute, no zone.
LEG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"
# Creation times of search metadata, e.g. '2025-10-01 08:30:00 UTC'.
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"


def ntz_lit(value: datetime) -> Column:
    """A zone-less timestamp literal; the session zone plays no part."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_leg_time(text: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm' text as a zone-less timestamp; anything else gives NULL."""
    t = col_or(text)
    return F.when(t.rlike(LEG_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_timestamp_ntz(text: str | Column) -> Column:
    """Any text Spark can cast to a zone-less timestamp, else NULL."""
    return col_or(text).try_cast("timestamp_ntz")


def parse_utc_text(text: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss UTC' text as a zone-less UTC timestamp, else NULL."""
    t = col_or(text)
    return F.when(t.rlike(UTC_TEXT_PATTERN), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def epoch_to_ntz(seconds: str | Column) -> Column:
    """Epoch seconds as a zone-less UTC timestamp (independent of the session zone)."""
    s = col_or(seconds)
    return F.when(s.isNotNull(), F.timestamp_add("SECOND", s, ntz_lit(datetime(1970, 1, 1))))


def epoch_to_text(seconds: str | Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return epoch_to_ntz(seconds).cast("string")


def date_key(ts: str | Column) -> Column:
    """yyyymmdd integer of a timestamp or date; NULL stays NULL."""
    t = col_or(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def time_key(ts: str | Column) -> Column:
    """hhmmss integer of a timestamp, seconds kept; NULL stays NULL."""
    t = col_or(ts)
    return (F.hour(t) * 10000 + F.minute(t) * 100 + F.second(t)).cast("int")


def run_labels(run_ts: datetime) -> tuple[str, str]:
    """Partition labels of a run: date as dd-MM-yyyy and time as HH-mm."""
    return run_ts.strftime("%d-%m-%Y"), run_ts.strftime("%H-%M")


def slot_from_labels(date_label: str | Column, time_label: str | Column) -> Column:
    """Run slot timestamp from 'dd-MM-yyyy' and 'HH-mm' labels; NULL when unparsable."""
    d = col_or(date_label)
    t = col_or(time_label)
    ok = d.rlike(r"^\d{2}-\d{2}-\d{4}$") & t.rlike(r"^\d{2}-\d{2}$")
    text = F.concat(
        F.substring(d, 7, 4), F.lit("-"), F.substring(d, 4, 2), F.lit("-"),
        F.substring(d, 1, 2), F.lit(" "), F.substring(t, 1, 2), F.lit(":"),
        F.substring(t, 4, 2), F.lit(":00"),
    )
    return F.when(ok, text.try_cast("timestamp_ntz"))


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Decimal cast that gives NULL on overflow instead of failing."""
    return col_or(c).try_cast(f"decimal({precision},{scale})")


def norm_name(c: str | Column) -> Column:
    """Name compared without case or surrounding white space."""
    return F.upper(F.trim(col_or(c)))


def flight_code(c: str | Column) -> Column:
    """Flight number upper-cased with all white space removed."""
    return F.upper(F.regexp_replace(col_or(c), r"\s+", ""))


def legroom_cm(text: str | Column) -> Column:
    """'N cm' as N, 'N in' as N * 2.54; anything else NULL."""
    t = F.lower(F.trim(col_or(text)))
    m = F.regexp_extract(t, r"^(\d+(?:\.\d+)?)\s*(cm|in)$", 1)
    unit = F.regexp_extract(t, r"^(\d+(?:\.\d+)?)\s*(cm|in)$", 2)
    value = F.when(m != "", m.try_cast("double"))
    return F.when(unit == "cm", value).when(unit == "in", value * F.lit(2.54))


def round_half_up_ratio(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """num / den rounded half up, NULL when den is 0 or either side is NULL."""
    n = col_or(num).cast("decimal(18,2)")
    d = F.nullif(col_or(den), F.lit(0)).cast("decimal(20,0)")
    return F.round(n / d, digits).cast("double")


def optional_field(df, path: str, default):
    """``path`` when the DataFrame's schema has it (NULL replaced by ``default``), else ``default``.

    For inputs read with an inferred schema, where a field absent from a whole batch is
    missing from the schema rather than NULL.
    """
    dtype = df.schema
    for part in path.split("."):
        fields = getattr(dtype, "fields", None)
        if fields is None and hasattr(dtype, "elementType"):
            fields = getattr(dtype.elementType, "fields", None)
        match = [f for f in (fields or []) if f.name == part]
        if not match:
            return F.lit(default)
        dtype = match[0].dataType
    return F.coalesce(F.col(path), F.lit(default))
