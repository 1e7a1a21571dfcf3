"""Date and time expressions: compact times, report days, arrival buckets.

Everything works on ``timestamp_ntz`` or on text, so results do not depend
on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyyMMddHHmmss with every field in range; the calendar check comes after.
_COMPACT = r"^[0-9]{4}[0-9]{2}[0-9]{2}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$"


def compact_timestamp(text: Column) -> Column:
    """Read ``yyyyMMddHHmmss`` strictly as ``timestamp_ntz``; null if invalid.

    Seven digits, an inner space, 30 February or a 32nd day give null.
    """
    ts = F.try_make_timestamp_ntz(
        text.substr(1, 4).try_cast("int"),
        text.substr(5, 2).try_cast("int"),
        text.substr(7, 2).try_cast("int"),
        text.substr(9, 2).try_cast("int"),
        text.substr(11, 2).try_cast("int"),
        text.substr(13, 2).try_cast("int"),
    )
    return F.when(text.rlike(_COMPACT), ts)


def compact_day(text: Column) -> Column:
    """``yyyyMMdd`` of a strictly valid ``yyyyMMddHHmmss`` time, else null."""
    return F.when(compact_timestamp(text).isNotNull(), text.substr(1, 8))


def wall_seconds(text: Column) -> Column:
    """Seconds from 1970 to a valid ``yyyyMMddHHmmss`` time as written, with no zone or daylight saving."""
    day = F.unix_date(F.make_date(*[text.substr(at, n).cast("int") for at, n in ((1, 4), (5, 2), (7, 2))]))
    hour, minute, second = (text.substr(at, 2).cast("long") for at in (9, 11, 13))
    return day.cast("long") * 86400 + hour * 3600 + minute * 60 + second


def wall_time(second: Column) -> Column:
    """The ``yyyyMMddHHmmss`` time that ``wall_seconds`` turned into ``second``."""
    day, rest = F.date_from_unix_date(F.floor(second / 86400).cast("int")), F.pmod(second, F.lit(86400))
    date = (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).cast("long")
    clock = F.floor(rest / 3600) * 10000 + F.floor(rest / 60) % 60 * 100 + rest % 60
    return F.lpad((date * 1000000 + clock).cast("string"), 14, "0")


def previous_day_label(run_at: Column) -> Column:
    """Log day a run reports on: the calendar day before its date, ``yyyy_MM_dd``.

    ``to_date`` of a ``timestamp_ntz`` involves no zone shift, so a run at
    00:00:00 and one at 23:59:59 give the same label.
    """
    return F.date_format(F.date_sub(F.to_date(run_at), 1), "yyyy_MM_dd")


def ten_minute_bucket(ts: Column) -> Column:
    """``ts`` rounded down to a whole multiple of ten minutes of the day.

    ``window`` keeps the ``timestamp_ntz`` type, so 23:59:59 gives 23:50:00
    and 00:00:00 stays, with no zone involved.
    """
    return F.window(ts, "10 minutes").start


def iso_date(ts: Column) -> Column:
    """Date of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def label_of(day: _dt.date) -> str:
    """Python date as a ``yyyy_MM_dd`` log-day label."""
    return day.strftime("%Y_%m_%d")


def labels_between(first: _dt.date, last: _dt.date) -> list[str]:
    """Every calendar day from ``first`` to ``last`` inclusive, as labels."""
    n = (last - first).days
    return [label_of(first + _dt.timedelta(days=i)) for i in range(n + 1)]


def yesterday_of(run_at: _dt.datetime | _dt.date) -> str:
    """Label of the day before ``run_at``'s calendar date."""
    d = run_at.date() if isinstance(run_at, _dt.datetime) else run_at
    return label_of(d - _dt.timedelta(days=1))
