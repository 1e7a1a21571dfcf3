"""Column expressions that split a Common Log Format line into its fields.

A line looks like::

    203.0.113.9 - - [14/Mar/2025:08:15:02 +0100] "GET /static/logo.png HTTP/1.1" 200 512

Every expression here is a Spark built-in (string search, two small regexes,
``try_make_timestamp_ntz``), so parsing runs inside whole-stage code
generation with no Python in the hot path and never throws on bad input:
a line that cannot be parsed gets an ``error`` instead of failing the job.
The expressions are small on purpose: ``operators.parse`` applies them in
stages so that each one is evaluated once per line.

Rules:

* ``ip``: the trimmed text before the first ``- -``; without ``- -`` (an
  authenticated user in that place) the first token of the trimmed line.
* ``time``: the trimmed text between the first ``[`` and the first zone
  marker ``+hhmm]`` or ``-hhmm]``, read strictly as ``d/MMM/yyyy:HH:mm:ss``
  (day of one or two digits, case-sensitive English month abbreviation, a
  real calendar date) and written as ``yyyyMMddHHmmss``. The wall clock is
  kept; the zone is exposed separately as ``tz_offset``.
* ``request``: the text between the first and the last double quote, so
  inner quotes survive.
* ``status`` and ``traffic``: the first two single-space tokens of the
  trimmed text after the last quote; both stay strings (``-`` is legal).
* ``error``: ``bad_time``, else ``bad_request`` (fewer than two quotes), else
  ``bad_tail`` (fewer than two tokens after the last quote), else null.

"Trimmed" follows the JVM's ``String.trim``: every character up to U+0020
(spaces, tabs, ``\\r`` and other control characters) is removed at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# English month abbreviations, in calendar order, as written in log times.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# The bracketed section: everything up to the first '[', then the shortest
# text that ends in a zone marker such as '+0800]' or '-0700]'.
_BRACKET = r"^[^\[]*\[(.*?[+-][0-9]{4})\]"

# A strict d/MMM/yyyy:HH:mm:ss stamp; the calendar check comes after.
_STAMP = (
    r"^[0-9]{1,2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
)


def month_number(abbrev: Column) -> Column:
    """Calendar number (1-12) of an English month abbreviation, null if unknown."""
    pairs = [x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))]
    return F.element_at(F.create_map(*pairs), abbrev)


def java_trim(c: Column) -> Column:
    """Trim every character up to U+0020 from both ends."""
    return F.btrim(c, F.lit(TRIM_CHARS))


def parse_ip(line: Column) -> Column:
    """Visitor address: text before the first ``- -``, else the first token."""
    before = java_trim(F.substring_index(line, "- -", 1))
    first_token = F.substring_index(java_trim(line), " ", 1)
    return F.when(line.contains("- -"), before).otherwise(first_token)


def bracket_text(line: Column) -> Column:
    """Text between the first ``[`` and the first zone marker's ``]``, zone included."""
    return F.regexp_extract(line, _BRACKET, 1)


def zone_of_bracket(bracket: Column) -> Column:
    """Zone text such as ``+0800``, or the empty string when absent."""
    return F.when(F.length(bracket) >= 5, F.substring(bracket, -5, 5)).otherwise(F.lit(""))


def stamp_of_bracket(bracket: Column) -> Column:
    """Trimmed text before the zone: the ``d/MMM/yyyy:HH:mm:ss`` stamp."""
    return java_trim(bracket.substr(F.lit(1), F.length(bracket) - 5))


def stamp_parts(stamp: Column) -> Column:
    """``[day, month, year, hour, minute, second]`` of a well-shaped stamp, else null.

    The regex pins the shape, so ``may`` or ``003`` give null; the calendar
    check is left to ``parts_timestamp``.
    """
    return F.when(stamp.rlike(_STAMP), F.split(stamp, "[/:]"))


def parts_timestamp(parts: Column) -> Column:
    """The parts as a ``timestamp_ntz``; null for impossible dates such as 30 February.

    No time zone is involved, so the wall clock is kept.
    """
    return F.try_make_timestamp_ntz(
        F.get(parts, 2).try_cast("int"),
        month_number(F.get(parts, 1)),
        F.get(parts, 0).try_cast("int"),
        F.get(parts, 3).try_cast("int"),
        F.get(parts, 4).try_cast("int"),
        F.get(parts, 5).try_cast("int"),
    )


def parts_compact(parts: Column) -> Column:
    """The parts written as ``yyyyMMddHHmmss`` text, with no zone conversion."""
    return F.concat(
        F.get(parts, 2),
        F.lpad(month_number(F.get(parts, 1)).cast("string"), 2, "0"),
        F.lpad(F.get(parts, 0), 2, "0"),
        F.get(parts, 3),
        F.get(parts, 4),
        F.get(parts, 5),
    )


def request_bounds(line: Column) -> tuple[Column, Column]:
    """1-based positions of the first and the last double quote (0 if none)."""
    first = F.instr(line, '"')
    last = F.length(line) - F.length(F.substring_index(line, '"', -1))
    return first, last


def tail_text(line: Column) -> Column:
    """Trimmed text after the last double quote."""
    return java_trim(F.substring_index(line, '"', -1))


def tail_token(tail: Column, n: int) -> Column:
    """The n-th (1-based) single-space token of the tail."""
    return F.substring_index(F.substring_index(tail, " ", n), " ", -1)


def has_two_tokens(tail: Column) -> Column:
    return F.instr(tail, " ") > 0
