"""Parse raw log lines into fields, and set aside the lines that fail.

``parse_access_log`` is a few projections of built-in expressions: it needs no
shuffle, keeps any extra input columns (``logdate``, ``file``, ``line_no``,
a ``seq`` position) and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import clf

BAD_TIME = "bad_time"
BAD_REQUEST = "bad_request"
BAD_TAIL = "bad_tail"
ERRORS = (BAD_TIME, BAD_REQUEST, BAD_TAIL)

PARSED_FIELDS = ["ip", "time", "tz_offset", "request", "status", "traffic", "error"]


def parse_access_log(
    raw: DataFrame, line_col: str = "line", keep_line: bool = False, fields: Sequence[str] = PARSED_FIELDS
) -> DataFrame:
    """Split every line into ip, time, tz_offset, request, status, traffic, error.

    One output row per input row, repeats included. Columns other than the
    line are passed through in front of the parsed fields; ``keep_line``
    also keeps the raw line. Name the ``fields`` you need to compute only
    those; ``ts``, the time as ``timestamp_ntz``, is there on request. When ``error`` is set, only ``ip`` and ``error`` are non-null.

    The work is staged so that each costly piece (the bracket regex, the
    split stamp, the calendar check) is computed once per line and later
    steps read it as a column. The parsed fields then leave through a
    one-row ``inline`` generator: filters on them (hits only, errors only)
    stay above it instead of being pushed into the scan with every parse
    expression inlined, which would parse each line again inside the
    filter. Filters on the passed-through columns (``logdate``) are still
    pushed down to the scan.
    """
    line = F.col(line_col)
    passthrough = [c for c in raw.columns if c != line_col]
    first_quote, last_quote = clf.request_bounds(line)
    staged = (
        raw.withColumns(
            {
                "_bracket": clf.bracket_text(line),
                "_q1": first_quote,
                "_q2": last_quote,
                "_tail": clf.tail_text(line),
            }
        )
        .withColumn("_stamp", clf.stamp_of_bracket(F.col("_bracket")))
        .withColumn("_parts", clf.stamp_parts(F.col("_stamp")))
        .withColumn("_ts", clf.parts_timestamp(F.col("_parts")))
    )
    q1, q2, tail = F.col("_q1"), F.col("_q2"), F.col("_tail")
    error = (
        F.when(F.col("_ts").isNull(), F.lit(BAD_TIME))
        .when(~((q1 > 0) & (q2 > q1)), F.lit(BAD_REQUEST))
        .when(~clf.has_two_tokens(tail), F.lit(BAD_TAIL))
    )
    staged = staged.withColumn("_error", error)
    ok = F.col("_error").isNull()
    parts = {
        "ip": clf.parse_ip(line),
        "time": F.when(ok, clf.parts_compact(F.col("_parts"))),
        "tz_offset": F.when(ok, clf.zone_of_bracket(F.col("_bracket"))),
        "request": F.when(ok, line.substr(q1 + 1, q2 - q1 - 1)),
        "status": F.when(ok, clf.tail_token(tail, 1)),
        "traffic": F.when(ok, clf.tail_token(tail, 2)),
        "error": F.col("_error"),
        "ts": F.when(ok, F.col("_ts")),
    }
    kept = passthrough + ([line_col] if keep_line else [])
    parsed = F.inline(F.array(F.struct(*[parts[n].alias(n) for n in fields])))
    return staged.select(*[F.col(c) for c in kept], parsed)


def rejected_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Input rows whose parse sets an error, with the line unchanged and the error.

    Parsed lines plus rejected lines equal the input rows.
    """
    parsed = parse_access_log(raw, line_col, keep_line=True, fields=["error"])
    return parsed.where(F.col("error").isNotNull()).select(*[F.col(c) for c in raw.columns], "error")


def reject_counts(rejects: DataFrame, by: tuple[str, ...] = ("logdate", "error")) -> DataFrame:
    """Number of rejected lines per log day and reason; absent pairs give no row."""
    return rejects.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"))
