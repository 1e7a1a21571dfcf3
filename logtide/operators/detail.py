"""The keyed detail table: complete records, row keys, last hit per key, merge.

A detail row is one kept hit per address and calendar day, keyed
``ip:yyyyMMdd`` from the hit's own time (``ip:`` when that time does not
parse). Among records sharing a key, the last one in source order wins,
whatever its time. Source order is ``(file, line_no)`` here, or any other
orderable position columns the caller names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import dates
from logtide.schemas import DETAIL_COLUMNS

ORDER = ("file", "line_no")


def cleaned_text_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Read ``ip TAB time TAB url`` by position: missing fields are null, empty ones empty.

    Fields after the third are ignored and nothing is trimmed.
    """
    fields = F.split(F.col(value), "\t")
    rest = [c for c in lines.columns if c != value]
    return lines.select(
        *rest,
        F.get(fields, 0).alias("ip"),
        F.get(fields, 1).alias("time"),
        F.get(fields, 2).alias("url"),
    )


def complete_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value, trailing tabs removed, splits into exactly three fields.

    ``a TAB t TAB x TAB`` is kept with url ``x``; ``a TAB t TAB`` (an empty
    url), ``a TAB t``, four fields and the empty value are dropped.
    """
    fields = F.split(F.expr(f"trim(TRAILING '\\t' FROM `{value}`)"), "\t")
    rest = [c for c in lines.columns if c != value]
    return (
        lines.select(*rest, fields.alias("_f"))
        .where(F.size("_f") == 3)
        .select(*rest, F.col("_f")[0].alias("ip"), F.col("_f")[1].alias("time"), F.col("_f")[2].alias("url"))
    )


def detail_row_keys(records: DataFrame) -> DataFrame:
    """Add ``day`` (``yyyyMMdd`` of the strictly read time, or null) and ``row_key``."""
    day = dates.compact_day(F.col("time"))
    return records.withColumn("day", day).withColumn(
        "row_key", F.concat(F.col("ip"), F.lit(":"), F.coalesce(F.col("day"), F.lit("")))
    )


def last_hit_per_key(keyed: DataFrame, order: Sequence[str] = ORDER, keep_order: bool = True) -> DataFrame:
    """One row per ``row_key``: the record last in ``order``.

    A ``max_by`` aggregate, not a window: each task first keeps the last
    record of every key it holds (partial aggregation), so a key that holds
    a third of all rows is reduced before the shuffle and never sorted as
    one group.
    """
    payload = ["ip", "time", "url", "day"] + (list(order) if keep_order else [])
    winner = F.max_by(F.struct(*payload), F.struct(*order)).alias("w")
    out = keyed.groupBy("row_key").agg(winner)
    return out.select("row_key", *[F.col(f"w.{c}").alias(c) for c in payload])


def project_detail(rows: DataFrame) -> DataFrame:
    return rows.select(*DETAIL_COLUMNS)


def batch_from_lines(lines: DataFrame, order: Sequence[str] = ORDER) -> DataFrame:
    """Cleaned text lines with positions to one detail row per key."""
    return project_detail(last_hit_per_key(detail_row_keys(complete_records(lines)), order, keep_order=False))


def merge_detail(old: DataFrame, batch: DataFrame) -> DataFrame:
    """The table after a load: keys of ``batch`` replaced or added, all others kept.

    Old rows whose key is not in the batch stay unchanged, even on days the
    batch touches.
    """
    kept = old.join(batch.select("row_key"), "row_key", "left_anti")
    return project_detail(kept).unionByName(project_detail(batch))
