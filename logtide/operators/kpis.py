"""Daily KPIs: page views, registration requests, distinct IPs and bounces.

All four KPIs come from one scan through a two-level aggregate:

1. group by ``(logdate, key_ip)``: ``n`` hits and ``r`` registration hits;
2. group by ``logdate``: ``pv = sum(n)``, ``reguser = sum(r)``,
   ``ip = count(key_ip)`` and ``jumper = count_if(n = 1 and key_ip is not null)``.

Both levels are hash aggregates with a partial (map-side) step, so a crawler
address that makes a third of a day's lines is combined inside each task
before anything is shuffled; no step collects an address's hits into one
task. Lines that are not hits enter with ``key_ip`` null and zero flags,
which keeps every log day of the input in the result (with zeros) without a
second scan or a join; null addresses never count as an IP or a bounce.

Inputs are the frames of ``clean.kpi_inputs`` (raw lines) or
``clean.kpi_inputs_from_hits`` (a stored fact table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.schemas import SUMMARY_COLUMNS

# Relative standard deviation of the distinct-IP estimate; 1% keeps every
# day's estimate well within 5% of the exact count.
APPROX_RSD = 0.01


def ip_day_counts(inputs: DataFrame) -> DataFrame:
    """Per ``(logdate, key_ip)``: ``n`` hits and ``r`` registration hits.

    The row with ``key_ip`` null carries the null-ip hits (and the non-hit
    lines, which add 0), so ``sum(n)`` over a day is its page views.
    """
    return inputs.groupBy("logdate", "key_ip").agg(
        F.sum("is_hit").cast("long").alias("n"),
        F.sum("is_reg").cast("long").alias("r"),
    )


def address_counts(counts: DataFrame) -> DataFrame:
    """Hits and registrations per log day and non-null address."""
    return counts.where(F.col("key_ip").isNotNull()).select(
        "logdate", F.col("key_ip").alias("ip"), F.col("n").alias("hits"), F.col("r").alias("registrations")
    )


def single_hit_ips(counts: DataFrame) -> DataFrame:
    """Addresses with exactly one hit on a log day; ``times`` is always 1."""
    return counts.where(F.col("key_ip").isNotNull() & (F.col("n") == 1)).select(
        "logdate", F.col("key_ip").alias("ip"), F.col("n").alias("times")
    )


def summarize(counts: DataFrame) -> DataFrame:
    """One summary row per log day from the per-address counts."""
    has_ip = F.col("key_ip").isNotNull()
    return counts.groupBy("logdate").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("pv"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("reguser"),
        F.count("key_ip").cast("long").alias("ip"),
        F.count_if(has_ip & (F.col("n") == 1)).cast("long").alias("jumper"),
    )


def daily_summary(inputs: DataFrame) -> DataFrame:
    """``logdate, pv, reguser, ip, jumper`` for every log day of the input."""
    return summarize(ip_day_counts(inputs)).select(*SUMMARY_COLUMNS)


def approx_unique_ips(inputs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-null addresses per log day (HyperLogLog++).

    One aggregate with a fixed-size sketch per day and task, insensitive to
    row order and repeats; a day without hits gives exactly 0.
    """
    return inputs.groupBy("logdate").agg(F.approx_count_distinct("key_ip", rsd).cast("long").alias("ip_estimate"))


def zero_fill(summary: DataFrame, days: DataFrame) -> DataFrame:
    """One row per day of ``days`` (column ``logdate``), zeros where ``summary`` has none.

    ``days`` holds one row per requested label, so its size is that of a
    calendar range and the join is planned as a broadcast by size.
    """
    joined = days.select("logdate").distinct().join(summary, "logdate", "left")
    return joined.select(
        "logdate",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SUMMARY_COLUMNS[1:]],
    )


def labels_frame(spark: SparkSession, labels: Sequence[str]) -> DataFrame:
    """A one-column ``logdate`` frame of requested day labels."""
    schema = T.StructType([T.StructField("logdate", T.StringType())])
    return spark.createDataFrame([(x,) for x in labels], schema)
