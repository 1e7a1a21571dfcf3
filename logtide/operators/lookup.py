"""Answer lookup requests: the rows of an address within a time range.

A lookup ``(lookup_id, ip, start_time, end_time)`` matches a row when the
ip is equal as an exact string (a null lookup ip matches every row) and
``start_time <= time < end_time`` as ``yyyyMMddHHmmss`` text, a null bound
being open. Rows whose time is not a valid time (detail rows with a null
day) only match lookups with no bound at all.

The rows are joined with the lookups in one pass and no cross join: each row
carries two keys, its address and its hour, and each lookup is keyed by its
address or, for any address, by the hours of the data that its range
touches. The hours come from the data itself, so an open bound or a stray
year adds no hour without rows. The keyed lookups are broadcast when their
counted size is within ``MAX_BROADCAST_ROWS``; beyond it both sides are
shuffled and adaptive execution splits a hot address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators import sizing

NO_TIME = "none"

# Lookup rows (after expanding ranges to hours) up to this many are broadcast.
MAX_BROADCAST_ROWS = sizing.MAX_BROADCAST_ROWS


def _hour(time: Column) -> Column:
    return time.substr(1, 10)


def _address_key(ip: Column) -> Column:
    return F.concat(F.lit("ip "), ip)


def _keyed_lookups(lookups: DataFrame, hours: DataFrame) -> DataFrame:
    """One row per lookup and key it can match; ``hours`` is one row with the hours of the data."""
    start, end, key = F.col("start_time"), F.col("end_time"), F.col("_key")
    touched = (start.isNull() | (key >= _hour(start))) & (end.isNull() | (key <= _hour(end)))
    unbounded = start.isNull() & end.isNull()
    by_address = lookups.where("ip is not null").withColumn("_key", _address_key(F.col("ip")))
    any_address = lookups.where("ip is null").withColumn("_hours", hours.scalar()).withColumn("_key", F.explode("_hours"))
    any_address = any_address.where(F.when(key == NO_TIME, unbounded).otherwise(touched)).drop("_hours")
    return by_address.unionByName(any_address).select("lookup_id", "start_time", "end_time", "_key")


def match_lookups(lookups: DataFrame, rows: DataFrame, valid_time: Column | None = None) -> DataFrame:
    """One row per matching ``(lookup, row)``: ``lookup_id`` then the row's columns.

    ``rows`` needs ``ip`` and ``time``; ``valid_time`` tells which rows have
    a real time (default: all non-null times).
    """
    valid = valid_time if valid_time is not None else F.col("time").isNotNull()
    hour = F.when(valid, _hour(F.col("time"))).otherwise(NO_TIME)
    hours = rows.select(hour.alias("hour")).agg(F.collect_set("hour"))
    keyed = _keyed_lookups(lookups.select("lookup_id", "ip", "start_time", "end_time"), hours)
    keyed = sizing.for_join(keyed, MAX_BROADCAST_ROWS).alias("l")

    keys = F.explode(F.array(_address_key(F.col("ip")), hour))
    found = rows.select("*", valid.alias("_valid"), keys.alias("_key")).alias("r").join(keyed, "_key")
    start, end, time = F.col("l.start_time"), F.col("l.end_time"), F.col("r.time")
    in_range = F.col("_valid") & (start.isNull() | (time >= start)) & (end.isNull() | (time < end))
    unbounded = start.isNull() & end.isNull()
    return found.where(in_range | unbounded).select("lookup_id", *[F.col(f"r.{c}") for c in rows.columns])


def lookup_hits(lookups: DataFrame, hits: DataFrame) -> DataFrame:
    """Matching hits: ``lookup_id, logdate, file, line_no, ip, time, url``."""
    rows = hits.select("logdate", "file", "line_no", "ip", "time", "url")
    return match_lookups(lookups, rows)


def lookup_detail(lookups: DataFrame, detail: DataFrame) -> DataFrame:
    """Matching detail rows: ``lookup_id, row_key, ip, time, url, day``.

    A row with a null day has no valid time and only matches lookups
    without bounds. Days outside the ranges of all lookups are not read.
    """
    first = lookups.agg(F.min(F.coalesce(F.col("start_time").substr(1, 8), F.lit("")))).scalar()
    last = lookups.agg(F.max(F.coalesce(F.col("end_time").substr(1, 8), F.lit("~")))).scalar()
    day = F.col("day")
    rows = detail.select("row_key", "ip", "time", "url", "day").where(day.isNull() | ((day >= first) & (day <= last)))
    return match_lookups(lookups, rows, valid_time=F.col("day").isNotNull())


def lookup_days(lookups: DataFrame, detail: DataFrame) -> DataFrame:
    """Detail rows of the day (and address, if not null) that each lookup names.

    ``detail`` is partitioned by ``day``, and only the partitions of the named
    days are read. The days, at most one per calendar day, are fetched first.
    """
    days = [r[0] for r in lookups.where("day is not null").select("day").distinct().collect()]
    wanted = lookups.select("lookup_id", F.col("ip").alias("_ip"), F.col("day").alias("_day"))
    rows = ["row_key", "ip", "time", "url", "day"]
    same_day, detail = F.col("day") == F.col("_day"), detail.where(F.col("day").isin(days))
    exact = detail.join(sizing.for_join(wanted.where("_ip is not null")), same_day & (detail.ip == F.col("_ip")))
    any_address = detail.join(sizing.for_join(wanted.where("_ip is null")), same_day)
    return exact.select("lookup_id", *rows).unionByName(any_address.select("lookup_id", *rows))
