"""Visits: the hits of one address without a long pause, and how far they get towards a goal.

A hit belongs to a new visit when it comes ``pause`` seconds or more after the
address's previous hit. Two hits within one slot of that length, counted from
midnight, are always closer than that. So hits are first reduced to one row per
address and slot, and only these rows are put in order. An address that makes a
third of all hits leaves a few dozen rows a day.

Hits are ordered by their own time, then file and line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtide.functions import dates, urls

PAUSE = 30 * 60
# What marks the steps on the way to becoming a member, in order.
REGISTRATION_PATH = ("forum.php?mod=forumdisplay", "forum.php?mod=viewthread", urls.REGISTRATION_MARKER)


def _slotted(hits: DataFrame, pause: int) -> DataFrame:
    """Hits with an address, with their ``second`` since 1970 as written, and its ``slot``."""
    named = hits.where(F.col("ip").isNotNull()).withColumn("second", dates.wall_seconds(F.col("time")))
    return named.withColumn("slot", F.floor(F.col("second") / pause))


def _begins(order: WindowSpec, pause: int) -> Column:
    """Whether a visit begins with a slot: it is the address's first, or its ``first`` second follows a pause."""
    return F.coalesce(F.col("first") - F.lag("last").over(order) >= pause, F.lit(True))


def visits(hits: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per visit: ``ip, start_time, end_time, hits, entry_url, exit_url``.

    Slots are sorted once. In that order, a visit's last slot takes over what
    its first slot set aside, so the slots are not sorted again by visit. They
    carry no more than that needs, and a single hit's URL only once.
    """
    place = F.struct("second", "file", "line_no", "url")
    slots = _slotted(hits, pause).repartition("ip", "slot").groupBy("ip", "slot").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("hits")
    )
    slots = slots.select(
        "ip",
        "slot",
        "hits",
        F.col("first.second").alias("first"),
        F.col("last.second").alias("last"),
        F.col("first.url").alias("entry_url"),
        F.when(F.col("hits") > 1, F.col("last.url")).alias("exit_url"),
    )
    order = Window.partitionBy("ip").orderBy("slot")
    ends = F.coalesce(F.lead("first").over(order) - F.col("last") >= pause, F.lit(True))
    placed = slots.withColumns({"begins": _begins(order, pause), "ends": ends, "total": F.sum("hits").over(order)})
    start = F.when(F.col("begins"), F.struct("first", "entry_url", (F.col("total") - F.col("hits")).alias("earlier")))
    found = placed.withColumn("start", F.last(start, ignorenulls=True).over(order)).where("ends")
    return found.select(
        "ip",
        dates.wall_time(F.col("start.first")).alias("start_time"),
        dates.wall_time(F.col("last")).alias("end_time"),
        (F.col("total") - F.col("start.earlier")).alias("hits"),
        F.col("start.entry_url").alias("entry_url"),
        F.when(F.col("hits") > 1, F.col("exit_url")).otherwise(F.col("entry_url")).alias("exit_url"),
    )


def _walked(states: Column, start: int) -> Column:
    """The step reached from ``start`` by going through ``states`` in order; each gives the next step by the last one."""
    return F.aggregate(states, F.lit(start), lambda at, state: F.get(state, at))


def step_reach(hits: DataFrame, steps: Sequence[str] = REGISTRATION_PATH, pause: int = PAUSE) -> DataFrame:
    """``day, step, visits, ips``: visits, by the day they begin, that reach each of ``steps`` in order.

    A step is reached by a hit whose URL contains its text, after the hit that
    reached the step before. Other hits may lie between. Every visit reaches
    step 0.

    Hits are not gathered by visit. Those of an address in one second become a
    table from the step reached before to the one reached after it; tables of
    a slot, and then of a visit, are applied in turn.
    """
    n = len(steps)
    fits = F.array(*[F.col("url").contains(s) for s in steps])
    marked = _slotted(hits, pause).withColumn("fits", fits)
    useful = F.when(F.array_contains("fits", True), F.struct("file", "line_no", "fits"))  # sets, so copies count once
    seconds = marked.repartition("ip", "slot").groupBy("ip", "slot", "second").agg(F.collect_set(useful).alias("found"))
    moves = F.transform(F.array_sort("found"), lambda h: h.fits)
    after = [
        F.aggregate(moves, F.lit(k), lambda at, fit: F.when(F.coalesce(F.get(fit, at), F.lit(False)), at + 1).otherwise(at))
        for k in range(n + 1)
    ]
    seconds = seconds.select("ip", "slot", "second", F.when(F.size("found") > 0, F.array(*after)).alias("after"))
    step = F.when(F.col("after").isNotNull(), F.struct("second", "after"))
    slots = seconds.groupBy("ip", "slot").agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.transform(F.array_sort(F.collect_list(step)), lambda s: s.after).alias("moves"),
    )
    slots = slots.withColumn("after", F.array(*[_walked(F.col("moves"), k) for k in range(n + 1)])).drop("moves")
    order = Window.partitionBy("ip").orderBy("slot")
    slots = slots.withColumn("begun", F.when(_begins(order, pause), F.col("first")))
    slots = slots.withColumn("visit", F.max("begun").over(order))
    walks = slots.groupBy("ip", "visit").agg(F.collect_list(F.struct("slot", "after")).alias("moves"))
    reached = walks.select(
        "ip",
        F.date_format(F.date_from_unix_date(F.floor(F.col("visit") / 86400).cast("int")), "yyyyMMdd").alias("day"),
        _walked(F.transform(F.array_sort("moves"), lambda s: s.after), 0).alias("reached"),
    )
    levels = range(n + 1)
    by_address = reached.groupBy("day", "ip").agg(
        F.max("reached").alias("most"), *[F.count_if(F.col("reached") >= k).alias(f"v{k}") for k in levels]
    )
    by_day = by_address.groupBy("day").agg(
        *[F.struct(F.sum(f"v{k}").alias("visits"), F.count_if(F.col("most") >= k).alias("ips")).alias(f"s{k}") for k in levels]
    )
    rows = F.array(*[F.struct(F.lit(k).alias("step"), F.col(f"s{k}.visits"), F.col(f"s{k}.ips")) for k in levels])
    return by_day.select("day", F.inline(rows))
