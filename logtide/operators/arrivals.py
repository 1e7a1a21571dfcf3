"""Which hourly log files arrived, and when a server's log day was complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# <server>_access_<yyyy_MM_dd>_<HH>00.log
FILE_NAME = r"(?s)^(.+)_access_([0-9]{4}_[0-9]{2}_[0-9]{2})_([01][0-9]|2[0-3])00\.log\z"


def hourly_files(lines: DataFrame) -> DataFrame:
    """``server, day, hour, arrived_at`` of each hourly file; files with other names or impossible dates are left out."""
    files = lines.groupBy("file").agg(F.max("arrived_at").alias("arrived_at"))
    server, label, hour = (F.regexp_extract("file", FILE_NAME, g) for g in (1, 2, 3))
    named = files.where(F.col("file").rlike(FILE_NAME)).select(
        server.alias("server"), F.try_to_date(label, "yyyy_MM_dd").alias("day"), hour.alias("hour"), "arrived_at"
    )
    return named.where(F.col("day").isNotNull())


def log_arrivals(files: DataFrame) -> DataFrame:
    """``server, logdate, missing_hours, complete_at`` for every server and every day from the first to the last of ``files``.

    ``files`` has one row per server, day and hour (see ``hourly_files``) and
    is read several times. ``complete_at`` is when the last file of a day
    arrived, and null while one is missing.
    """
    days = files.groupBy("server", "day").agg(F.collect_set("hour").alias("hours"), F.max("arrived_at").alias("last"))
    first, last = (files.select(f("day")).scalar() for f in (F.min, F.max))
    expected = files.select("server").distinct().select("server", F.explode(F.sequence(first, last)).alias("day"))
    hours = F.array(*[F.lit(f"{h:02d}") for h in range(24)])
    missing = F.array_except(hours, F.coalesce("hours", F.array().cast("array<string>")))
    found = expected.join(days, ["server", "day"], "left").withColumn("missing", missing)
    return found.select(
        "server",
        F.date_format("day", "yyyy_MM_dd").alias("logdate"),
        F.array_join("missing", ",").alias("missing_hours"),
        F.when(F.size("missing") == 0, F.col("last")).alias("complete_at"),
    )
