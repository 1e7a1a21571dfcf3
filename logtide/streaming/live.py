"""Traffic per ten minutes, kept up to date while log files arrive.

Each micro-batch is reduced to counts per window and address, which are stored
and added up when read. So addresses are counted exactly, a file may come in any
batch, and the stream keeps no state. Whether a hit is late depends only on its
own row: on how long after its time the line arrived. Late hits count in no
window and are stored apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions import dates, urls
from logtide.operators.parse import parse_access_log
from logtide.session import remove_own_folder
from logtide.sources.writes import stage
from logtide.streaming import spool
from logtide.streaming.parts import PartWriter, read_parts

ALLOWED_DELAY = "2 hours"
COUNTS_SCHEMA = "window_start timestamp_ntz, ip string, pv bigint, errors bigint"
LATE_SCHEMA = "file string, arrived_at timestamp_ntz, ip string, time timestamp_ntz, status string"


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "ip").agg(F.sum("pv").alias("pv"), F.sum("errors").alias("errors"))


def timed_hits(lines: DataFrame, allowed_delay: str = ALLOWED_DELAY) -> DataFrame:
    """Hits of streamed lines with their own time and status, and whether they are late."""
    parsed = parse_access_log(lines.select("file", "arrived_at", "line"), fields=["ip", "ts", "request", "status", "error"])
    hits = parsed.where(F.col("error").isNull() & ~urls.is_static(F.col("request")))
    late = F.col("arrived_at") > F.col("ts") + F.expr(f"INTERVAL {allowed_delay}")
    return hits.select("file", "arrived_at", "ip", F.col("ts").alias("time"), "status", late.alias("late"))


def stream_traffic(
    spark: SparkSession,
    source: str | DataFrame,
    counts_dir: str,
    late_dir: str,
    checkpoint: str,
    allowed_delay: str = ALLOWED_DELAY,
    max_files_per_trigger: int = spool.DEFAULT_MAX_FILES,
    available_now: bool = True,
) -> StreamingQuery:
    """Store page views and server errors per ten minutes and address, and late hits apart."""
    counts_writer = PartWriter(counts_dir, COUNTS_SCHEMA, combine=_added_up)
    late_writer = PartWriter(late_dir, LATE_SCHEMA)

    def count(batch: DataFrame, batch_id: int) -> None:
        owner, scratch = spool.owner_of(batch, counts_dir, source), spool.scratch_dir(counts_dir, batch_id)
        hits = stage(batch, scratch)
        failed = F.col("status").rlike("^5[0-9]{2}$")
        counts = hits.where("not late").groupBy(dates.ten_minute_bucket(F.col("time")).alias("window_start"), "ip")
        counts_writer.append(counts.agg(F.count("*").alias("pv"), F.count_if(failed).alias("errors")), owner, batch_id)
        late_writer.append(hits.where("late").drop("late"), owner, batch_id)
        remove_own_folder(batch.sparkSession, scratch)

    lines = spool.lines_of(spark, source, max_files_per_trigger, None)
    return spool.start(timed_hits(lines, allowed_delay), count, checkpoint, available_now, None)


def read_traffic(spark: SparkSession, counts_dir: str) -> DataFrame:
    """``window_start, pv, ip, errors``: page views, distinct addresses and server errors per ten minutes."""
    counts = _added_up(read_parts(spark, counts_dir, COUNTS_SCHEMA))
    return counts.groupBy("window_start").agg(
        F.sum("pv").alias("pv"), F.count("ip").alias("ip"), F.sum("errors").alias("errors")
    )


def read_late_hits(spark: SparkSession, late_dir: str) -> DataFrame:
    return read_parts(spark, late_dir, LATE_SCHEMA)
