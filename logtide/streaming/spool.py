"""Structured Streaming over a watched spool folder of finished log files.

A collector drops finished hourly files (``<server>_access_<yyyy_MM_dd>_<HH>00.log``)
into a folder; files must appear atomically (written elsewhere, then
renamed in). The jobs here read that folder with Spark's file source,
which records the files it has consumed in the query checkpoint:

* ``land_log_stream``: land every line with its file, line number, arrival
  bucket (ten minutes) and arrival date;
* ``stream_clean_hits``: parse and clean the lines into hits (by the log day
  in the file name) and rejected lines, in one pass per micro-batch;
* ``stream_daily_report``: keep the daily KPIs up to date from per-batch
  counts, so late files update their own day without any stream state.

Arrival time is the file's modification time on the spool folder (the
collector's clock when the finished file appeared), read in the session
time zone, so a replayed file keeps its bucket.

Exactly once: each micro-batch is stored as a part named by its stream and
number (``parts``), and only once if it is replayed after a failure, so a
restart from the checkpoint neither loses nor duplicates a file. Parts are
merged as they become many. Several
streams can share an output folder; the same source with a new checkpoint is
refused, because it would land every file again. A file is read however old
it is; give ``archive_dir`` to move finished files away and keep the listing
short. A stored table of lines (``table_stream``) can be read in place of a
spool folder. Line numbers of files are exact: they are recovered per batch from each input split's
offset (``text_logs.number_lines``), so a large file is never read whole by
one task or held as one row.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions import dates
from logtide.operators import clean, detail, kpis
from logtide.operators.clean import HIT, REJECTED
from logtide.schemas import DETAIL_COLUMNS, HITS, SPOOL_LINES, SUMMARY
from logtide.session import list_names, remove_own_folder, write_marker
from logtide.sources.text_logs import number_lines
from logtide.sources.writes import stage
from logtide.streaming.parts import PartWriter, current_parts, read_parts

# The log day in a spool file name: between 'access_' and the final '_HH00.log'.
LOGDATE_IN_SPOOL_NAME = r"access_(.*)_[0-9]{2}00\.log$"

DEFAULT_MAX_FILES = 100
# Spark's file source skips files older than this, compared with the newest; the largest value means never.
ANY_AGE = f"{2**63 - 1}ms"


def spool_stream(
    spark: SparkSession, spool_dir: str, max_files_per_trigger: int = DEFAULT_MAX_FILES, archive_dir: str | None = None
) -> DataFrame:
    """Lines of new files in ``spool_dir`` as a stream, tagged with their file and arrival.

    ``maxFilesPerTrigger`` bounds each micro-batch. Finished files move to
    ``archive_dir``, if given.
    Lines end at ``\n`` only, so a ``\r`` stays part of its line.
    """
    reader = (
        spark.readStream.schema("value string")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .option("lineSep", "\n")
    )
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    stream = reader.text(spool_dir)
    return stream.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
    )


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int = DEFAULT_MAX_FILES) -> DataFrame:
    """A stored Parquet table of lines (``file, arrived_at, line_no, line``) as a stream of its files."""
    reader = spark.readStream.schema(SPOOL_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxFileAge", ANY_AGE).parquet(path)


def _stream_of(batch: DataFrame) -> str:
    """The id that Spark keeps in the checkpoint of the query that runs ``batch``."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def owner_of(batch: DataFrame, out_dir: str, source: str | DataFrame) -> str:
    """The stream of this batch; stops if another checkpoint already lands the same folder in ``out_dir``."""
    spark, stream = batch.sparkSession, _stream_of(batch)
    if isinstance(source, str):
        owners = f"{out_dir}/_sources/{hashlib.sha256(source.encode()).hexdigest()[:20]}"
        known = list_names(spark, owners)
        if any(k != stream for k in known):
            raise ValueError(f"{source} is already read into {out_dir} with another checkpoint")
        if not known:
            write_marker(spark, f"{owners}/{stream}")
    return stream


def logdate_of_spool_file(file) -> F.Column:
    return F.regexp_extract(file, LOGDATE_IN_SPOOL_NAME, 1)


def scratch_dir(root: str, batch_id: int) -> str:
    """A folder for one attempt at one micro-batch (a replay gets a new one)."""
    return f"{root}/_scratch/batch={batch_id}-{uuid.uuid4().hex[:8]}"


def _numbered(batch: DataFrame, scratch: str) -> DataFrame:
    """A micro-batch with exact ``line_no`` per file, staged once under ``scratch`` unless it has them."""
    if "line_no" in batch.columns:
        return batch
    positioned = batch.withColumn("_mid", F.monotonically_increasing_id())
    positioned.write.mode("errorifexists").parquet(f"{scratch}/lines")
    snap = batch.sparkSession.read.parquet(f"{scratch}/lines")
    numbered = number_lines(snap.withColumnRenamed("file", "_name").withColumnRenamed("_path", "file"))
    return numbered.withColumnRenamed("file", "_path").withColumnRenamed("_name", "file")


def arrival_columns(arrived_at: F.Column) -> list[F.Column]:
    return [
        dates.ten_minute_bucket(arrived_at).alias("bucket"),
        dates.iso_date(arrived_at).alias("ingest_date"),
    ]


def arrival_buckets(spool: DataFrame) -> DataFrame:
    """Per file: arrival time, ten-minute arrival bucket and arrival date ``yyyy-MM-dd``."""
    files = spool.groupBy("file").agg(F.min("arrived_at").alias("arrived_at"))
    return files.select("file", "arrived_at", *arrival_columns(F.col("arrived_at")))


def start(df: DataFrame, fn, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def lines_of(spark: SparkSession, source: str | DataFrame, max_files: int, archive_dir: str | None) -> DataFrame:
    return spool_stream(spark, source, max_files, archive_dir) if isinstance(source, str) else source


LANDED_SCHEMA = (
    "file string, line_no bigint, line string, arrived_at timestamp_ntz, bucket timestamp_ntz, ingest_date string"
)


def land_log_stream(
    spark: SparkSession,
    source: str | DataFrame,
    landing_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES,
    archive_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Land new spool files into ``landing_dir``, partitioned by arrival date.

    Rows: ``file, line_no, line, arrived_at, bucket, ingest_date``. A late
    file lands under the day it arrived.
    """

    writer = PartWriter(landing_dir, LANDED_SCHEMA, ["ingest_date"])

    def land(batch: DataFrame, batch_id: int) -> None:
        owner = owner_of(batch, landing_dir, source)
        scratch = scratch_dir(landing_dir, batch_id)
        rows = _numbered(batch, scratch).select(
            "file", "line_no", "line", "arrived_at", *arrival_columns(F.col("arrived_at"))
        )
        writer.append(rows, owner, batch_id)
        remove_own_folder(batch.sparkSession, scratch)

    stream = lines_of(spark, source, max_files_per_trigger, archive_dir)
    return start(stream, land, checkpoint, available_now, None)


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed rows as a batch table."""
    return read_parts(spark, landing_dir, LANDED_SCHEMA)


HITS_SCHEMA = "ip string, time string, url string, file string, line_no bigint, logdate string"
REJECTS_SCHEMA = "file string, line_no bigint, line string, error string"


def stream_clean_hits(
    spark: SparkSession,
    source: str | DataFrame,
    hits_dir: str,
    rejects_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES,
    archive_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean new spool files into hits (partitioned by log day) and rejected lines.

    Each micro-batch is parsed once; hits go to ``hits_dir`` and rejects to
    ``rejects_dir``.
    """
    hits_writer = PartWriter(hits_dir, HITS_SCHEMA, ["logdate"])
    rejects_writer = PartWriter(rejects_dir, REJECTS_SCHEMA)

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        s, owner = batch.sparkSession, owner_of(batch, hits_dir, source)
        scratch = scratch_dir(hits_dir, batch_id)
        numbered = _numbered(batch, scratch).withColumn("logdate", logdate_of_spool_file(F.col("file")))
        labelled = clean.classify(numbered.select("logdate", "file", "line_no", "line"))
        staged = stage(labelled.where(F.col("outcome") != clean.STATIC), f"{scratch}/classified")
        hits = staged.where(F.col("outcome") == HIT).select("logdate", "file", "line_no", "ip", "time", "url")
        rejects = staged.where(F.col("outcome") == REJECTED).select("file", "line_no", "line", "error")
        hits_writer.append(hits, owner, batch_id)
        rejects_writer.append(rejects, owner, batch_id)
        remove_own_folder(s, scratch)

    stream = lines_of(spark, source, max_files_per_trigger, archive_dir)
    return start(stream, clean_batch, checkpoint, available_now, None)


def read_stream_hits(spark: SparkSession, hits_dir: str) -> DataFrame:
    return read_parts(spark, hits_dir, HITS_SCHEMA).select(*[f.name for f in HITS.fields])


def read_stream_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    return read_parts(spark, rejects_dir, REJECTS_SCHEMA)


COUNTS_SCHEMA = "key_ip string, n bigint, r bigint, logdate string"


def _added_up(counts: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("long").alias(c) for c in ("n", "r")]
    return counts.groupBy("logdate", "key_ip").agg(*sums).select("key_ip", "n", "r", "logdate")


def stream_daily_report(
    spark: SparkSession,
    source: str | DataFrame,
    counts_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES,
    archive_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day, per-address hit counts up to date from new spool files.

    Each micro-batch is parsed once and pre-aggregated by ``(logdate,
    key_ip)`` (partial aggregation before the shuffle), and its counts are
    stored in ``counts_dir`` partitioned by log day;
    ``read_stream_report`` adds the batches up into the daily KPIs. The
    stream holds no aggregation state, so nothing grows with the length of
    the history, and a file that arrives days late still updates its own
    day. Lines that are not hits keep their day in the counts with zero
    hits, so a day with no hits still has a row.
    """
    stream = lines_of(spark, source, max_files_per_trigger, archive_dir)

    writer = PartWriter(counts_dir, COUNTS_SCHEMA, ["logdate"], _added_up)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = kpis.ip_day_counts(batch).select("key_ip", "n", "r", "logdate")
        writer.append(counts, owner_of(batch, counts_dir, source), batch_id)

    inputs = clean.kpi_inputs(stream.select(logdate_of_spool_file(F.col("file")).alias("logdate"), "line"))
    return start(inputs, write, checkpoint, available_now, None)


def read_stream_report(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The daily KPIs from the streamed counts: ``logdate, pv, reguser, ip, jumper``."""
    return kpis.summarize(_added_up(read_parts(spark, counts_dir, COUNTS_SCHEMA))).select(*[f.name for f in SUMMARY.fields])


WINNERS_SCHEMA = "row_key string, ip string, time string, url string, file string, line_no bigint, day string"


def stream_detail_loads(
    spark: SparkSession,
    source: str | DataFrame,
    winners_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES,
    archive_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the detail table current: store the last hit per key of each micro-batch, by day.

    The place in file order is stored with each record, so a file that
    arrives late never replaces a hit of a later file. Lookups
    (``read_stream_detail``) can run at any time.
    """
    writer = PartWriter(winners_dir, WINNERS_SCHEMA, ["day"], detail.last_hit_per_key)

    def load(batch: DataFrame, batch_id: int) -> None:
        owner = owner_of(batch, winners_dir, source)
        scratch = scratch_dir(winners_dir, batch_id)
        lines = _numbered(batch, scratch).withColumn("logdate", logdate_of_spool_file(F.col("file")))
        hits = clean.clean_hits(lines.select("logdate", "file", "line_no", "line"))
        values = hits.select("file", "line_no", clean.text_value(*map(F.col, ("ip", "time", "url"))).alias("value"))
        winners = detail.last_hit_per_key(detail.detail_row_keys(detail.complete_records(values)))
        writer.append(winners, owner, batch_id)
        remove_own_folder(batch.sparkSession, scratch)

    stream = lines_of(spark, source, max_files_per_trigger, archive_dir)
    return start(stream, load, checkpoint, available_now, None)


def read_stream_detail(spark: SparkSession, winners_dir: str, before: DataFrame) -> DataFrame:
    """The detail table: ``before`` (as it was before the first file) with all streamed records put in."""
    if not current_parts(spark, winners_dir):
        return before.select(*DETAIL_COLUMNS)
    stored = read_parts(spark, winners_dir, WINNERS_SCHEMA)
    return detail.merge_detail(before, detail.last_hit_per_key(stored, keep_order=False))
