"""End-to-end jobs: cleaning, the daily report, exports and detail loads.

Each job takes DataFrames and storage locations from the caller and writes
its outputs there; none names a fixed path, host or credential.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import dates
from logtide.operators import clean, detail, kpis
from logtide.operators.clean import HIT, REJECTED, STATIC, text_value
from logtide.schemas import HITS, REJECTS, SUMMARY
from logtide.session import list_names, remove_own_folder, work_dir, write_marker
from logtide.sources import catalog
from logtide.sources.detail_store import upsert_detail
from logtide.sources.reporting import export_new_days
from logtide.sources.text_logs import write_cleaned_text
from logtide.sources.writes import stage

HIT_TABLE_COLUMNS = "file string, line_no bigint, ip string, time string, url string, logdate string"
REJECT_TABLE_COLUMNS = "file string, line_no bigint, line string, error string, logdate string"


@dataclass
class CleanRun:
    """Where one cleaning run put its outputs, and which days it saw."""

    run_dir: str
    days: list[str] = field(default_factory=list)
    hit_days: list[str] = field(default_factory=list)
    reject_days: list[str] = field(default_factory=list)

    @property
    def hits_path(self) -> str:
        return f"{self.run_dir}/kind={HIT}"

    @property
    def rejects_path(self) -> str:
        return f"{self.run_dir}/kind={REJECTED}"

    def hits(self, spark: SparkSession) -> DataFrame:
        """This run's hits, ``logdate, file, line_no, ip, time, url``."""
        if not self.hit_days:
            return spark.createDataFrame([], HITS)
        return spark.read.schema(HITS).parquet(self.hits_path).select(*[f.name for f in HITS.fields])

    def rejects(self, spark: SparkSession) -> DataFrame:
        """This run's rejected lines, ``logdate, file, line_no, line, error``."""
        if not self.reject_days:
            return spark.createDataFrame([], REJECTS)
        return spark.read.schema(REJECTS).parquet(self.rejects_path).select(*[f.name for f in REJECTS.fields])


def _days_in(spark: SparkSession, folder: str) -> list[str]:
    out = []
    for name in list_names(spark, folder):
        if name.startswith("logdate=") and name != "logdate=__HIVE_DEFAULT_PARTITION__":
            out.append(unquote(name[len("logdate=") :]))
    return sorted(out)


def clean_logs(
    raw: DataFrame, root: str, hits_table: str | None = None, rejects_table: str | None = None
) -> CleanRun:
    """Parse and clean raw lines into day-partitioned hits, with rejected lines set aside.

    One scan and one write: every line is parsed once, static requests are
    dropped, and hits and rejects go to ``kind=hit`` and ``kind=rejected``
    of a fresh run folder, both partitioned by ``logdate``. The write
    needs no shuffle. If tables are named, their partitions for every day of
    the input are pointed at this run's folders (days left without hits or
    rejects are detached), so a rerun replaces a day instead of adding to it.
    """
    spark = raw.sparkSession
    run = CleanRun(run_dir=f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}")
    labelled = clean.classify(raw)
    rows = labelled.where(F.col("outcome") != STATIC).select(
        "file",
        "line_no",
        "ip",
        "time",
        "url",
        F.when(F.col("outcome") == REJECTED, F.col("line")).alias("line"),
        "error",
        F.col("outcome").alias("kind"),
        "logdate",
    )
    rows.write.mode("errorifexists").partitionBy("kind", "logdate").parquet(run.run_dir)
    run.hit_days = _days_in(spark, run.hits_path)
    run.reject_days = _days_in(spark, run.rejects_path)
    run.days = sorted(r[0] for r in raw.select("logdate").distinct().collect() if r[0] is not None)
    if hits_table:
        catalog.create_partitioned_table(spark, hits_table, HIT_TABLE_COLUMNS, "logdate", f"{root}/_{hits_table}")
        attach = {d: f"{run.hits_path}/logdate={d}" for d in run.hit_days}
        catalog.replace_day_partitions(spark, hits_table, attach, [d for d in run.days if d not in attach])
    if rejects_table:
        catalog.create_partitioned_table(spark, rejects_table, REJECT_TABLE_COLUMNS, "logdate", f"{root}/_{rejects_table}")
        attach = {d: f"{run.rejects_path}/logdate={d}" for d in run.reject_days}
        catalog.replace_day_partitions(spark, rejects_table, attach, [d for d in run.days if d not in attach])
    return run


def summary_of_hits(hits: DataFrame, days: Sequence[str]) -> DataFrame:
    """Daily summary of stored hits for ``days``, zeros for a day without hits."""
    spark = hits.sparkSession
    chosen = hits.where(F.col("logdate").isin(list(days)))
    return kpis.zero_fill(kpis.daily_summary(clean.kpi_inputs_from_hits(chosen)), kpis.labels_frame(spark, days))


def daily_report(
    raw: DataFrame, root: str, hits_table: str, summary_table: str, rejects_table: str | None = None
) -> DataFrame:
    """The daily report: clean, attach the days to the fact table, summarize, save.

    The KPIs read the fact table's partitions of the days just cleaned
    (partition pruning), and the summary is saved as the named table with
    its days replaced, so a rerun leaves one summary row per day.
    """
    spark = raw.sparkSession
    run = clean_logs(raw, f"{root}/hits", hits_table, rejects_table)
    summary = summary_of_hits(spark.table(hits_table), run.days)
    return catalog.save_result_table(summary, summary_table, f"{root}/{summary_table}")


def summary_for_days(raw: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Summaries of the log days ``labels`` straight from raw lines, zeros for days without hits.

    Only rows of those days are read: the label list becomes an ``IN``
    filter pushed into the scan.
    """
    spark = raw.sparkSession
    labels = list(dict.fromkeys(labels))
    chosen = raw.where(F.col("logdate").isin(labels))
    return kpis.zero_fill(kpis.daily_summary(clean.kpi_inputs(chosen)), kpis.labels_frame(spark, labels))


def day_summary(raw: DataFrame, logdate: str) -> DataFrame:
    """Exactly one summary row for ``logdate``; zeros when it has no log or no hit."""
    return summary_for_days(raw, [logdate])


def backfill_report(raw: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """One summary row per calendar day from ``first`` to ``last``, in one pass."""
    return summary_for_days(raw, dates.labels_between(first, last))


def report_for_runs(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """For each run, the summary of the day before its date: ``run_id, logdate, ...``.

    The needed days (one per distinct run date) are semi-joined onto the raw
    lines before parsing, so only those days are parsed.
    """
    labelled = runs.select("run_id", dates.previous_day_label(F.col("run_at")).alias("logdate"))
    needed = labelled.select("logdate").distinct()
    chosen = raw.join(needed, "logdate", "left_semi")
    summary = kpis.zero_fill(kpis.daily_summary(clean.kpi_inputs(chosen)), needed)
    return labelled.join(summary, "logdate").select("run_id", "logdate", "pv", "reguser", "ip", "jumper")


def nightly_report(raw: DataFrame, run_at: _dt.datetime, table) -> DataFrame:
    """One scheduled run: report on the day before ``run_at`` and export it unless sent.

    Returns the appended rows (none when the day is already in the table).
    Any failure propagates, so a failed run never reports success.
    """
    return export_new_days(day_summary(raw, dates.yesterday_of(run_at)), table)


def catch_up_runs(runs: DataFrame, raw: DataFrame, table) -> DataFrame:
    """Process scheduled runs in order of ``run_at`` and export each new day once.

    Equivalent to calling ``nightly_report`` for every run in order, but all
    pending days are summarized in one scan: runs whose day is repeated, or
    already in the table, append nothing. Only the distinct report days
    (at most one per calendar day) come to the driver.
    """
    label = dates.previous_day_label(F.col("run_at"))
    days = runs.where(F.col("run_at").isNotNull()).select(label.alias("logdate")).distinct()
    labels = sorted(r[0] for r in days.collect())
    if not labels:
        return raw.sparkSession.createDataFrame([], SUMMARY)
    return export_new_days(summary_for_days(raw, labels), table)


def load_detail(lines: DataFrame, table_path: str, order: Sequence[str] = detail.ORDER) -> list:
    """Load cleaned text lines (``value`` plus position columns) into the detail table.

    Complete records are keyed by address and day, the last record in
    ``order`` wins each key, and the table is upserted; returns the touched days.
    """
    return upsert_detail(lines.sparkSession, detail.batch_from_lines(lines, order), table_path)


def load_detail_by_day(lines: DataFrame, table_path: str, progress_path: str) -> list[str]:
    """Load cleaned lines one log day at a time, oldest first, resuming after a stop.

    Each finished day leaves an empty marker file named after it in the
    folder ``progress_path``; a restart skips the days marked there, so
    rerunning a done day changes nothing. A day interrupted before it was
    marked is simply loaded again, which gives the same table. The open days
    are stored by day first, so each load reads only its own lines. Returns
    the days loaded by this call.
    """
    spark, work = lines.sparkSession, work_dir(lines.sparkSession, "lines-by-day")
    done = [unquote(name) for name in list_names(spark, progress_path)]
    # An empty partition value would read back as null, so the folders carry a prefix.
    pending = lines.where(~F.col("logdate").isin(done)).withColumn("_folder", F.concat(F.lit("day "), "logdate"))
    by_day = stage(pending.hint("rebalance", "_folder"), f"{work}/lines", ["_folder"])
    days = sorted(r[0] for r in by_day.select("_folder").distinct().collect())
    loaded = []
    for folder in days:
        day = folder.removeprefix("day ")
        load_detail(by_day.where(F.col("_folder") == folder), table_path)
        write_marker(spark, f"{progress_path}/{quote(day, safe='')}")
        loaded.append(day)
    remove_own_folder(spark, work)
    return loaded


def hits_as_text_lines(hits: DataFrame) -> DataFrame:
    """Hits as cleaned text values with their source position: ``value, logdate, file, line_no``."""
    return hits.select(text_value(F.col("ip"), F.col("time"), F.col("url")).alias("value"), "logdate", "file", "line_no")


def detail_from_access_log(raw: DataFrame, root: str) -> str:
    """Raw lines to a fresh detail table: clean, write text per day, load.

    Returns the detail table's path. Each hit is loaded as its text line, so
    hits with an empty URL are absent from the detail table (they still
    count in the KPIs); the winner per key is the hit last in order of
    source file and line.
    """
    spark = raw.sparkSession
    run = clean_logs(raw, f"{root}/hits")
    hits = run.hits(spark)
    write_cleaned_text(hits, f"{root}/text")
    table = f"{root}/detail"
    load_detail(hits_as_text_lines(hits), table)
    return table
