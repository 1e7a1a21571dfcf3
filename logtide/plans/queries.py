"""Named queries over a folder of the stored tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` (``access_lines``, ``cleaned_lines``, ``detail_current``,
``ip_lookups``, ``report_runs``, ``sent_summary``, ``spool_lines``) and
returns a DataFrame. Jobs that must store results (hits, text folders,
the detail table, the reporting table) write them to a fresh folder under
the session's checkpoint root and return what they stored.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import dates
from logtide.operators import arrivals, clean, detail, kpis, lookup, order, parse, patterns, traffic, visits
from logtide.plans import jobs
from logtide.session import work_dir
from logtide.sources import detail_store, summary_files, tables
from logtide.sources.reporting import ParquetReportingTable, export_new_days, refresh_days
from logtide.sources.text_logs import write_cleaned_text
from logtide.sources.writes import stage

DEFAULT_DAY = "2025_03_14"
DEFAULT_FIRST = _dt.date(2025, 2, 25)
DEFAULT_LAST = _dt.date(2025, 4, 5)
DEFAULT_FILES_PER_DAY = 4

HIT_COLUMNS = ["logdate", "file", "line_no", "ip", "time", "url"]


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _kpi_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.ip_day_counts(clean.kpi_inputs(tables.access_lines(spark, tables_dir)))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_summary(clean.kpi_inputs(tables.access_lines(spark, tables_dir)))


def _daily_sum(spark: SparkSession, tables_dir: str, flag: str, name: str) -> DataFrame:
    """A figure that needs no addresses: one sum per log day."""
    inputs = clean.kpi_inputs(tables.access_lines(spark, tables_dir))
    return inputs.groupBy("logdate").agg(F.sum(flag).cast("long").alias(name))


# Parsing and cleaning -------------------------------------------------------


def parse_access_log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line split into ip, time, zone, request, status and traffic, or an error."""
    return parse.parse_access_log(tables.access_lines(spark, tables_dir))


def rejected_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot be parsed, with the first reason."""
    return parse.rejected_lines(tables.access_lines(spark, tables_dir))


def reject_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per log day and reason."""
    return parse.reject_counts(parse.rejected_lines(tables.access_lines(spark, tables_dir)))


def drop_static_requests_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed page requests: errors, static assets and avatar-server calls left out."""
    parsed = parse.parse_access_log(tables.access_lines(spark, tables_dir))
    return clean.drop_static_requests(parsed).select("logdate", "file", "line_no", "ip", "time", "request")


def strip_request_url_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored URL of every parsed request, static ones included."""
    parsed = parse.parse_access_log(tables.access_lines(spark, tables_dir)).where(F.col("error").isNull())
    return clean.strip_request_url(parsed).select("logdate", "file", "line_no", "request", "url")


def registration_hits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits that request the registration page."""
    return clean.registration_hits(clean.clean_hits(tables.access_lines(spark, tables_dir)))


def clean_logs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every raw line into the day-partitioned fact table; rejects set aside."""
    root = work_dir(spark, "clean-logs")
    hits_table = _name("hits")
    jobs.clean_logs(tables.access_lines(spark, tables_dir), root, hits_table, _name("rejects"))
    return spark.table(hits_table).select(*HIT_COLUMNS)


def source_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with a ``seq`` that orders by file, then line number."""
    raw = tables.access_lines(spark, tables_dir).select("logdate", "file", "line_no")
    return order.source_order(raw)


# KPIs -----------------------------------------------------------------------


def daily_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily report: hits attached to the fact table, summary saved as a table."""
    root = work_dir(spark, "daily-report")
    return jobs.daily_report(
        tables.access_lines(spark, tables_dir), root, _name("hits"), _name("summary"), _name("rejects")
    )


def page_views_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per log day: the number of cleaned hits."""
    return _daily_sum(spark, tables_dir, "is_hit", "pv")


def registrations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to the registration page per log day."""
    return _daily_sum(spark, tables_dir, "is_reg", "reguser")


def unique_ips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct visitor addresses per log day."""
    return _summary(spark, tables_dir).select("logdate", "ip")


def bounces_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounces per log day: addresses with exactly one hit."""
    return _summary(spark, tables_dir).select("logdate", "jumper")


def single_hit_ips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The addresses with exactly one hit on a log day."""
    return kpis.single_hit_ips(_kpi_counts(spark, tables_dir))


def ip_day_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and registration requests per address and log day."""
    return kpis.address_counts(_kpi_counts(spark, tables_dir))


def approx_unique_ips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses per log day (HyperLogLog++), for very large days."""
    return kpis.approx_unique_ips(clean.kpi_inputs(tables.access_lines(spark, tables_dir)))


def day_summary_query(spark: SparkSession, tables_dir: str, logdate: str = DEFAULT_DAY) -> DataFrame:
    """The one-row summary of ``logdate``; zeros when the day has no log."""
    return jobs.day_summary(tables.access_lines(spark, tables_dir), logdate)


def backfill_report_query(
    spark: SparkSession, tables_dir: str, first: _dt.date = DEFAULT_FIRST, last: _dt.date = DEFAULT_LAST
) -> DataFrame:
    """One summary row per calendar day from ``first`` to ``last``, days without a log included."""
    return jobs.backfill_report(tables.access_lines(spark, tables_dir), first, last)


def yesterday_label_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log day each scheduled run reports on: the day before its start date."""
    runs = tables.report_runs(spark, tables_dir)
    return runs.select("run_id", "run_at", dates.previous_day_label(F.col("run_at")).alias("logdate"))


def report_for_runs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each scheduled run, the summary of the day before the run's date."""
    return jobs.report_for_runs(tables.report_runs(spark, tables_dir), tables.access_lines(spark, tables_dir))


# Files and exports ----------------------------------------------------------


def cleaned_text_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits written as tab-separated text, one folder per log day; returns the lines written."""
    root = work_dir(spark, "cleaned-text")
    run = jobs.clean_logs(tables.access_lines(spark, tables_dir), f"{root}/hits")
    hits = run.hits(spark)
    write_cleaned_text(hits, f"{root}/text")
    return jobs.hits_as_text_lines(hits).select("logdate", "file", "line_no", "value")


def cleaned_text_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text lines read back by position as ip, time and url."""
    lines = tables.cleaned_lines(spark, tables_dir)
    return detail.cleaned_text_fields(lines).select("logdate", "file", "line_no", "ip", "time", "url")


def summary_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary written as ``\\x01``-delimited text and read back as lines."""
    folder = f"{work_dir(spark, 'summary-files')}/report"
    summary_files.write_summary_files(_summary(spark, tables_dir), folder)
    return summary_files.read_summary_lines(spark, folder)


def _reporting_table(spark: SparkSession, tables_dir: str, name: str) -> ParquetReportingTable:
    table = ParquetReportingTable(spark, f"{work_dir(spark, name)}/reporting")
    table.create(tables.sent_summary(spark, tables_dir))
    return table


def export_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended to the reporting table: report days it did not hold yet."""
    table = _reporting_table(spark, tables_dir, "export-summary")
    return export_new_days(_summary(spark, tables_dir), table)


def export_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting table after a full refresh of every reported day."""
    table = _reporting_table(spark, tables_dir, "export-refresh")
    return refresh_days(_summary(spark, tables_dir), table)


def nightly_export_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows appended by the scheduled nightly runs, in order of their start."""
    table = _reporting_table(spark, tables_dir, "nightly-export")
    return jobs.catch_up_runs(tables.report_runs(spark, tables_dir), tables.access_lines(spark, tables_dir), table)


# Detail table ---------------------------------------------------------------


def complete_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text lines with exactly three fields, split into ip, time and url."""
    lines = tables.cleaned_lines(spark, tables_dir)
    return detail.complete_records(lines).select("logdate", "file", "line_no", "ip", "time", "url")


def detail_row_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete records keyed by address and the calendar day of their own time."""
    keyed = detail.detail_row_keys(detail.complete_records(tables.cleaned_lines(spark, tables_dir)))
    return keyed.select("file", "line_no", "row_key", "ip", "time", "url", "day")


def last_hit_per_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detail key, the record last in file order."""
    keyed = detail.detail_row_keys(detail.complete_records(tables.cleaned_lines(spark, tables_dir)))
    return detail.last_hit_per_key(keyed)


def _detail_copy(spark: SparkSession, tables_dir: str, name: str) -> str:
    path = f"{work_dir(spark, name)}/detail"
    detail_store.write_detail(tables.detail_current(spark, tables_dir), path)
    return path


def load_detail_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table after loading the cleaned files into it."""
    path = _detail_copy(spark, tables_dir, "load-detail")
    jobs.load_detail(tables.cleaned_lines(spark, tables_dir), path)
    return detail_store.read_detail(spark, path)


def daily_detail_loads_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table after loading the cleaned folders one log day at a time."""
    path = _detail_copy(spark, tables_dir, "daily-detail-loads")
    jobs.load_detail_by_day(tables.cleaned_lines(spark, tables_dir), path, f"{path}_progress")
    return detail_store.read_detail(spark, path)


def detail_from_access_log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh detail table built from the raw log lines."""
    root = work_dir(spark, "detail-from-access-log")
    path = jobs.detail_from_access_log(tables.access_lines(spark, tables_dir), root)
    return detail_store.read_detail(spark, path)


def detail_layout_query(spark: SparkSession, tables_dir: str, files_per_day: int = DEFAULT_FILES_PER_DAY) -> DataFrame:
    """The detail table rewritten clustered by day and address."""
    path = f"{work_dir(spark, 'detail-layout')}/detail"
    return detail_store.layout_detail(spark, tables.detail_current(spark, tables_dir), path, files_per_day)


def lookup_hits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup answered from the stored hits."""
    root = work_dir(spark, "lookup-hits")
    run = jobs.clean_logs(tables.access_lines(spark, tables_dir), f"{root}/hits")
    return lookup.lookup_hits(tables.ip_lookups(spark, tables_dir), run.hits(spark))


def lookup_detail_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup answered from the detail table."""
    return lookup.lookup_detail(tables.ip_lookups(spark, tables_dir), tables.detail_current(spark, tables_dir))


def lookup_loaded_detail_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the cleaned files into the detail table, then answer the lookups from it."""
    path = _detail_copy(spark, tables_dir, "lookup-loaded-detail")
    jobs.load_detail(tables.cleaned_lines(spark, tables_dir), path)
    return lookup.lookup_detail(tables.ip_lookups(spark, tables_dir), detail_store.read_detail(spark, path))


def detail_lookup_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups that name one day, answered from that day's partition of the laid-out detail table."""
    path = f"{work_dir(spark, 'lookup-by-day')}/detail"
    stored = detail_store.layout_detail(spark, tables.detail_current(spark, tables_dir), path, DEFAULT_FILES_PER_DAY)
    return lookup.lookup_days(tables.load(spark, tables_dir, "day_lookups"), stored)


# Further analyses -----------------------------------------------------------


def traffic_cube_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, registrations, addresses and bounces by day, hour and page, with all subtotals."""
    return traffic.traffic_cube(clean.clean_hits(tables.access_lines(spark, tables_dir)))


def visitor_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors by the day they were first seen and each day they came."""
    counts = kpis.address_counts(_kpi_counts(spark, tables_dir))
    return traffic.visitor_retention(counts)


def check_sent_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days never sent, sent more than once or sent with outdated figures."""
    return traffic.check_sent(_summary(spark, tables_dir), tables.sent_summary(spark, tables_dir))


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_hits(tables.access_lines(spark, tables_dir))


def visits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each address, split at pauses of 30 minutes."""
    return visits.visits(_hits(spark, tables_dir))


def registration_steps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the visits that get to each step on the way to the registration page."""
    return visits.step_reach(_hits(spark, tables_dir))


def range_unique_ips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses of every span of log days, answered from one stored summary per day."""
    sketches = traffic.day_sketches(clean.kpi_inputs(tables.access_lines(spark, tables_dir)))
    return traffic.span_visitors(stage(sketches, work_dir(spark, "day-sketches")))


def busiest_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most requested pages of each log day."""
    return traffic.busiest_pages(_hits(spark, tables_dir))


def unusual_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures that are a fifth or more off the median of the same weekday."""
    return traffic.unusual_days(_summary(spark, tables_dir))


def request_peaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests of each address within any ten minutes, to spot crawlers and to choose rate limits."""
    return traffic.request_peaks(_hits(spark, tables_dir))


def reject_patterns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring formats among the rejected lines, with a count and an example each."""
    rejects = parse.rejected_lines(tables.access_lines(spark, tables_dir))
    return patterns.line_patterns(stage(patterns.line_cells(rejects), work_dir(spark, "line-cells")))


def check_log_arrivals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and log day: the hourly files that never arrived, and when the day was complete."""
    files = arrivals.hourly_files(tables.spool_lines(spark, tables_dir))
    return arrivals.log_arrivals(stage(files, work_dir(spark, "hourly-files")))


# Streaming source metadata --------------------------------------------------


def ingest_time_bucket_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spooled file: its arrival time, ten-minute arrival bucket and arrival date."""
    from logtide.streaming.spool import arrival_buckets

    return arrival_buckets(tables.spool_lines(spark, tables_dir))
