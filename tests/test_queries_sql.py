"""Every named query with a SQL restatement, compared with DuckDB on the stored tables.

The SQL shares no code with the Spark jobs, so agreement on the small
tables and on the odd copy (nulls, repeated rows, repeated keys) checks the
rules twice. Columns must match in name and order, rows as a multiset.
"""

from __future__ import annotations

import pytest

from logtide.plans import duckdb_sql as sql
from logtide.plans import queries as q

from .conftest import data_dir, duck, sorted_rows

CASES = {
    "parse_access_log": (q.parse_access_log_query, sql.PARSED_LINES_SQL),
    "rejected_lines": (q.rejected_lines_query, sql.REJECTED_LINES_SQL),
    "reject_counts": (q.reject_counts_query, sql.REJECT_COUNTS_SQL),
    "drop_static_requests": (q.drop_static_requests_query, sql.PAGE_REQUESTS_SQL),
    "strip_request_url": (q.strip_request_url_query, sql.REQUEST_URLS_SQL),
    "registration_hits": (q.registration_hits_query, sql.REGISTRATION_HITS_SQL),
    "clean_logs": (q.clean_logs_query, sql.HITS_SQL),
    "daily_report": (q.daily_report_query, sql.DAILY_SUMMARY_SQL),
    "page_views": (q.page_views_query, sql.PAGE_VIEWS_SQL),
    "registrations": (q.registrations_query, sql.REGISTRATIONS_SQL),
    "unique_ips": (q.unique_ips_query, sql.UNIQUE_IPS_SQL),
    "bounces": (q.bounces_query, sql.BOUNCES_SQL),
    "single_hit_ips": (q.single_hit_ips_query, sql.SINGLE_HIT_IPS_SQL),
    "ip_day_counts": (q.ip_day_counts_query, sql.IP_DAY_COUNTS_SQL),
    "day_summary": (q.day_summary_query, sql.DAY_SUMMARY_SQL),
    "backfill_report": (q.backfill_report_query, sql.BACKFILL_SUMMARY_SQL),
    "yesterday_label": (q.yesterday_label_query, sql.YESTERDAY_LABEL_SQL),
    "report_for_runs": (q.report_for_runs_query, sql.RUN_SUMMARY_SQL),
    "cleaned_text_files": (q.cleaned_text_files_query, sql.HIT_TEXT_LINES_SQL),
    "cleaned_text_scan": (q.cleaned_text_scan_query, sql.TEXT_FIELDS_SQL),
    "summary_files": (q.summary_files_query, sql.SUMMARY_LINES_SQL),
    "export_summary": (q.export_summary_query, sql.UNSENT_SUMMARY_SQL),
    "export_refresh": (q.export_refresh_query, sql.REFRESHED_REPORTING_SQL),
    "nightly_export": (q.nightly_export_query, sql.NIGHTLY_APPENDED_SQL),
    "complete_records": (q.complete_records_query, sql.COMPLETE_RECORDS_SQL),
    "detail_row_keys": (q.detail_row_keys_query, sql.KEYED_RECORDS_SQL),
    "last_hit_per_key": (q.last_hit_per_key_query, sql.LAST_RECORD_PER_KEY_SQL),
    "load_detail": (q.load_detail_query, sql.LOADED_DETAIL_SQL),
    "daily_detail_loads": (q.daily_detail_loads_query, sql.DAY_BY_DAY_DETAIL_SQL),
    "detail_from_access_log": (q.detail_from_access_log_query, sql.DETAIL_FROM_HITS_SQL),
    "detail_layout": (q.detail_layout_query, sql.DETAIL_ROWS_SQL),
    "lookup_hits": (q.lookup_hits_query, sql.HIT_LOOKUPS_SQL),
    "lookup_detail": (q.lookup_detail_query, sql.DETAIL_LOOKUPS_SQL),
    "lookup_loaded_detail": (q.lookup_loaded_detail_query, sql.LOADED_DETAIL_LOOKUPS_SQL),
    "ingest_time_bucket": (q.ingest_time_bucket_query, sql.ARRIVAL_BUCKETS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    tables_dir = data_dir(folder)
    fn, statement = CASES[name]
    df = fn(spark, tables_dir)
    got = sorted_rows(df.collect())
    res = duck(tables_dir).execute(statement)
    want = sorted_rows(res.fetchall())
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert len(got) == len(want)
    assert got == want


def test_source_order_is_file_then_line(spark):
    tables_dir = data_dir("odd")
    rows = q.source_order_query(spark, tables_dir).select("file", "line_no", "seq").collect()
    by_seq = sorted(rows, key=lambda r: (r.seq, r.file or "", r.line_no))
    positions = [(r.file is not None, r.file or "", r.line_no) for r in by_seq]
    assert positions == sorted(positions)
    distinct = {(r.file, r.line_no): r.seq for r in rows}
    assert len(set(distinct.values())) == len(distinct)


def test_approx_unique_ips_near_exact(spark):
    tables_dir = data_dir("sf0.001")
    est = {r.logdate: r.ip_estimate for r in q.approx_unique_ips_query(spark, tables_dir).collect()}
    exact = {r.logdate: r.ip for r in q.unique_ips_query(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= max(2, 0.05 * n)
