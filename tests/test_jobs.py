"""Reruns of the jobs, on a few made-up log lines."""

from __future__ import annotations

import datetime as dt

import pytest

from logtide.plans import jobs
from logtide.sources.reporting import ParquetReportingTable, refresh_days

RAW = "logdate string, file string, line_no long, line string"


def _line(ip: str, request: str) -> str:
    return f'{ip} - - [14/Mar/2025:08:15:02 +0100] "GET {request} HTTP/1.1" 200 5'


def _raw(spark, *rows):
    """Lines of made-up ``(logdate, address, request)`` rows."""
    lines = [(day, f"{day}.log", i, _line(ip, request)) for i, (day, ip, request) in enumerate(rows, 1)]
    return spark.createDataFrame(lines, RAW)


@pytest.fixture
def raw(spark):
    return _raw(
        spark,
        ("2025_03_14", "198.51.100.1", "/a"),
        ("2025_03_14", "198.51.100.1", "/member.php?mod=register"),
        ("2025_03_14", "198.51.100.2", "/b"),
        ("2025_03_15", "198.51.100.3", "/c"),
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_second_report_replaces_its_days_only(spark, raw, tmp_path):
    names = ("jobs_hits", "jobs_summary", "jobs_rejects")
    first = _rows(jobs.daily_report(raw, str(tmp_path), *names))
    assert first == [("2025_03_14", 3, 1, 2, 1), ("2025_03_15", 1, 0, 1, 1)]
    assert _rows(jobs.daily_report(raw, str(tmp_path), *names)) == first
    assert spark.table("jobs_hits").count() == 4

    jobs.clean_logs(_raw(spark, ("2025_03_15", "198.51.100.4", "/d")), str(tmp_path), "jobs_hits")
    assert _rows(spark.table("jobs_hits").where("logdate = '2025_03_15'").select("ip", "url")) == [("198.51.100.4", "d")]
    assert spark.table("jobs_hits").count() == 4


def test_nightly_report_sends_each_day_once(spark, raw, tmp_path):
    table = ParquetReportingTable(spark, str(tmp_path / "one-by-one"))
    nights = [dt.datetime(2025, 3, 15, 1), dt.datetime(2025, 3, 15, 23), dt.datetime(2025, 3, 17, 1)]
    sent = [_rows(jobs.nightly_report(raw, night, table)) for night in nights]
    # The last night reports on a day without a log.
    assert sent == [[("2025_03_14", 3, 1, 2, 1)], [], [("2025_03_16", 0, 0, 0, 0)]]

    together = ParquetReportingTable(spark, str(tmp_path / "together"))
    runs = spark.createDataFrame([(i, night) for i, night in enumerate(nights)], "run_id long, run_at timestamp_ntz")
    assert _rows(jobs.catch_up_runs(runs, raw, together)) == sent[0] + sent[2]
    assert _rows(together.read()) == _rows(table.read())
    assert _rows(jobs.catch_up_runs(runs, raw, together)) == []


def test_refresh_replaces_reported_days_and_keeps_others(spark, raw, tmp_path):
    table = ParquetReportingTable(spark, str(tmp_path / "reporting"))
    table.create(
        spark.createDataFrame(
            [("2025_03_01", 9, 9, 9, 9), ("2025_03_14", 8, 8, 8, 8), ("2025_03_14", 7, 7, 7, 7)],
            "logdate string, pv long, reguser long, ip long, jumper long",
        )
    )
    expected = [("2025_03_01", 9, 9, 9, 9), ("2025_03_14", 3, 1, 2, 1)]
    for _ in range(2):
        assert _rows(refresh_days(jobs.day_summary(raw, "2025_03_14"), table)) == expected
