"""Raw and cleaned text files: exact line numbers across many input splits, and round trips."""

from __future__ import annotations

import os
import tempfile

from logtide.operators import detail
from logtide.sources.text_logs import cleaned_text_scan, import_raw_logs, write_cleaned_text


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for line in lines:
            fh.write(line + "\n")
    return path


def test_import_numbers_lines_exactly_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="raw-logs-")
    # made-up log lines of varying length, including empty and repeated ones
    a = [f"10.0.0.{i % 7} - - line {i} " + "x" * (i % 50) for i in range(3000)] + ["", "", "same", "same"]
    b = [f"b{i}" for i in range(500)]
    _write(folder, "access_2013_05_30.log", a)
    _write(folder, "access_2013_05_31.log", b)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        out = os.path.join(tempfile.mkdtemp(prefix="raw-out-"), "lines")
        table = import_raw_logs(spark, folder, out)
        rows = table.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {(os.path.basename(r.file), r.line_no): (r.logdate, r.line) for r in rows}
    want = {("access_2013_05_30.log", i + 1): ("2013_05_30", line) for i, line in enumerate(a)}
    want.update({("access_2013_05_31.log", i + 1): ("2013_05_31", line) for i, line in enumerate(b)})
    assert len(rows) == len(a) + len(b)
    assert got == want


def test_cleaned_text_round_trip_keeps_order(spark):
    hits = spark.createDataFrame(
        [
            ("2013_05_30", "f2", 1, "1.1.1.1", "20130530010101", "z"),
            ("2013_05_30", "f1", 2, "1.1.1.1", "20130530180000", "b"),
            ("2013_05_30", "f1", 1, "1.1.1.1", "20130530173820", "a"),
            ("2013_05_31", "f1", 9, "2.2.2.2", None, ""),
        ],
        "logdate string, file string, line_no long, ip string, time string, url string",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="cleaned-"), "text")
    write_cleaned_text(hits, out)
    lines = cleaned_text_scan(spark, out)
    by_day = {}
    for r in lines.orderBy("file", "line_no").collect():
        by_day.setdefault(r.logdate, []).append(r.value)
    assert by_day == {
        "2013_05_30": ["1.1.1.1\t20130530173820\ta", "1.1.1.1\t20130530180000\tb", "1.1.1.1\t20130530010101\tz"],
        "2013_05_31": ["2.2.2.2\t\t"],
    }
    # the detail load reads the same files: last in file order wins, empty url dropped
    batch = {r.row_key: r.url for r in detail.batch_from_lines(lines).collect()}
    assert batch == {"1.1.1.1:20130530": "z"}


def test_raw_log_scan_orders_lines_within_a_scan(spark):
    from logtide.sources.text_logs import raw_log_scan

    folder = tempfile.mkdtemp(prefix="raw-scan-")
    # made-up lines; the day comes from the file name
    lines = [f"line {i}" for i in range(200)]
    _write(folder, "access_2013_05_30.log", lines)
    df = raw_log_scan(spark, folder)
    rows = sorted(df.collect(), key=lambda r: (r.seq.file, r.seq._block, r.seq._mid))
    assert [r.line for r in rows] == lines
    assert {r.logdate for r in rows} == {"2013_05_30"}


def test_summary_files_round_trip(spark):
    from logtide.sources.summary_files import read_summary_files, write_summary_files

    summary = spark.createDataFrame(
        [("2013_05_30", 10, 1, 4, 2), ("2013_05_31", 0, 0, 0, 0)],
        "logdate string, pv long, reguser long, ip long, jumper long",
    )
    folder = os.path.join(tempfile.mkdtemp(prefix="summary-"), "report")
    write_summary_files(summary, folder)
    back = read_summary_files(spark, folder)
    assert back.columns == ["logdate", "pv", "reguser", "ip", "jumper"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in summary.collect())
