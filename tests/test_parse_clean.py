"""Parsing and cleaning of single log lines, including malformed ones.

The lines are made up for the test; they follow the Common Log Format.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from logtide.operators import clean, parse

STAMP = "[30/May/2013:17:38:20 +0800]"

LINES = [
    # (name, line)
    ("static", f'203.0.113.9 - - {STAMP} "GET /static/logo.png HTTP/1.1" 200 512'),
    ("register", f'198.51.100.7 - - {STAMP} "GET /member.php?mod=register HTTP/1.1" 200 640'),
    ("bad_day", '1.2.3.4 - - [32/May/2013:17:38:20 +0800] "GET /a HTTP/1.1" 200 1'),
    ("lower_month", '1.2.3.4 - - [30/may/2013:17:38:20 +0800] "GET /a HTTP/1.1" 200 1'),
    ("feb30", '1.2.3.4 - - [30/Feb/2013:17:38:20 +0800] "GET /a HTTP/1.1" 200 1'),
    ("one_quote", f'1.2.3.4 - - {STAMP} "GET /a HTTP/1.1 200 1'),
    ("short_tail", f'1.2.3.4 - - {STAMP} "GET /a HTTP/1.1" 200'),
    ("home", f'8.8.8.8 - - {STAMP} "GET / HTTP/1.1" 304 -'),
    ("head", f'8.8.8.8 - - {STAMP} "HEAD /a HTTP/1.1" 200 5'),
    ("post10", f'8.8.8.8 - - {STAMP} "POST /x HTTP/1.0" 500 0'),
    ("uc_old", f'8.8.8.8 - - {STAMP} "GET /uc_server_old/a HTTP/1.1" 200 5'),
    ("inner_quotes", f'8.8.8.8 - - {STAMP} "GET /a"b" HTTP/1.1" 200 5'),
    ("user", f'5.6.7.8 alice x {STAMP} "GET /u HTTP/1.1" 200 5'),
    ("tabbed", f'\t9.9.9.9 - - [ 1/Jun/2013:00:00:00 -0700] "GET /t HTTP/1.1"  404 7 extra'),
]


def _parsed(spark):
    raw = spark.createDataFrame(
        [("2013_05_30", "f", i, line, name) for i, (name, line) in enumerate(LINES)],
        "logdate string, file string, line_no long, line string, name string",
    )
    return {r["name"]: r for r in parse.parse_access_log(raw).collect()}, raw


def test_parse_fields(spark):
    rows, _ = _parsed(spark)
    r = rows["static"]
    assert (r.ip, r.time, r.tz_offset, r.request, r.status, r.traffic, r.error) == (
        "203.0.113.9",
        "20130530173820",
        "+0800",
        "GET /static/logo.png HTTP/1.1",
        "200",
        "512",
        None,
    )
    assert rows["inner_quotes"].request == 'GET /a"b" HTTP/1.1'
    assert rows["user"].ip == "5.6.7.8"
    t = rows["tabbed"]
    assert (t.ip, t.time, t.tz_offset, t.status, t.traffic) == ("9.9.9.9", "20130601000000", "-0700", "404", "7")


def test_parse_errors_in_order(spark):
    rows, _ = _parsed(spark)
    assert rows["bad_day"].error == parse.BAD_TIME
    assert rows["lower_month"].error == parse.BAD_TIME
    assert rows["feb30"].error == parse.BAD_TIME
    assert rows["one_quote"].error == parse.BAD_REQUEST
    assert rows["short_tail"].error == parse.BAD_TAIL
    bad = rows["bad_day"]
    assert bad.ip == "1.2.3.4" and bad.time is None and bad.request is None and bad.status is None


def test_rejected_lines_keep_line_and_partition_input(spark):
    _, raw = _parsed(spark)
    rejects = parse.rejected_lines(raw)
    assert {r.name for r in rejects.collect()} == {"bad_day", "lower_month", "feb30", "one_quote", "short_tail"}
    ok = parse.parse_access_log(raw).where(F.col("error").isNull()).count()
    assert ok + rejects.count() == raw.count()
    counts = {(r.logdate, r.error): r.lines for r in parse.reject_counts(rejects).collect()}
    assert counts == {("2013_05_30", "bad_time"): 3, ("2013_05_30", "bad_request"): 1, ("2013_05_30", "bad_tail"): 1}


def test_clean_hits_urls(spark):
    _, raw = _parsed(spark)
    hits = {r.line_no: r for r in clean.clean_hits(raw).collect()}
    by_name = {LINES[i][0]: h.url for i, h in hits.items()}
    assert "static" not in by_name and "uc_old" not in by_name
    assert by_name["register"] == "member.php?mod=register"
    assert by_name["home"] == ""
    assert by_name["head"] == "HEAD /a"
    assert by_name["post10"] == "x HTTP/1.0"
    assert by_name["inner_quotes"] == 'a"b"'
    assert set(by_name) == {"register", "home", "head", "post10", "inner_quotes", "user", "tabbed"}


def test_classify_agrees_with_clean_hits(spark):
    _, raw = _parsed(spark)
    labelled = clean.classify(raw)
    outcomes = {r.name: r.outcome for r in labelled.collect()}
    assert outcomes["static"] == clean.STATIC and outcomes["uc_old"] == clean.STATIC
    assert outcomes["one_quote"] == clean.REJECTED
    from_classify = sorted((r.line_no, r.url) for r in labelled.where(F.col("outcome") == clean.HIT).collect())
    from_clean = sorted((r.line_no, r.url) for r in clean.clean_hits(raw).collect())
    assert from_classify == from_clean


def test_registration_hits_are_case_sensitive(spark):
    hits = spark.createDataFrame(
        [("d", "1", "t", "member.php?mod=register&x=1"), ("d", "2", "t", "MEMBER.php?mod=register"), ("d", "3", "t", None)],
        "logdate string, ip string, time string, url string",
    )
    assert [r.ip for r in clean.registration_hits(hits).collect()] == ["1"]


def test_repeated_lines_stay(spark):
    line = LINES[1][1]
    raw = spark.createDataFrame([("d", "f", 1, line), ("d", "f", 1, line)], "logdate string, file string, line_no long, line string")
    assert clean.clean_hits(raw).count() == 2


def test_text_value_keeps_empty_fields(spark):
    df = spark.createDataFrame([("1.1.1.1", None, "a")], "ip string, time string, url string")
    assert df.select(clean.text_value(F.col("ip"), F.col("time"), F.col("url")).alias("v")).first().v == "1.1.1.1\t\ta"
