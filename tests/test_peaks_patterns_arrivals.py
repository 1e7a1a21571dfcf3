"""Request peaks, line patterns and log arrivals, on rows made up for the tests and on the stored tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from logtide.operators import arrivals, patterns, traffic
from logtide.plans import duckdb_sql as sql
from logtide.plans import queries as q

from .conftest import data_dir, duck, sorted_rows


def test_request_peaks(spark):
    rng, rows = random.Random(5), []
    for ip, n in (("busy", 900), ("1.2.3.4", 40), ("::1", 1), (None, 20)):
        at = dt.datetime(2025, 3, 1, 23, 0)
        for i in range(n):
            at += dt.timedelta(seconds=rng.choice([0, 0, 1, 30, 299, 300, 599, 600, 601]))
            rows.append((f"s{i % 2}", i, ip, at.strftime("%Y%m%d%H%M%S")))
    want = []
    for ip in ("busy", "1.2.3.4", "::1"):
        times = sorted(dt.datetime.strptime(r[3], "%Y%m%d%H%M%S") for r in rows if r[2] == ip)
        counts = [(sum(t <= u < t + dt.timedelta(minutes=10) for u in times), t) for t in times]
        most = max(n for n, _ in counts)
        want.append((ip, most, min(t for n, t in counts if n == most).strftime("%Y%m%d%H%M%S")))
    table = spark.createDataFrame(rows + rows[:200], "file string, line_no bigint, ip string, time string")  # with copies
    assert sorted_rows(traffic.request_peaks(table.repartition(5)).collect()) == sorted_rows(want)
    assert traffic.request_peaks(table.limit(0)).count() == 0


def test_request_peaks_of_odd_rows(spark):
    rows = [
        ("f", 1, "edge", "20250301095959"),  # the spans of an hour reach into the next one
        ("f", 2, "edge", "20250301100000"),
        ("f", 3, "edge", "20250301100958"),
        ("f", 4, "edge", "20250301100959"),
        ("f", 1, "copies", "20250301100000"),
        ("g", 1, "copies", "20250301100000"),
        ("f", 1, "copies", "20250301100000"),
        ("f", None, "part", "20250301100000"),
        (None, 1, "part", "20250301100001"),
        ("f", 5, "part", "20250301120000"),
        (None, None, "unplaced", "20250301100000"),
        ("f", 6, "untimed", None),
        ("f", 7, "old", "19691231235959"),
        ("f", 8, "old", "19700101000000"),
    ]
    found = traffic.request_peaks(spark.createDataFrame(rows, "file string, line_no bigint, ip string, time string"))
    assert sorted_rows(found.collect()) == [
        ("copies", 2, "20250301100000"),
        ("edge", 3, "20250301095959"),
        ("old", 2, "19691231235959"),
        ("part", 1, "20250301120000"),
        ("unplaced", 0, "20250301100000"),
    ]


def test_request_peaks_shuffles_hits_once(spark):
    hits = spark.createDataFrame([("f", 1, "a", "20250301095959")], "file string, line_no bigint, ip string, time string")
    plan = traffic.request_peaks(hits)._jdf.queryExecution().executedPlan().toString()
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)]
    assert keys == ["ip", "ip, stretch", "ip, second"]


def _fits(pattern: str, tokens: list[str]) -> bool:
    parts = pattern.split(" ") if pattern else []
    return len(parts) == len(tokens) and all(p in ("<*>", t) for p, t in zip(parts, tokens, strict=True))


def _check_rules(lines: list[str | None], found: list) -> None:
    """What holds for patterns of any lines: see the comments."""
    tokens = [[t for t in re.split(r"[\x00-\x20]+", line or "") if t] for line in lines]
    assert sum(r.line_count for r in found) == len(lines)
    assert len({r.pattern for r in found}) == len(found)
    held = Counter((line or "") for line in lines)
    for r in found:
        mine = [t for t in tokens if _fits(r.pattern, t)]
        assert (r.example or "") in held
        assert _fits(r.pattern, [t for t in re.split(r"[\x00-\x20]+", r.example or "") if t])
        assert len(mine) >= r.line_count
        parts = r.pattern.split(" ")
        for i, part in enumerate(parts):  # a token that varies has at least two values
            assert part != "<*>" or len({t[i] for t in mine}) > 1
    shapes = defaultdict(set)  # lines that differ only in tokens with a digit fit one common pattern
    for t in tokens:
        shapes[tuple("0" if re.search("[0-9]", x) else x for x in t)].add(tuple(t))
    for same in shapes.values():
        assert any(all(_fits(r.pattern, list(t)) for t in same) for r in found)


def _found(spark, lines):
    return patterns.line_patterns(patterns.line_cells(spark.createDataFrame([(x,) for x in lines], "line string").repartition(4))).collect()


def test_planted_formats(spark):
    names = ["ann", "bob", "cy", "dee", "eve", "flo", "gus", "hal", "ida", "jon", "kim", "lee"]
    lines = [f"login of {n} failed after {i} tries" for i, n in enumerate(names * 20)]
    lines += [f"  disk sd{i % 3}\tfull at 99% for now \r" for i in range(9)] + ["cache was emptied by the nightly job"] * 4
    lines += ["", None, " ", "one", "7", "8", "x" * 100_000, " ".join(["long"] * 5000)]
    found = _found(spark, lines)
    _check_rules(lines, found)
    counts = {r.pattern: r.line_count for r in found}
    assert counts["login of <*> failed after <*> tries"] == 240
    assert counts["disk <*> full at 99% for now"] == 9
    assert counts["cache was emptied by the nightly job"] == 4
    assert counts["<*>"] == 2
    assert counts[""] == 3
    assert _found(spark, []) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patterns_of_rejected_lines(spark, folder):
    lines = [r.line for r in q.rejected_lines_query(spark, data_dir(folder)).collect()]
    found = q.reject_patterns_query(spark, data_dir(folder)).collect()
    _check_rules(lines, found)
    assert len(found) < len(set(lines))


def test_log_arrivals(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [(f"a_access_b_access_2025_03_01_{h:02d}00.log", day + dt.timedelta(hours=h + 1)) for h in range(24)]
    rows[3] = (rows[3][0], dt.datetime(2025, 3, 5))  # a late file completes its own day
    rows += [("a_access_2025_03_03_0500.log", day)] * 2
    rows += [(f, day) for f in ("a_access_2025_02_30_0500.log", "a_access_2025_03_09_2400.log", "a_2025_04_01_0500.log", "a_access_2025_03_09_0500.log\n", "")]
    table = spark.createDataFrame(rows, "file string, arrived_at timestamp_ntz")
    hours = [f"{h:02d}" for h in range(24)]
    got = {r[:2]: r[2:] for r in arrivals.log_arrivals(arrivals.hourly_files(table)).collect()}
    assert len(got) == 6
    assert got.pop(("a_access_b", "2025_03_01")) == ("", dt.datetime(2025, 3, 5))
    assert got.pop(("a", "2025_03_03")) == (",".join(hours[:5] + hours[6:]), None)
    assert set(got.values()) == {(",".join(hours), None)}
    assert arrivals.log_arrivals(arrivals.hourly_files(table.limit(0))).count() == 0


CASES = {
    "request_peaks": (q.request_peaks_query, sql.REQUEST_PEAKS_SQL),
    "check_log_arrivals": (q.check_log_arrivals_query, sql.LOG_ARRIVALS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    fn, statement = CASES[name]
    df, res = fn(spark, data_dir(folder)), duck(data_dir(folder)).execute(statement)
    assert df.columns == [d[0] for d in res.description]
    assert sorted_rows(df.collect()) == sorted_rows(res.fetchall())
