"""Visits, steps, networks, spans of days and busy pages against plain Python, on made-up hits."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
from collections import Counter, defaultdict

import pytest

from logtide.functions import dates
from logtide.operators import traffic, visits
from logtide.plans import duckdb_sql as sql
from logtide.plans import queries as q
from pyspark.sql import functions as F

from .conftest import data_dir, duck, sorted_rows

HITS = "logdate string, file string, line_no bigint, ip string, time string, url string"
STEPS = visits.REGISTRATION_PATH


@pytest.fixture(scope="module")
def hits() -> list[tuple]:
    rng, rows = random.Random(4), []
    for ip in ("1.2.3.4", "::1", "host", "busy", None):
        at = dt.datetime(2025, 3, 1, 22, 0, 0)
        for n in range(400 if ip == "busy" else 60):
            at += dt.timedelta(seconds=rng.choice([0, 0, 0, 1, 60, 1799, 1800, 1801, 5000]))
            url = rng.choice([*STEPS, *STEPS, "", "forum.php?mod=viewthread&next=member.php?mod=register"])
            rows.append(("2025_03_01", f"s{n % 2}", rng.randrange(10**6), ip, at.strftime("%Y%m%d%H%M%S"), url))
    rows.append(rows[3])  # a copy of a row
    rng.shuffle(rows)
    return rows


def _split(hits: list[tuple]) -> list[list[tuple]]:
    """The visits, each as its ordered hits ``(time, file, line_no, url, ip)``."""
    by_ip, found = defaultdict(list), []
    for _, file, line_no, ip, time, url in hits:
        if ip is not None:
            by_ip[ip].append((time, file, line_no, url, ip))
    for rows in by_ip.values():
        last = None
        for row in sorted(rows):
            at = dt.datetime.strptime(row[0], "%Y%m%d%H%M%S")
            if last is None or at - last >= dt.timedelta(minutes=30):
                found.append([])
            found[-1].append(row)
            last = at
    return found


def test_visits(spark, hits):
    want = [(v[0][4], v[0][0], v[-1][0], len(v), v[0][3], v[-1][3]) for v in _split(hits)]
    got = visits.visits(spark.createDataFrame(hits, HITS).repartition(5)).collect()
    assert sorted_rows(got) == sorted_rows(want)


def test_visits_sort_once_per_shuffle(spark, hits, capsys):
    """Each further sort of a task's rows holds them in memory once more."""
    visits.visits(spark.createDataFrame(hits, HITS)).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Sort [") == plan.count("- Exchange ") == 2


def test_wall_time_reverses_wall_seconds(spark):
    times = ["20250309023000", "00010101000000", "00040229235959", "99991231235959", "19691231235959", "19700101000000", None]
    rows = spark.createDataFrame([(t,) for t in times], "time string")
    assert [r[0] for r in rows.select(dates.wall_time(dates.wall_seconds(F.col("time")))).collect()] == times


def test_steps_in_order(spark, hits):
    reached = Counter()
    ips = defaultdict(set)
    for visit in _split(hits):
        step, before = 0, None
        for time, file, line_no, url, _ in visit:
            if step < 3 and STEPS[step] in url and (time, file, line_no) != before:
                step, before = step + 1, (time, file, line_no)
        for k in range(step + 1):
            reached[visit[0][0][:8], k] += 1
            ips[visit[0][0][:8], k].add(visit[0][4])
    days = {day for day, _ in reached}
    want = [(day, k, reached[day, k], len(ips[day, k])) for day in days for k in range(4)]
    got = visits.step_reach(spark.createDataFrame(hits, HITS).repartition(5)).collect()
    assert sorted_rows(got) == sorted_rows(want)
    assert len({v for (_, k), v in reached.items() if k == 3}) > 0


ADDRESSES = [
    "1.2.3.4", " 1.2.3.5 ", "01.2.3.4", "1.2.3", "1.2.3.256", "255.255.255.255", "::", "::1", "1::", "2001:DB8::5", "2001:db8:0:0:0:0:0:5",
    "2001:db8::1.2.3.4", "::ffff:1.2.3.4", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8:9", "1::2::3", ":1", "1:", ":::", "12345::", "",
    "host", None, "2001:db8:1:2:3:4:5:6", "1:2:3:4:5:6:1.2.3.4", "1.2.3.4:5", "::g", "1:2:3:4:5:6:7", "0::0", ":1::2",
]


def _address(text: str | None):
    try:
        return ipaddress.ip_address((text or "").strip())
    except ValueError:
        return None


def test_span_visitors_near_exact_and_independent_of_order(spark):
    rng = random.Random(2)
    days = {f"d{i}": {f"ip{rng.randrange(40_000)}" for _ in range(rng.choice([5, 3000, 30_000]))} for i in range(5)} | {"d9": set()}
    rows = [(d, ip) for d, ips in days.items() for ip in ips] + [("d9", None)]
    found = []
    for n in (1, 7):
        rng.shuffle(rows)
        table = spark.createDataFrame(rows + rows[:1000], "logdate string, key_ip string").repartition(n)
        found.append({(r[0], r[1]): r[2] for r in traffic.span_visitors(traffic.day_sketches(table)).collect()})
    assert found[0] == found[1]
    assert len(found[0]) == 21
    for (first, last), estimate in found[0].items():
        exact = len(set().union(*[ips for d, ips in days.items() if first <= d <= last]))
        assert abs(estimate - exact) <= 0.05 * exact


def test_busiest_pages(spark, monkeypatch):
    monkeypatch.setattr(traffic, "TRACKED_PAGES", 3000)
    rng = random.Random(3)
    rows = [("d1", f"p{int(rng.paretovariate(0.7))}") for _ in range(60_000)] + [("d2", ""), ("d2", ""), ("d2", "x")]
    exact = Counter(rows)
    got = {(d, u): n for d, u, n in traffic.busiest_pages(spark.createDataFrame(rows, "logdate string, url string").repartition(6), 20).collect()}
    assert {k: v for k, v in got.items() if k[0] == "d2"} == {("d2", ""): 2, ("d2", "x"): 1}
    assert len(got) == 22
    slack = 60_000 * 3.5 / 4096
    least = sorted((n for (d, _), n in exact.items() if d == "d1"), reverse=True)[19]
    assert all(abs(n - exact[k]) <= slack and exact[k] >= least - slack for k, n in got.items() if k[0] == "d1")


def test_unusual_days(spark):
    mondays = [("2025_03_03", 100), ("2025_03_10", 100), ("2025_03_17", 120), ("2025_03_24", 121), ("2025_03_31", 10)]
    rows = [(d, n, 0, n, 1) for d, n in [*mondays, ("2025_03_08", 5), ("2025_02_30", 7), ("x", 1), (None, 1)]]
    got = traffic.unusual_days(spark.createDataFrame(rows, "logdate string, pv bigint, reguser bigint, ip bigint, jumper bigint"))
    flagged = {(r.logdate, r.figure) for r in got.collect() if r.unusual}
    assert flagged == {(d, f) for d in ("2025_03_24", "2025_03_31") for f in ("pv", "ip")}
    assert got.count() == 6 * 4


CASES = {
    "visits": (q.visits_query, sql.VISITS_SQL),
    "registration_steps": (q.registration_steps_query, sql.STEP_REACH_SQL),
    "unusual_days": (q.unusual_days_query, sql.UNUSUAL_DAYS_SQL),
    "busiest_pages": (lambda s, d: traffic.busiest_pages(q._hits(s, d), 40_000), sql.BUSIEST_PAGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    fn, statement = CASES[name]
    df, res = fn(spark, data_dir(folder)), duck(data_dir(folder)).execute(statement)
    assert df.columns == [d[0] for d in res.description]
    assert sorted_rows(df.collect()) == sorted_rows(res.fetchall())
