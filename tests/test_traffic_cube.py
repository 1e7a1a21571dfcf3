"""The cube of daily figures, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

from logtide.operators import traffic

from .conftest import sorted_rows

HITS = "logdate string, ip string, time string, url string"


def _rows() -> list[tuple]:
    rng = random.Random(3)
    days, ips = ["2025_03_01", "2025_03_02", None], ["busy"] * 6 + ["1.2.3.4", "::1", "5.6.7.8", None]
    urls = ["a?mod=register", "a", "A", "", "?x", "member.php?mod=register", None]
    times = [f"20250301{h:02d}0000" for h in (0, 9, 23)] + [None]
    rows = [tuple(map(rng.choice, (days, ips, times, urls))) for _ in range(150)]
    return rows + rows[:20] + [("2025_03_03", "once", "20250303100000", "b")]


def _expected(rows: list[tuple]) -> list[tuple]:
    cells = defaultdict(list)
    for day, ip, time, url in rows:
        place = (day, time and time[8:10], None if url is None else url.split("?")[0])
        for kept in product((True, False), repeat=3):
            cells[kept, tuple(v if k else None for k, v in zip(kept, place, strict=True))].append((ip, url))
    found = []
    for (_, place), hits in cells.items():
        counts = Counter(ip for ip, _ in hits if ip is not None)
        marked = [traffic.urls.REGISTRATION_MARKER in url for _, url in hits if url is not None]
        found.append((*place, len(hits), sum(marked) if marked else None, len(counts), sum(n == 1 for n in counts.values())))
    return found


def test_cube_of_odd_rows(spark):
    rows = _rows()
    hits = spark.createDataFrame(rows, HITS)
    assert sorted_rows(traffic.traffic_cube(hits.repartition(5)).collect()) == sorted_rows(_expected(rows))
    assert traffic.traffic_cube(hits.limit(0)).count() == 0


def test_cube_groups_by_address_before_it_multiplies_rows(spark):
    cube = traffic.traffic_cube(spark.createDataFrame(_rows(), HITS))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    multiplied = re.split(r"Generate inline|Expand", plan)[0]  # the steps after it come first
    assert "hashpartitioning(subset" in multiplied
    assert "key_ip" not in multiplied
    assert len(re.findall(r"[-+] Sort ", plan)) == 4  # two orders, with pages and without
