"""Detail records, keys, last-wins merge and lookups, against brute force in Python."""

from __future__ import annotations

import itertools
import random

import pytest

from logtide.operators import detail, lookup, order

# Cleaned text values made up for the test: complete, short, long and empty ones.
VALUES = [
    ("f1", 1, "1.1.1.1\t20130530173820\ta"),
    ("f1", 2, "1.1.1.1\t20130530180000\tb"),
    ("f1", 3, "1.1.1.1\t20130530180000"),
    ("f1", 4, "1.1.1.1\t20130530180000\t"),
    ("f1", 5, "2.2.2.2\t20130531000000\tc\t"),
    ("f1", 6, "2.2.2.2\t20130531000000\tc\td"),
    ("f1", 7, ""),
    ("f2", 1, "1.1.1.1\t20130530010101\tz"),
    ("f2", 2, "3.3.3.3\tnot-a-time\tq"),
    ("f2", 3, "3.3.3.3\t20130230000000\tr"),
]


def _lines(spark):
    return spark.createDataFrame(VALUES, "file string, line_no long, value string")


def test_complete_records_rule(spark):
    got = sorted((r.file, r.line_no, r.url) for r in detail.complete_records(_lines(spark)).collect())
    assert got == [
        ("f1", 1, "a"),
        ("f1", 2, "b"),
        ("f1", 5, "c"),
        ("f2", 1, "z"),
        ("f2", 2, "q"),
        ("f2", 3, "r"),
    ]


def test_row_keys_and_last_wins(spark):
    keyed = detail.detail_row_keys(detail.complete_records(_lines(spark)))
    keys = {(r.file, r.line_no): (r.row_key, r.day) for r in keyed.collect()}
    assert keys[("f1", 1)] == ("1.1.1.1:20130530", "20130530")
    assert keys[("f2", 2)] == ("3.3.3.3:", None)
    assert keys[("f2", 3)] == ("3.3.3.3:", None)
    last = {r.row_key: r.url for r in detail.last_hit_per_key(keyed).collect()}
    # f2 sorts after f1, so its earlier time still wins for 1.1.1.1 on 2013-05-30
    assert last == {"1.1.1.1:20130530": "z", "2.2.2.2:20130531": "c", "3.3.3.3:": "r"}


def test_merge_replaces_and_keeps(spark):
    old = spark.createDataFrame(
        [("1.1.1.1:20130530", "1.1.1.1", "20130530000000", "old", "20130530"),
         ("9.9.9.9:20130530", "9.9.9.9", "20130530000000", "kept", "20130530")],
        "row_key string, ip string, time string, url string, day string",
    )
    merged = detail.merge_detail(old, detail.batch_from_lines(_lines(spark)))
    got = {r.row_key: r.url for r in merged.collect()}
    assert got == {"1.1.1.1:20130530": "z", "9.9.9.9:20130530": "kept", "2.2.2.2:20130531": "c", "3.3.3.3:": "r"}


def test_source_order_follows_file_then_line(spark):
    rows = [("b", 2), ("a", 3), ("a", 1), ("c", 1), ("b", 1), ("a", 3)]
    df = spark.createDataFrame(rows, "file string, line_no long").repartition(3)
    got = sorted((r.seq, r.file, r.line_no) for r in order.source_order(df).collect())
    ordered = [(f, n) for _, f, n in got]
    assert ordered == sorted(rows)
    seqs = {(f, n): s for s, f, n in got}
    assert len(set(seqs.values())) == len(set(rows))


def _brute_force(lookups, rows, valid):
    out = []
    for (lid, ip, start, end), row in itertools.product(lookups, rows):
        if ip is not None and row["ip"] != ip:
            continue
        if not valid(row):
            if start is None and end is None:
                out.append((lid, row["key"]))
            continue
        t = row["time"]
        if (start is None or t >= start) and (end is None or t < end):
            out.append((lid, row["key"]))
    return sorted(out)


@pytest.mark.parametrize("broadcast_rows", [lookup.MAX_BROADCAST_ROWS, 0])
def test_lookups_match_brute_force(spark, monkeypatch, broadcast_rows):
    # 0 forces the shuffled (merge) join instead of the broadcast
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    rnd = random.Random(7)
    ips = ["1.1.1.1", "2.2.2.2", "3.3.3.3"]
    rows = []
    for k in range(300):
        day = rnd.choice(["20130530", "20130531", "20130601"])
        rows.append({"key": k, "ip": rnd.choice(ips), "time": f"{day}{rnd.randrange(24):02d}{rnd.randrange(60):02d}00"})
    rows.append({"key": 900, "ip": "1.1.1.1", "time": "garbage"})
    def bound():
        if rnd.random() < 0.25:
            return None
        return f"{rnd.choice(['20130530', '20130531', '20130601'])}{rnd.randrange(24):02d}0000"
    lookups = [(i, rnd.choice(ips + [None]), bound(), bound()) for i in range(40)]
    lookups += [(100, None, None, None), (101, "1.1.1.1", None, None), (102, "4.4.4.4", None, None)]
    rows_df = spark.createDataFrame([(r["key"], r["ip"], r["time"]) for r in rows], "key long, ip string, time string")
    lk_df = spark.createDataFrame(lookups, "lookup_id long, ip string, start_time string, end_time string")
    valid = lookup.F.col("time").rlike("^[0-9]{14}$")
    got = sorted((r.lookup_id, r.key) for r in lookup.match_lookups(lk_df, rows_df, valid_time=valid).collect())
    want = _brute_force(lookups, rows, lambda r: r["time"].isdigit())
    assert got == want


def test_day_by_day_load_resumes(spark, tmp_path):
    from logtide.plans import jobs
    from logtide.sources import detail_store

    rows = [("d1", "f1", 1, "1.1.1.1\t20130530010101\ta"), ("d2", "f2", 1, "1.1.1.1\t20130530020202\tb"),
            ("d3", "f3", 1, "2.2.2.2\t20130531000000\tc")]
    lines = spark.createDataFrame(rows, "logdate string, file string, line_no long, value string")
    table, progress = str(tmp_path / "detail"), str(tmp_path / "progress")
    # a stop after the first day: only d1 was loaded and marked
    assert jobs.load_detail_by_day(lines.where("logdate = 'd1'"), table, progress) == ["d1"]
    assert jobs.load_detail_by_day(lines, table, progress) == ["d2", "d3"]
    assert jobs.load_detail_by_day(lines, table, progress) == []
    got = {r.row_key: r.url for r in detail_store.read_detail(spark, table).collect()}
    # d2 is loaded after d1, so its record wins the shared key
    assert got == {"1.1.1.1:20130530": "b", "2.2.2.2:20130531": "c"}
