"""Stored stream results: few parts over many batches, stops at any point, live windows and late hits."""

from __future__ import annotations

import pytest

from logtide.streaming import live, parts, spool
from logtide.streaming import queries as streams

from .conftest import data_dir, duck, sorted_rows

SCHEMA = "n bigint, day string"


def _total(df):
    return df.groupBy("day").sum("n").toDF("day", "n").select("n", "day")


def _batch(spark, n: int):
    return spark.createDataFrame([(n, f"d{n % 2}")], SCHEMA).coalesce(1)


@pytest.mark.parametrize("combine", [None, _total])
def test_parts_stay_few_and_whole(spark, tmp_path, monkeypatch, combine):
    monkeypatch.setattr(parts, "FAN", 3)
    path, kept = f"{tmp_path}/out", []
    writer = parts.PartWriter(path, SCHEMA, ["day"], combine)
    for n in range(30):
        writer.append(_batch(spark, n), "s", n)
        current = parts.current_parts(spark, path)
        assert len(current) <= 2 * 4
        kept.append(len(parts.replaced_parts(spark, path)))
        if n % 7 == 0 or n > 26:
            assert parts.read_parts(spark, path, SCHEMA).groupBy().sum("n").first()[0] == sum(range(n + 1))
    assert [(p.first, p.last) for p in current] == [(0, 26), (27, 29)]
    assert max(kept) <= 9  # replaced parts go as well


def test_stop_before_the_marker_and_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "FAN", 3)
    path, mark = f"{tmp_path}/out", parts.write_marker

    def stop(*_):
        raise RuntimeError("stopped")

    for n in range(9):
        for broken in (True, False, False):  # a stop, the same batch again, and a replay after it was stored
            monkeypatch.setattr(parts, "write_marker", stop if broken else mark)
            writer = parts.PartWriter(path, SCHEMA, ["day"])  # every run starts anew
            if broken:
                with pytest.raises(RuntimeError, match="stopped"):
                    writer.append(_batch(spark, n), "s", n)
            else:
                writer.append(_batch(spark, n), "s", n)
    assert sorted(r.n for r in parts.read_parts(spark, path, SCHEMA).collect()) == list(range(9))
    assert len(parts.current_parts(spark, path)) == 1


def test_late_hits_are_set_apart(spark, tmp_path):
    # Made-up log lines.
    line = '{ip} - - [14/Mar/2025:{at} +0100] "GET /{page} HTTP/1.1" {status} 5'
    rows = [
        ("a", "2025-03-14 10:05:00", line.format(ip="x", at="09:59:59", page="p", status=500)),
        ("a", "2025-03-14 10:05:00", line.format(ip="x", at="09:50:00", page="p", status=200)),
        ("a", "2025-03-14 10:05:00", line.format(ip="y", at="08:05:00", page="p", status=5000)),
        ("a", "2025-03-14 10:05:00", line.format(ip="z", at="08:04:59", page="p", status=503)),
        ("a", "2025-03-14 10:05:00", line.format(ip="z", at="10:00:00", page="static/a.css", status=503)),
    ]
    table = spark.createDataFrame([(f, n, a, t) for n, (f, a, t) in enumerate(rows)], "file string, line_no bigint, at string, line string")
    table = table.selectExpr("file", "cast(at as timestamp_ntz) AS arrived_at", "line_no", "line").repartition(3)
    table.write.parquet(f"{tmp_path}/lines")
    source = spool.table_stream(spark, f"{tmp_path}/lines", max_files_per_trigger=1)
    live.stream_traffic(spark, source, f"{tmp_path}/c", f"{tmp_path}/l", f"{tmp_path}/check").awaitTermination()
    got = [(r.window_start.strftime("%H:%M"), r.pv, r.ip, r.errors) for r in live.read_traffic(spark, f"{tmp_path}/c").collect()]
    assert sorted(got) == [("08:00", 1, 1, 0), ("09:50", 2, 1, 1)]
    assert [r.ip for r in live.read_late_hits(spark, f"{tmp_path}/l").collect()] == ["z"]


CASES = {
    "landed lines": (streams.land_log_stream, streams.LANDED_LINES_SQL),
    "hits": (streams.stream_clean_hits, streams.SPOOL_HITS_SQL),
    "rejected lines": (streams.stream_rejected_lines, streams.SPOOL_REJECTS_SQL),
    "daily report": (streams.stream_daily_report, streams.SPOOL_SUMMARY_SQL),
    "live traffic": (streams.live_traffic, streams.LIVE_TRAFFIC_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, folder, name):
    fn, statement = CASES[name]
    df, res = fn(spark, data_dir(folder)), duck(data_dir(folder)).execute(statement)
    assert df.columns == [d[0] for d in res.description]
    assert sorted_rows(df.collect()) == sorted_rows(res.fetchall())
