"""The spool-folder streams: old files, shared outputs, restarts, and file order of the detail table."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql.streaming.query import StreamingQueryException

from logtide.streaming import spool

# Made up for these tests.
LINE = '203.0.113.{n} - - [14/Mar/2025:08:15:02 +0100] "GET /{page} HTTP/1.1" 200 512'


def _deliver(folder, name: str, lines: list[str], days_old: int = 0) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines))
    stamp = time.time() - days_old * 86400
    os.utime(folder / name, (stamp, stamp))


def _land(spark, source, out, checkpoint) -> set[tuple[str, int]]:
    spool.land_log_stream(spark, f"{source}", f"{out}", f"{checkpoint}").awaitTermination()
    rows = [(r.file, r.line_no) for r in spool.read_landed(spark, f"{out}").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_months_old_file_lands_after_a_fresh_one(spark, tmp_path):
    _deliver(tmp_path / "spool", "a_access_2025_03_14_0800.log", ["x", "y"])
    assert len(_land(spark, tmp_path / "spool", tmp_path / "out", tmp_path / "c")) == 2
    _deliver(tmp_path / "spool", "a_access_2025_01_02_0800.log", ["z"], days_old=200)
    found = _land(spark, tmp_path / "spool", tmp_path / "out", tmp_path / "c")
    assert ("a_access_2025_01_02_0800.log", 1) in found and len(found) == 3
    assert _land(spark, tmp_path / "spool", tmp_path / "out", tmp_path / "c") == found


def test_two_folders_share_an_output(spark, tmp_path):
    for server in ("a", "b"):
        _deliver(tmp_path / server, f"{server}_access_2025_03_14_0800.log", ["x"])
        found = _land(spark, tmp_path / server, tmp_path / "out", tmp_path / f"c-{server}")
    assert {f[0] for f in found} == {"a_access_2025_03_14_0800.log", "b_access_2025_03_14_0800.log"}


def test_new_checkpoint_cannot_land_the_same_folder_again(spark, tmp_path):
    _deliver(tmp_path / "spool", "a_access_2025_03_14_0800.log", ["x"])
    _land(spark, tmp_path / "spool", tmp_path / "out", tmp_path / "c1")
    with pytest.raises(StreamingQueryException, match="already read"):
        _land(spark, tmp_path / "spool", tmp_path / "out", tmp_path / "c2")


def test_late_file_does_not_replace_a_later_hit(spark, tmp_path):
    before = spark.createDataFrame(
        [("203.0.113.1:20250314", "203.0.113.1", "20250314000000", "old", "20250314"), ("k:20250314", "k", "20250314000000", "u", "20250314")],
        "row_key string, ip string, time string, url string, day string",
    )
    for name, page in (("s_access_2025_03_14_0900.log", "later"), ("s_access_2025_03_14_0800.log", "earlier")):
        _deliver(tmp_path / "spool", name, [LINE.format(n=1, page=page)])
        spool.stream_detail_loads(spark, f"{tmp_path}/spool", f"{tmp_path}/w", f"{tmp_path}/c").awaitTermination()
    rows = {r.row_key: r.url for r in spool.read_stream_detail(spark, f"{tmp_path}/w", before).collect()}
    assert rows == {"203.0.113.1:20250314": "later", "k:20250314": "u"}
