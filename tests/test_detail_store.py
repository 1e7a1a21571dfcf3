"""A detail load that stops half-way loses nothing, and overlapping writes leave each other's partitions."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logtide.sources import detail_store, writes

SCHEMA = "row_key string, ip string, time string, url string, day string"


def _rows(*keys: str, url: str = "u") -> list[tuple]:
    return [(f"{ip}:{day}", ip, f"{day}000000", url, day) for ip, day in (k.split("/") for k in keys)]


def _urls(spark, path: str) -> dict[str, str]:
    return {r.row_key: r.url for r in detail_store.read_detail(spark, path).collect()}


def test_stopped_load_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/detail"
    before = {"a:20250301": "u", "b:20250301": "u", "c:20250302": "u"}
    detail_store.write_detail(spark.createDataFrame(_rows("a/20250301", "b/20250301", "c/20250302"), SCHEMA), path)
    batch = spark.createDataFrame(_rows("b/20250301", "d/20250303", url="new"), SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(detail_store, "write_marker", stop)
        with pytest.raises(RuntimeError):
            detail_store.upsert_detail(spark, batch, path)
    assert _urls(spark, path) == before
    for _ in range(2):
        assert detail_store.upsert_detail(spark, batch, path) == ["20250301", "20250303"]
        assert _urls(spark, path) == before | {"b:20250301": "new", "d:20250303": "new"}


def test_layout_has_sorted_files_and_takes_later_loads(spark, tmp_path):
    path = f"{tmp_path}/detail"
    keys = [f"{i}/2025030{d}" for i in range(50) for d in (1, 2)]
    rows = [*_rows(*keys), ("x:", "x", "-", "u", None)]  # made up: a time that could not be read
    table = detail_store.layout_detail(spark, spark.createDataFrame(rows, SCHEMA), path, 3)
    assert sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)
    days = detail_store.current_days(spark, path)
    assert set(days) == {"day=20250301", "day=20250302", f"day={detail_store.NULL_PARTITION}"}
    for day in ("day=20250301", "day=20250302"):
        files = sorted(Path(days[day]).glob("*.parquet"))
        assert len(files) == 3
        for file in files:
            addresses = pq.ParquetFile(file).read(["ip"]).column("ip").to_pylist()
            assert addresses == sorted(addresses)
    detail_store.upsert_detail(spark, spark.createDataFrame([("x:", "x", "?", "new", None)], SCHEMA), path)
    assert _urls(spark, path) == {r[0]: r[3] for r in rows} | {"x:": "new"}


def test_overwrite_mode_belongs_to_one_write(spark, tmp_path):
    path = f"{tmp_path}/t"
    for day in ("1", "2"):
        writes.overwrite_partitions(spark.createDataFrame([(day, day)], "v string, day string"), path, ["day"])
    assert spark.read.parquet(path).count() == 2
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
