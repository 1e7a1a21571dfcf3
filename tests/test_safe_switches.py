"""Switches that a stop must not leave half done, and lookups that read one day only."""

from __future__ import annotations

import uuid

import pytest

from logtide.operators import lookup
from logtide.sources import catalog, detail_store
from logtide.sources.reporting import JdbcReportingTable

SUMMARY = "logdate string, pv bigint, reguser bigint, ip bigint, jumper bigint"


class _Database:
    """Stands in for a database: the rows of each table, with commit and rollback. Made for these tests."""

    def __init__(self, stored: list[tuple], failing: str = ""):
        self.tables, self.failing, self.open = {"report": stored}, failing, None

    def connect(self) -> _Database:
        self.open = {name: list(rows) for name, rows in self.tables.items()}
        return self

    def setAutoCommit(self, on: bool) -> None:
        assert not on

    def createStatement(self) -> _Database:
        return self

    def executeUpdate(self, text: str) -> None:
        if self.failing and text.startswith(self.failing):
            raise RuntimeError("connection lost")
        words = text.split()
        if words[0] == "DELETE":
            days = {r[0] for r in self.open[words[-1].rstrip(")")]}
            self.open["report"] = [r for r in self.open["report"] if r[0] not in days]
        elif words[0] == "INSERT":
            self.open["report"] += self.open[words[-1]]
        else:
            self.open.pop(words[-1], None)

    def commit(self) -> None:
        self.tables = self.open

    def rollback(self) -> None:
        self.open = None

    def close(self) -> None:
        pass


def _jdbc(spark, monkeypatch, database: _Database) -> JdbcReportingTable:
    table = JdbcReportingTable(spark, "jdbc:none", "report")
    monkeypatch.setattr(table, "_connect", database.connect)
    monkeypatch.setattr(table, "_write", lambda rows, name: database.tables.update({name: [tuple(r) for r in rows.collect()]}))
    return table


def test_export_replaces_days_and_keeps_others(spark, monkeypatch):
    database = _Database([("a", 1, 1, 1, 1), ("a", 2, 1, 1, 1), ("b", 1, 1, 1, 1)])
    table = _jdbc(spark, monkeypatch, database)
    table.replace_days(spark.createDataFrame([("a", 9, 1, 1, 1), ("c", 9, 1, 1, 1)], SUMMARY))
    table.append(spark.createDataFrame([("c", 7, 1, 1, 1)], SUMMARY))
    assert {k: sorted((r[0], r[1]) for r in v) for k, v in database.tables.items()} == {"report": [("a", 9), ("b", 1), ("c", 7), ("c", 9)]}


@pytest.mark.parametrize("failing", ["DELETE", "INSERT"])
def test_failed_export_leaves_the_stored_days(spark, monkeypatch, failing):
    stored = [("a", 1, 1, 1, 1), ("b", 1, 1, 1, 1)]
    database = _Database(stored, failing)
    with pytest.raises(RuntimeError, match="connection lost"):
        _jdbc(spark, monkeypatch, database).replace_days(spark.createDataFrame([("a", 9, 1, 1, 1)], SUMMARY))
    assert database.tables == {"report": stored}


def test_stop_while_days_are_switched_leaves_every_day(spark, tmp_path, monkeypatch):
    name, days = f"days_{uuid.uuid4().hex[:8]}", ["a b", "d1", "d2", "d3"]
    for run in ("old", "new"):
        rows = spark.createDataFrame([(run, d) for d in [*days, "d4"]], "v string, logdate string")
        rows.write.partitionBy("logdate").parquet(f"{tmp_path}/{run}")

    def folders(run: str, which: list[str]) -> dict[str, str]:
        return {d: f"{tmp_path}/{run}/logdate={d}" for d in which}

    catalog.create_partitioned_table(spark, name, "v string, logdate string", "logdate", f"{tmp_path}/table")
    catalog.replace_day_partitions(spark, name, folders("old", days), [])
    whole, run_sql = {d: "old" for d in days}, type(spark).sql
    for allowed in range(8):
        left = [allowed]

        def limited(self, text, *args, left=left, **kwargs):
            if text.startswith("ALTER"):
                left[0] -= 1
                if left[0] < 0:
                    raise RuntimeError("stopped")
            return run_sql(self, text, *args, **kwargs)

        monkeypatch.setattr(type(spark), "sql", limited)
        try:
            catalog.replace_day_partitions(spark, name, folders("new", ["a b", "d1", "d2", "d4"]), ["d3", "d9"])
        except RuntimeError:
            pass
        monkeypatch.setattr(type(spark), "sql", run_sql)
        found = {r.logdate: r.v for r in spark.table(name).collect()}
        assert set(whole) - {"d3"} <= set(found)
    assert found == {"a b": "new", "d1": "new", "d2": "new", "d4": "new"}


def _scans(plan) -> list:
    """The scans below a physical plan, those in finished stages included."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _scans(plan.executedPlan())
    if "QueryStage" in plan.nodeName():
        return _scans(plan.plan())
    below = [s for i in range(plan.children().size()) for s in _scans(plan.children().apply(i))]
    return [plan, *below] if plan.nodeName().startswith("Scan parquet") else below


def _partitions_read(df) -> int:
    df.collect()
    return max(scan.metrics().apply("numPartitions").value() for scan in _scans(df._jdf.queryExecution().executedPlan()))


def test_lookup_of_one_day_reads_one_partition(spark, tmp_path):
    rows = [(f"{ip}:2025030{d}", ip, f"2025030{d}000000", "u", f"2025030{d}") for ip in "ab" for d in range(1, 8)]
    detail = spark.createDataFrame([*rows, ("a:", "a", "-", "u", None)], "row_key string, ip string, time string, url string, day string")
    stored = detail_store.layout_detail(spark, detail, f"{tmp_path}/detail", 2)
    asked = spark.createDataFrame([(1, "a", "20250303"), (2, "b", "20250303"), (3, "b", "20250303")], "lookup_id bigint, ip string, day string")
    found = lookup.lookup_days(asked, stored)
    assert _partitions_read(found) == 1
    assert sorted((r.lookup_id, r.row_key) for r in found.collect()) == [(1, "a:20250303"), (2, "b:20250303"), (3, "b:20250303")]
    assert _partitions_read(stored.select("ip")) == 8
