"""A join side is broadcast only when both its rows and its bytes are within bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtide.operators import sizing


@pytest.mark.parametrize(("rows", "width", "join"), [(3, 5, "BroadcastHashJoin"), (3, 500, "SortMergeJoin"), (30, 5, "SortMergeJoin")])
def test_wide_or_long_sides_are_not_broadcast(spark, monkeypatch, capsys, rows, width, join):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1000)
    small = spark.range(rows).withColumn("text", F.repeat(F.lit("x"), width))
    joined = spark.range(100).join(sizing.for_join(small, max_rows=10), "id")
    joined.explain()
    assert join in capsys.readouterr().out
    assert joined.count() == rows


def test_empty_side(spark):
    assert spark.range(5).join(sizing.for_join(spark.range(0)), "id").count() == 0
