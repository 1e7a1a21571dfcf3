"""Source order: a single ``bigint`` position that orders rows by file, then line.

``seq = offset(file) + line_no`` where ``offset(file)`` is the total of the
largest line numbers of all files that sort before it. So ``seq`` is
increasing in ``(file, line_no)`` and equal only for copies of one row.

The offsets are a prefix sum over the distinct files, computed without
moving all files into one task: the files are range-partitioned and sorted
(``orderBy``), each partition sums its own files, and only one total per
partition goes through a small window. The per-file table is checkpointed
(reliably, under ``spark.checkpoint.dir``) so that the partition ids it was
built from cannot change if a task is recomputed. It has one row per file
and is broadcast when its counted size is within the bound of
``sizing.for_join``; beyond it, adaptive execution splits a file that holds
a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators import sizing
from logtide.session import checkpoint_root


def file_offsets(rows: DataFrame, file: str = "file", line_no: str = "line_no") -> DataFrame:
    """``file, offset``: the sum of the largest line numbers of all earlier files."""
    checkpoint_root(rows.sparkSession)
    files = rows.groupBy(file).agg(F.coalesce(F.max(line_no), F.lit(0)).alias("_n"))
    ordered = files.orderBy(file).withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid").orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0))).checkpoint()
    totals = local.groupBy("_pid").agg(F.sum("_n").alias("_total"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).select("_pid", "_start")
    return local.join(F.broadcast(starts), "_pid").select(
        F.col(file).alias("_file"), (F.col("_start") + F.col("_before")).cast("long").alias("_offset")
    )


def source_order(rows: DataFrame, file: str = "file", line_no: str = "line_no") -> DataFrame:
    """Add ``seq``, increasing in ``(file, line_no)``; rows with a null file come first."""
    offsets = file_offsets(rows, file, line_no)
    joined = rows.join(sizing.for_join(offsets), rows[file].eqNullSafe(offsets["_file"]))
    return joined.withColumn("seq", (F.col("_offset") + F.col(line_no)).cast("long")).drop("_file", "_offset")
