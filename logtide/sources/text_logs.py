"""Plain-text log files: raw access logs in, cleaned hit text out and back in.

Text keeps order only by position, and Spark's text reader gives no line
numbers. ``number_lines`` recovers exact 1-based line numbers in a
distributed way: each input split knows its byte offset in the file, the
rows of a split are consecutive in its task, so a line's number is the
count of lines in the earlier splits of its file plus its index in its own
split. Only one row per split (size / ``maxPartitionBytes``) is aggregated
and joined back; no file is ever read by a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.operators import sizing
from logtide.operators.clean import text_value
from logtide.session import remove_own_folder, work_dir

# Day label in a raw log file name such as access_2013_05_30.log.
LOGDATE_IN_NAME = r"access_([0-9]{4}_[0-9]{2}_[0-9]{2})"


def _positioned_text(spark: SparkSession, paths, value_name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("lineSep", "\n")
    if schema:
        reader = reader.schema(schema)
    df = reader.text(paths)
    extra = [c for c in df.columns if c != "value"]
    return df.select(
        F.col("value").alias(value_name),
        *extra,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )


def number_lines(positioned: DataFrame) -> DataFrame:
    """Replace ``_block`` and ``_mid`` by the exact 1-based ``line_no`` within ``file``.

    ``positioned`` must be a snapshot (written once and read back), so the
    ids cannot change between the two uses below.
    """
    splits = positioned.groupBy("file", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = positioned.join(sizing.for_join(splits), ["file", "_block"])
    return numbered.withColumn(
        "line_no", (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long")
    ).drop("_block", "_mid", "_first", "_n", "_before")


def import_raw_logs(spark: SparkSession, paths, out_path: str, logdate: str | None = None) -> DataFrame:
    """Land raw log text files as a ``logdate, file, line_no, line`` Parquet table.

    ``paths`` may be files, folders, globs or a list. ``logdate`` comes from
    the argument, else from the ``access_yyyy_MM_dd`` part of the file name,
    never from the times inside the lines.
    """
    snap = work_dir(spark, "raw-import")
    _positioned_text(spark, paths, "line").write.parquet(snap)
    numbered = number_lines(spark.read.parquet(snap))
    day = F.lit(logdate) if logdate is not None else F.regexp_extract(F.col("file"), LOGDATE_IN_NAME, 1)
    out = numbered.select(day.alias("logdate"), "file", "line_no", "line")
    out.write.mode("errorifexists").parquet(out_path)
    remove_own_folder(spark, snap)
    return spark.read.parquet(out_path)


def raw_log_scan(spark: SparkSession, paths, logdate: str | None = None) -> DataFrame:
    """Lazily read raw log lines as ``logdate, file, line, seq``.

    ``seq`` is the position ``(file, split offset, row id)``: orderable within
    one scan, for batch jobs that need the last line in file order without
    landing the files first. Use ``import_raw_logs`` for exact line numbers.
    """
    df = _positioned_text(spark, paths, "line")
    day = F.lit(logdate) if logdate is not None else F.regexp_extract(F.col("file"), LOGDATE_IN_NAME, 1)
    return df.select(
        day.alias("logdate"),
        "file",
        "line",
        F.struct(F.col("file"), F.col("_block"), F.col("_mid")).alias("seq"),
    )


def write_cleaned_text(hits: DataFrame, out_dir: str) -> None:
    """Write hits as ``ip TAB time TAB url`` lines, one folder per log day.

    Within a day's folder the part files follow task order and each holds a
    sorted range, so reading the folder in file-name order gives the lines in
    order of source file, then line number. A rerun replaces the folders of
    the days it writes. The sort is a range shuffle on ``(logdate, file,
    line_no)``, so one large file is split across several tasks.
    """
    ordered = hits.repartitionByRange("logdate", "file", "line_no").sortWithinPartitions("logdate", "file", "line_no")
    lines = ordered.select(text_value(F.col("ip"), F.col("time"), F.col("url")).alias("value"), "logdate")
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("logdate").text(out_dir)


def cleaned_text_scan(spark: SparkSession, in_dir: str) -> DataFrame:
    """Read cleaned text folders back as ``value, logdate, file, line_no``.

    ``file`` is the text file's path and ``line_no`` its exact line number,
    so ``(file, line_no)`` is the source order of the records.
    """
    snap = work_dir(spark, "text-scan")
    _positioned_text(spark, in_dir, "value", schema="value string, logdate string").write.parquet(snap)
    numbered = number_lines(spark.read.parquet(snap))
    out_path = f"{snap}-numbered-{uuid.uuid4().hex[:6]}"
    numbered.select("value", "logdate", "file", "line_no").write.parquet(out_path)
    remove_own_folder(spark, snap)
    return spark.read.parquet(out_path)
