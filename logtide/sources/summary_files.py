"""Summary rows as ``\\x01``-delimited text files, the exchange format of the exporter.

Each line is ``logdate``, ``pv``, ``reguser``, ``ip`` and ``jumper`` in that
order, counts in plain decimal, joined by U+0001, with no header or quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.schemas import SUMMARY, SUMMARY_COLUMNS

SEPARATOR = "\x01"


def summary_line(summary: DataFrame) -> DataFrame:
    """``logdate, value`` where ``value`` is the delimited line of the row."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SUMMARY_COLUMNS]
    return summary.select("logdate", F.concat_ws(SEPARATOR, *fields).alias("value"))


def write_summary_files(summary: DataFrame, folder: str) -> None:
    """Write the delimited text files of one report to a new folder; stops if ``folder`` exists."""
    summary_line(summary).select("value").write.text(folder)


def read_summary_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines of a summary folder as ``logdate, value``."""
    lines = spark.read.text(folder)
    return lines.select(F.substring_index("value", SEPARATOR, 1).alias("logdate"), "value")


def read_summary_files(spark: SparkSession, folder: str) -> DataFrame:
    """A summary folder read back as the five typed columns."""
    return (
        spark.read.schema(SUMMARY)
        .option("sep", SEPARATOR)
        .option("quote", "\u0000")
        .option("header", "false")
        .csv(folder)
    )
