"""Readers for the stored Parquet tables the jobs start from.

``load(spark, folder, name)`` reads ``<folder>/<name>.parquet`` and returns
exactly the columns of the table's schema, in order, so a projection of
two columns reads two columns from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide import schemas

SCHEMAS: dict[str, T.StructType] = {
    "access_lines": schemas.ACCESS_LINES,
    "spool_lines": schemas.SPOOL_LINES,
    "cleaned_lines": schemas.CLEANED_LINES,
    "detail_current": schemas.DETAIL,
    "ip_lookups": schemas.IP_LOOKUPS,
    "day_lookups": schemas.DAY_LOOKUPS,
    "report_runs": schemas.REPORT_RUNS,
    "sent_summary": schemas.SUMMARY,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its known columns and types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "access_lines")


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "cleaned_lines")


def detail_current(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "detail_current")


def spool_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "spool_lines")


def ip_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "ip_lookups")


def report_runs(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "report_runs")


def sent_summary(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "sent_summary")
