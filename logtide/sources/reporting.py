"""The reporting table the daily summary is exported to, and the exports.

Two backends share one small interface:

* ``JdbcReportingTable``: a table in a relational database. Spark's JDBC
  source writes to a staging table, and one transaction moves the rows over.
* ``ParquetReportingTable``: the same rows as Parquet partitioned by
  ``logdate``, where replacing days is a dynamic partition overwrite.

The summary has one row per day, so the reporting table stays small; the
exports still run as Spark joins so the report itself is never collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.schemas import SUMMARY, SUMMARY_COLUMNS
from logtide.session import path_exists, work_dir
from logtide.sources.writes import overwrite_partitions, stage


class ParquetReportingTable:
    """Reporting rows as Parquet at ``path``, partitioned by ``logdate``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, rows: DataFrame) -> None:
        rows.select(*SUMMARY_COLUMNS).write.mode("errorifexists").partitionBy("logdate").parquet(self.path)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SUMMARY)
        return self.spark.read.schema(SUMMARY).parquet(self.path).select(*SUMMARY_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        rows.select(*SUMMARY_COLUMNS).write.mode("append").partitionBy("logdate").parquet(self.path)

    def replace_days(self, rows: DataFrame) -> None:
        overwrite_partitions(rows.select(*SUMMARY_COLUMNS), self.path, ["logdate"])


class JdbcReportingTable:
    """Reporting rows in a database table reached over JDBC.

    Spark's tasks write in transactions of their own, so new rows first go to a
    staging table that nobody reads. One transaction then moves them to the
    reporting table, after deleting the days that they replace. If any step
    fails, the reporting table stays as it was.

    ``properties`` holds at least ``user``/``password`` or whatever the
    driver needs, and may name the ``driver`` class. ``logdate`` is created
    as ``VARCHAR(10)`` so the database can compare it.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY.fields]
        )

    def append(self, rows: DataFrame) -> None:
        self._move(rows, replace=False)

    def replace_days(self, rows: DataFrame) -> None:
        """Replace the stored rows of the days in ``rows``; other days stay."""
        self._move(rows, replace=True)

    def _write(self, rows: DataFrame, table: str) -> None:
        writer = rows.select(*SUMMARY_COLUMNS).write.option("createTableColumnTypes", "logdate VARCHAR(10)")
        writer.jdbc(self.url, table, mode="errorifexists", properties=self.properties)

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _run(self, *statements: str) -> None:
        """Run the statements in one transaction: all of them take effect, or none."""
        conn = self._connect()
        try:
            conn.setAutoCommit(False)
            try:
                for text in statements:
                    conn.createStatement().executeUpdate(text)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
        finally:
            conn.close()

    def _move(self, rows: DataFrame, replace: bool) -> None:
        staging, columns = f"{self.table}_new_{uuid.uuid4().hex[:12]}", ", ".join(SUMMARY_COLUMNS)
        delete = f"DELETE FROM {self.table} WHERE logdate IN (SELECT logdate FROM {staging})"
        insert = f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging}"
        try:
            self._write(rows, staging)
            self._run(*([delete] if replace else []), insert)
        finally:
            self._run(f"DROP TABLE IF EXISTS {staging}")


def export_new_days(summary: DataFrame, table) -> DataFrame:
    """Append the summary rows of days the table does not hold yet; return them.

    Days already present, compared as exact strings, are never sent again,
    even when their stored values differ or repeat, and stored rows are
    never modified. The rows to send are staged before the append, so the
    returned frame still shows them once the table holds them, and a second
    run appends nothing.
    """
    spark = summary.sparkSession
    sent = table.read().select("logdate").distinct()
    pending = summary.select(*SUMMARY_COLUMNS).join(sent, "logdate", "left_anti")
    staged = stage(pending, f"{work_dir(spark, 'export')}/pending")
    table.append(staged)
    return staged


def refresh_days(summary: DataFrame, table) -> DataFrame:
    """Full refresh: replace every stored row of the summary's days; keep all other days."""
    table.replace_days(summary.select(*SUMMARY_COLUMNS))
    return table.read()
