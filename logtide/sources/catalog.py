"""Catalog tables: the day-partitioned fact table of hits, and named result tables.

The fact table is external (it has its own ``LOCATION``), so dropping a
partition or the table never deletes data. Each cleaning run writes its
days into a fresh run folder, and the table's partitions are pointed at the
newest folder of each day: a rerun therefore replaces a day's hits instead
of adding to them, a day that no longer has hits is detached, and no stored
file is ever rewritten or deleted.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from logtide.sources.writes import dynamic_insert


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_partitioned_table(spark: SparkSession, name: str, columns: str, partition: str, location: str) -> None:
    """``CREATE TABLE IF NOT EXISTS`` an external Parquet table partitioned by one column."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({partition}) LOCATION {_quote(location)}"
    )


def register_day_partition(spark: SparkSession, table: str, logdate: str, location: str, column: str = "logdate") -> None:
    """Attach an existing folder to ``table`` as the partition of one day, without copying.

    An already attached day is re-pointed at the new folder.
    """
    replace_day_partitions(spark, table, {logdate: location}, [], column)


def replace_day_partitions(
    spark: SparkSession, table: str, locations: dict[str, str], detach: list[str], column: str = "logdate"
) -> None:
    """Point the partitions of the days in ``locations`` at their folders; detach ``detach``.

    Only metadata changes. A day that is attached already gets its new folder in
    one step and new days are added before old ones go, so a stop in between
    leaves every day readable, some of them as they were.
    """
    attached = {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    attached = {unquote(day) for day in attached}
    added = [
        f"PARTITION ({column}={_quote(day)}) LOCATION {_quote(path)}" for day, path in sorted(locations.items()) if day not in attached
    ]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
    for day in sorted(attached & set(locations)):
        spark.sql(f"ALTER TABLE {table} PARTITION ({column}={_quote(day)}) SET LOCATION {_quote(locations[day])}")
    gone = [f"PARTITION ({column}={_quote(day)})" for day in sorted(attached & set(detach) - set(locations))]
    if gone:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(gone)}")


def save_result_table(df: DataFrame, name: str, path: str, partition: str = "logdate") -> DataFrame:
    """Save ``df`` as the named table ``name``; an existing table gets its partitions replaced.

    A rerun for the same days therefore leaves one row set per day, while
    days not in ``df`` keep their stored rows.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        df.write.partitionBy(partition).option("path", path).saveAsTable(name)
    else:
        order = [f.name for f in spark.table(name).schema.fields]
        with dynamic_insert(spark):
            df.select(*order).write.insertInto(name, overwrite=True)
    return spark.table(name).select(*df.columns)


def drop_result_table(spark: SparkSession, name: str) -> None:
    """Drop a result table once consumed (an external table keeps its files)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
