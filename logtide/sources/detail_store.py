"""The detail table on storage: one folder per load, each partitioned by ``day``.

``<path>/load=00000003/day=20250301`` holds the rows of one day as the third
load left them. A day is read from the newest finished load that wrote it, so
``upsert_detail`` merges and writes only the days it touches, and no stored
file is ever changed or deleted. A load counts from the moment its marker
stands: one that stops before that leaves the table as it was, and running it
again is safe. Run one load at a time.

Rows whose time did not parse have a null ``day`` and live in their own
partition (``day=__HIVE_DEFAULT_PARTITION__``). The table is read with an
explicit schema, so ``day`` stays a string. Because a key contains its day, an
old row can only collide with a new one inside a touched day.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.detail import merge_detail, project_detail
from logtide.schemas import DETAIL, DETAIL_COLUMNS
from logtide.session import list_names, remove_own_folder, work_dir, write_marker
from logtide.sources.catalog import drop_result_table
from logtide.sources.writes import stage

# Folder value that Spark writes for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FINISHED = "_finished"


def _day_folders(names: Iterable[str]) -> list[str]:
    return [n for n in names if n.startswith("day=")]


def current_days(spark: SparkSession, path: str) -> dict[str, str]:
    """Partition folder name to the path that holds the day now."""
    found: dict[str, str] = {}
    for load in list_names(spark, path):
        names = list_names(spark, f"{path}/{load}") if load.startswith("load=") else []
        if FINISHED in names:
            found |= {day: f"{path}/{load}/{day}" for day in _day_folders(names)}
    return found


def _read(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], DETAIL)
    return spark.read.schema(DETAIL).option("basePath", path).parquet(*folders).select(*DETAIL_COLUMNS)


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """The detail table at ``path`` (empty if it has never been written)."""
    return _read(spark, path, list(current_days(spark, path).values()))


def _next_load(spark: SparkSession, path: str) -> str:
    """Folder of a new load; its number follows those of all earlier ones, stopped ones included."""
    numbers = [int(n.removeprefix("load=")) for n in list_names(spark, path) if n.startswith("load=")]
    return f"{path}/load={max(numbers, default=0) + 1:08d}"


def write_detail(detail: DataFrame, path: str) -> None:
    """Store ``detail`` as a load: each of its days replaces that day of the table at ``path``.

    The rows of a day are brought together first, large days in several
    parts, and sorted by address.
    """
    spark = detail.sparkSession
    load = _next_load(spark, path)
    rows = project_detail(detail).hint("rebalance", "day").sortWithinPartitions("day", "ip")
    rows.write.partitionBy("day").parquet(load)
    write_marker(spark, f"{load}/{FINISHED}")


def upsert_detail(spark: SparkSession, batch: DataFrame, path: str) -> list:
    """Merge one detail row per key into the table at ``path``; returns the touched days.

    New keys are added, existing keys replaced, all other rows kept. The
    batch is staged first, by day, so the days it touches can be read from
    the folder's listing. Loading the same batch again gives the same table.
    """
    work = work_dir(spark, "detail-upsert")
    staged = stage(project_detail(batch), f"{work}/batch", ["day"])
    touched, stored = _day_folders(list_names(spark, f"{work}/batch")), current_days(spark, path)
    old = [stored[day] for day in touched if day in stored]
    if touched:
        write_detail(merge_detail(_read(spark, path, old), staged) if old else staged, path)
    remove_own_folder(spark, work)
    days = [unquote(name.removeprefix("day=")) for name in touched]
    return [None if day == NULL_PARTITION else day for day in days]


def layout_detail(spark: SparkSession, detail: DataFrame, path: str, files_per_day: int) -> DataFrame:
    """Store ``detail`` clustered for lookups by address and time; returns the table at ``path``.

    Partitioned by ``day`` (null day in its own partition) and bucketed into
    ``files_per_day`` files per day by ``ip``, each sorted by ``ip``. A
    lookup reads only the days of its range, and Parquet row-group statistics
    on the sorted ``ip`` skip most of each file. Every ``(day, bucket)`` is
    routed to one task, so each day gets at most ``files_per_day`` files; the
    table holds one row per address and day, so no bucket can be skewed by a
    hot address. Later loads keep the days and the order by ``ip``.
    """
    load, table = _next_load(spark, path), f"detail_layout_{uuid.uuid4().hex}"
    bucket = F.pmod(F.hash(F.col("ip")), F.lit(files_per_day))
    routed = project_detail(detail).repartition(F.col("day"), bucket)
    # Spark writes buckets only for named tables; dropping an external one keeps its files.
    routed.write.partitionBy("day").bucketBy(files_per_day, "ip").sortBy("ip").option("path", load).saveAsTable(table)
    drop_result_table(spark, table)
    write_marker(spark, f"{load}/{FINISHED}")
    return read_detail(spark, path)
