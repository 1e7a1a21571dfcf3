"""Write helpers shared by the sinks."""

from __future__ import annotations

import contextlib
import threading

from pyspark.sql import DataFrame, SparkSession

_MODE = "spark.sql.sources.partitionOverwriteMode"
_MODE_LOCK = threading.RLock()


@contextlib.contextmanager
def dynamic_insert(spark: SparkSession):
    """Within the block, ``insertInto`` replaces only the partitions it writes.

    It honours only the session setting, so one block runs at a time.
    """
    with _MODE_LOCK:
        previous = spark.conf.get(_MODE, None)
        spark.conf.set(_MODE, "dynamic")
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(_MODE)
            else:
                spark.conf.set(_MODE, previous)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; keep the rest.

    The mode is an option of this write alone, so writes that run at the same
    time in one session do not affect each other.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)


def stage(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder and read it back, cutting its lineage.

    Used before a result is both consumed and written elsewhere, or when the
    target being replaced is also an input.
    """
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
