"""Explicit schemas of the datasets the jobs read and write.

Schemas are fixed and applied on read: nothing is inferred, so a partition
folder such as ``day=20250301`` stays a string and never turns into an int.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

# One row per raw log line, as landed from the web servers.
ACCESS_LINES = T.StructType(
    [
        T.StructField("logdate", S),
        T.StructField("file", S),
        T.StructField("line_no", L),
        T.StructField("line", S),
    ]
)

# Lines of finished spool files, with the collector's arrival clock.
SPOOL_LINES = T.StructType(
    [
        T.StructField("file", S),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line_no", L),
        T.StructField("line", S),
    ]
)

# Cleaned hit text lines ``ip TAB time TAB url`` with their source position.
CLEANED_LINES = T.StructType(
    [
        T.StructField("value", S),
        T.StructField("logdate", S),
        T.StructField("file", S),
        T.StructField("line_no", L),
    ]
)

# Cleaned hits, the fact table; partitioned by ``logdate`` when stored.
HITS = T.StructType(
    [
        T.StructField("logdate", S),
        T.StructField("file", S),
        T.StructField("line_no", L),
        T.StructField("ip", S),
        T.StructField("time", S),
        T.StructField("url", S),
    ]
)

# Lines that failed parsing, with the first reason.
REJECTS = T.StructType(
    [
        T.StructField("logdate", S),
        T.StructField("file", S),
        T.StructField("line_no", L),
        T.StructField("line", S),
        T.StructField("error", S),
    ]
)

# The keyed detail table; partitioned by ``day`` when stored.
DETAIL = T.StructType(
    [
        T.StructField("row_key", S),
        T.StructField("ip", S),
        T.StructField("time", S),
        T.StructField("url", S),
        T.StructField("day", S),
    ]
)

# One summary row per log day.
SUMMARY = T.StructType(
    [
        T.StructField("logdate", S),
        T.StructField("pv", L),
        T.StructField("reguser", L),
        T.StructField("ip", L),
        T.StructField("jumper", L),
    ]
)

# Requests to find the hits of an address within a time range.
IP_LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", L),
        T.StructField("ip", S),
        T.StructField("start_time", S),
        T.StructField("end_time", S),
    ]
)

# Requests to find the detail records of an address on one calendar day.
DAY_LOOKUPS = T.StructType([T.StructField("lookup_id", L), T.StructField("ip", S), T.StructField("day", S)])

# Start times of the scheduled daily report.
REPORT_RUNS = T.StructType(
    [
        T.StructField("run_id", L),
        T.StructField("run_at", T.TimestampNTZType()),
    ]
)

SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]
HIT_COLUMNS = [f.name for f in HITS.fields]
DETAIL_COLUMNS = [f.name for f in DETAIL.fields]
