"""Named streaming queries over the stored ``spool_lines`` table.

The table's files are read as a stream. Each stream is run to the end and
started again from its checkpoint, which finds nothing new; the stored result
is returned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtide.plans.duckdb_sql import ARRIVAL_BUCKETS_SQL, SPOOL_PARSED, SPOOL_REPORT
from logtide.session import work_dir
from logtide.sources import tables
from logtide.streaming import live, spool

LANDED_LINES_SQL = f"""
SELECT s.file, s.line_no, s.line, b.bucket, b.ingest_date
FROM spool_lines s JOIN ({ARRIVAL_BUCKETS_SQL}) b ON b.file = s.file"""

SPOOL_HITS_SQL = f"""{SPOOL_PARSED}
SELECT logdate, file, line_no, ip, "time", url FROM hits"""

SPOOL_REJECTS_SQL = f"""{SPOOL_PARSED}
SELECT file, line_no, line, error FROM parsed WHERE error IS NOT NULL"""

SPOOL_SUMMARY_SQL = f"""{SPOOL_REPORT}
SELECT logdate, pv, reguser, ip, jumper FROM summary"""

LIVE_TRAFFIC_SQL = f"""{SPOOL_PARSED}
, timed AS (
  SELECT strptime(h."time", '%Y%m%d%H%M%S') AS hit_at, h.ip, p.status, s.arrived_at
  FROM hits h JOIN parsed p ON p.file = h.file AND p.line_no = h.line_no
              JOIN spool_lines s ON s.file = h.file AND s.line_no = h.line_no
)
SELECT time_bucket(INTERVAL 10 MINUTE, hit_at) AS window_start, count(*) AS pv, count(DISTINCT ip) AS ip,
       count(*) FILTER (WHERE regexp_full_match(status, '5[0-9][0-9]')) AS errors
FROM timed WHERE arrived_at <= hit_at + INTERVAL 2 HOUR GROUP BY ALL"""


def _run(spark: SparkSession, tables_dir: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    for _ in range(2):
        lines = spool.table_stream(spark, tables.table_path(tables_dir, "spool_lines") + "*")
        start(lines).awaitTermination()


def land_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every streamed line with its arrival bucket and date."""
    out = work_dir(spark, "landing")
    _run(spark, tables_dir, lambda s: spool.land_log_stream(spark, s, f"{out}/landed", f"{out}/checkpoint"))
    return spool.read_landed(spark, f"{out}/landed").select("file", "line_no", "line", "bucket", "ingest_date")


def _clean(spark: SparkSession, tables_dir: str) -> str:
    out = work_dir(spark, "stream-clean")
    _run(
        spark,
        tables_dir,
        lambda s: spool.stream_clean_hits(spark, s, f"{out}/hits", f"{out}/rejects", f"{out}/checkpoint"),
    )
    return out


def stream_clean_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hits of all streamed lines, by the log day in the file name."""
    return spool.read_stream_hits(spark, f"{_clean(spark, tables_dir)}/hits")


def stream_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed lines that cannot be parsed, with the reason."""
    return spool.read_stream_rejects(spark, f"{_clean(spark, tables_dir)}/rejects")


def stream_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily figures of all streamed lines."""
    out = work_dir(spark, "stream-report")
    _run(spark, tables_dir, lambda s: spool.stream_daily_report(spark, s, f"{out}/counts", f"{out}/checkpoint"))
    return spool.read_stream_report(spark, f"{out}/counts")


def stream_detail_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table, kept current from the streamed lines."""
    out = work_dir(spark, "stream-detail")
    _run(spark, tables_dir, lambda s: spool.stream_detail_loads(spark, s, f"{out}/winners", f"{out}/checkpoint"))
    return spool.read_stream_detail(spark, f"{out}/winners", tables.detail_current(spark, tables_dir))


def live_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, addresses and server errors per ten minutes of all streamed lines that came in time."""
    out = work_dir(spark, "live-traffic")
    _run(spark, tables_dir, lambda s: live.stream_traffic(spark, s, f"{out}/counts", f"{out}/late", f"{out}/checkpoint"))
    return live.read_traffic(spark, f"{out}/counts")
