"""Cleaning: from parsed lines to hits ``(ip, time, url)``.

A hit is a parsed line without error whose request is not a static asset
or an avatar-server call. Its URL is the request with one ``GET /`` or
``POST /`` prefix and one `` HTTP/1.1`` suffix removed. Status and traffic
play no role, so error responses are hits, and repeated lines stay.

``classify`` computes, in one pass, everything the batch and
streaming jobs need from a raw line: the parsed fields, the URL, and the
``outcome`` of the line (``hit``, ``static`` or ``rejected``). Jobs that
need several outputs (hits, rejects, KPIs) derive them from that one
projection, so every line is parsed once per scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import urls
from logtide.operators.parse import parse_access_log

HIT = "hit"
STATIC = "static"
REJECTED = "rejected"

HIT_FIELDS = ["ip", "time", "request", "error"]


def drop_static_requests(parsed: DataFrame, prefixes=urls.STATIC_PREFIXES) -> DataFrame:
    """Parsed rows without error whose request starts with no static prefix."""
    return parsed.where(F.col("error").isNull() & ~urls.is_static(F.col("request"), prefixes))


def strip_request_url(parsed: DataFrame) -> DataFrame:
    """Add ``url``: the request with its GET/POST prefix and HTTP/1.1 suffix removed."""
    return parsed.withColumn("url", urls.request_url(F.col("request")))


def project_hits(parsed: DataFrame, keys: tuple[str, ...] = ("logdate", "file", "line_no")) -> DataFrame:
    """Keep the position columns, ip, time and url of each row."""
    keep = [k for k in keys if k in parsed.columns]
    return parsed.select(*keep, "ip", "time", "url")


def hits_from_parsed(parsed: DataFrame) -> DataFrame:
    """Hits of already parsed rows: drop errors and static requests, strip the URL."""
    return project_hits(strip_request_url(drop_static_requests(parsed)))


def classify(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse, clean and label every raw line in one pass.

    Output: the input columns, then ``ip``, ``time``, ``url``, ``error`` and
    ``outcome``. ``url`` is set for hits only; ``error`` for rejected lines.
    """
    p = parse_access_log(raw, line_col, keep_line=True, fields=HIT_FIELDS)
    static = urls.is_static(F.col("request"))
    is_hit = F.col("error").isNull() & ~static
    outcome = F.when(F.col("error").isNotNull(), F.lit(REJECTED)).when(static, F.lit(STATIC)).otherwise(F.lit(HIT))
    return p.select(
        *[F.col(c) for c in raw.columns],
        "ip",
        "time",
        F.when(is_hit, urls.request_url(F.col("request"))).alias("url"),
        "error",
        outcome.alias("outcome"),
    )


def clean_hits(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Hits of raw lines: ``logdate, file, line_no, ip, time, url`` (plus other keys)."""
    return hits_from_parsed(parse_access_log(raw, line_col, fields=HIT_FIELDS))


def kpi_inputs(raw: DataFrame, line_col: str = "line", marker: str = urls.REGISTRATION_MARKER) -> DataFrame:
    """Per raw line: ``logdate``, ``key_ip`` (the ip of a hit, null otherwise), hit and registration flags.

    Non-hit lines are kept with ``key_ip`` null and both flags 0, so that
    every log day of the input shows up in the KPIs even when no line of
    it is a hit, without a separate scan or join.
    """
    p = parse_access_log(raw, line_col, fields=["ip", "request", "error"])
    is_hit = F.col("error").isNull() & ~urls.is_static(F.col("request"))
    url = urls.request_url(F.col("request"))
    return p.select(
        F.col("logdate"),
        F.when(is_hit, F.col("ip")).alias("key_ip"),
        is_hit.cast("int").alias("is_hit"),
        (is_hit & urls.is_registration(url, marker)).cast("int").alias("is_reg"),
    )


def kpi_inputs_from_hits(hits: DataFrame, marker: str = urls.REGISTRATION_MARKER) -> DataFrame:
    """``kpi_inputs`` for rows that are already hits (a stored fact table)."""
    return hits.select(
        F.col("logdate"),
        F.col("ip").alias("key_ip"),
        F.lit(1).alias("is_hit"),
        urls.is_registration(F.col("url"), marker).cast("int").alias("is_reg"),
    )


def registration_hits(hits: DataFrame, marker: str = urls.REGISTRATION_MARKER) -> DataFrame:
    """Hits whose URL contains the registration marker, exact and case-sensitive."""
    return hits.where(urls.is_registration(F.col("url"), marker))


def text_value(ip: Column, time: Column, url: Column) -> Column:
    """``ip TAB time TAB url`` with no quoting; a null field is written empty.

    ``concat_ws`` skips nulls, which would shift later fields left, so each
    field is coalesced first.
    """
    return F.concat_ws("\t", F.coalesce(ip, F.lit("")), F.coalesce(time, F.lit("")), F.coalesce(url, F.lit("")))
