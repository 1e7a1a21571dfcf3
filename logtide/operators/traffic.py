"""Analyses of the cleaned hits beyond the daily figures: traffic by hour and page, returning visitors, peaks, unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import dates, urls

DIMENSIONS = ("logdate", "hour", "page")
# Log2 of the registers in a day's address sketch: 16 KB a day, with a standard error below 1%.
SKETCH_SIZE = 14
TRACKED_PAGES = 49_152
# Longer stretches share fewer seconds with their neighbours, but put more rows of an address together.
SPANS_PER_STRETCH = 6


def traffic_cube(hits: DataFrame) -> DataFrame:
    """The four daily figures by log day, hour and page, with all subtotals.

    A null dimension means all its values. Hits are first counted per cell and
    address, so a busy address leaves at most one row per hour and page. The
    subtotals over all pages start from fewer rows, one per hour and address.
    """
    cells = hits.select(
        "logdate",
        F.substring("time", 9, 2).alias("hour"),
        F.substring_index("url", "?", 1).alias("page"),
        F.col("ip").alias("key_ip"),
        urls.is_registration(F.col("url"), urls.REGISTRATION_MARKER).cast("long").alias("r"),
    )
    counted = cells.groupBy(*DIMENSIONS, "key_ip").agg(F.count("*").alias("n"), F.sum("r").alias("r"))
    all_pages = counted.groupBy("logdate", "hour", "key_ip").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    parts = _time_subtotals(counted, "page").unionByName(_time_subtotals(all_pages), allowMissingColumns=True)
    return (
        parts.groupBy("subset", *DIMENSIONS)
        .agg(
            F.sum("n").alias("pv"),
            F.sum("r").alias("reguser"),
            F.count("single").alias("ip"),
            F.count_if("single").alias("jumper"),
        )
        .drop("subset")
    )


def _time_subtotals(counted: DataFrame, *keys: str) -> DataFrame:
    """``counted`` (a row per log day, hour, ``keys`` and address) once for each subtotal by log day and hour.

    In each subtotal one row stands for its address: there, ``single`` says
    whether the address has one hit only; in its other rows it is null. The rows
    of an address are put in order to find that, which takes less memory than
    to group the multiplied rows by address.

    Sorted rows take several times their shuffled size. So the partitions are
    as many as the session allows, and small ones are not merged.
    """
    partitions = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = counted.repartition(partitions, *keys, "key_ip")
    known, once = F.col("key_ip").isNotNull(), F.col("n") == 1
    singles = {("logdate", "hour"): F.when(known, once)}
    for dims, rest in (((), ("logdate", "hour")), (("logdate",), ("hour",)), (("hour",), ("logdate",))):
        order = Window.partitionBy(*keys, "key_ip", *dims).orderBy(*rest)
        first, last = F.lag("n").over(order).isNull(), F.lead("n").over(order).isNull()
        name = "_".join(("single", *dims))
        marked, singles[dims] = marked.withColumn(name, F.when(known & first, once & last)), F.col(name)
    rows = [
        F.struct(
            F.lit(len(keys) * len(singles) + i).alias("subset"),
            *[(F.col(d) if d in dims else F.lit(None).cast("string")).alias(d) for d in ("logdate", "hour")],
            single.alias("single"),
        )
        for i, (dims, single) in enumerate(singles.items())
    ]
    return marked.select(*keys, "n", "r", F.inline(F.array(*rows)))


def visitor_retention(counts: DataFrame) -> DataFrame:
    """``first_day, logdate, visitors`` from the hits per log day and address (``kpis.address_counts``).

    The days of an address are gathered as a set, which holds at most one
    entry per log day.
    """
    days = counts.groupBy("ip").agg(F.min("logdate").alias("first_day"), F.collect_set("logdate").alias("days"))
    seen = days.select("first_day", F.explode("days").alias("logdate"))
    return seen.groupBy("first_day", "logdate").agg(F.count("*").alias("visitors"))


def check_sent(report: DataFrame, sent: DataFrame) -> DataFrame:
    """Per log day: how often it was sent, and how many of those rows differ from ``report``.

    ``stale_rows`` is null for days that the report does not have.
    """
    figures = ("pv", "reguser", "ip", "jumper")
    ours = report.select("logdate", F.struct(*figures).alias("ours"))
    theirs = sent.select(F.col("logdate").alias("_sent"), F.struct(*figures).alias("theirs"))
    both = ours.join(theirs, F.col("logdate") == F.col("_sent"), "full")
    return both.groupBy(F.coalesce("logdate", "_sent").alias("logdate")).agg(
        F.count("theirs").alias("sent_rows"),
        F.when(
            F.count("ours") > 0, F.count_if(F.col("theirs").isNotNull() & ~F.col("ours").eqNullSafe(F.col("theirs")))
        ).alias("stale_rows"),
    )


def day_sketches(inputs: DataFrame) -> DataFrame:
    """``logdate, sketch``: a mergeable summary of the distinct addresses of each log day, of fixed size.

    ``inputs`` are those of ``clean.kpi_inputs``, so days without hits have an empty one.
    """
    return inputs.groupBy("logdate").agg(F.hll_sketch_agg("key_ip", F.lit(SKETCH_SIZE)).alias("sketch"))


def span_visitors(sketches: DataFrame) -> DataFrame:
    """``first_day, last_day, ip_estimate`` for every span of log days, from their summaries alone.

    For each first day, the summaries are merged one after the other, so a span
    costs one more merge than the span before. A merged sketch gives an
    estimate that no longer depends on the order of the hits; each one is
    merged with itself to have that for single days too.
    """
    days = sketches.select(F.col("logdate").alias("last_day"), F.explode(F.array("sketch", "sketch")).alias("sketch"))
    first = sketches.select(F.col("logdate").alias("first_day"))
    spans = first.join(days, F.col("first_day") <= F.col("last_day"))
    so_far = Window.partitionBy("first_day").orderBy("last_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.withColumn("merged", F.hll_union_agg("sketch").over(so_far)).dropDuplicates(["first_day", "last_day"])
    return merged.select("first_day", "last_day", F.hll_sketch_estimate("merged").alias("ip_estimate"))


def busiest_pages(hits: DataFrame, pages: int = 100) -> DataFrame:
    """``logdate, url, hits``: the most requested pages of each log day.

    The counts come from a frequency sketch of fixed size that tasks merge.
    They are exact while a day has fewer than ``TRACKED_PAGES`` different
    pages; beyond that the error is at most 0.01% of the day's hits.
    """
    top = hits.groupBy("logdate").agg(F.expr(f"approx_top_k(url, {int(pages)}, {TRACKED_PAGES})").alias("top"))
    return top.select("logdate", F.inline("top").alias("url", "hits"))


def request_peaks(hits: DataFrame, span: int = 600) -> DataFrame:
    """``ip, peak_hits, peak_start``: the most hits of each address within any ``span`` seconds.

    A span may begin at any second and leaves out its end. ``peak_start`` is
    the time of the first hit in the fullest span, the earliest if there are
    several. Copies of a row (same file and line number) count once; hits
    without an address are left out.

    Hits are first counted per address and second. Spans that begin within one
    stretch, ``SPANS_PER_STRETCH`` times as long, need only that stretch and the
    first seconds of the next one. So each stretch is counted by itself,
    however busy the address is, and only those seconds go to two stretches.
    """
    counted = _hits_per_second(hits.where(F.col("ip").isNotNull()))
    length = span * SPANS_PER_STRETCH
    own, reached = F.floor(F.col("second") / length), F.floor((F.col("second") - span + 1) / length)
    shared = counted.withColumn("stretch", F.explode(F.array_distinct(F.array(own, reached))))
    ahead = Window.partitionBy("ip", "stretch").orderBy("second").rangeBetween(Window.currentRow, span - 1)
    spans = shared.withColumn("n", F.sum("hits").over(ahead)).where(own == F.col("stretch"))
    best = spans.groupBy("ip").agg(F.max(F.struct("n", (-F.col("second")).alias("before"))).alias("best"))
    return best.select("ip", F.col("best.n").alias("peak_hits"), dates.wall_time(-F.col("best.before")).alias("peak_start"))


def _hits_per_second(hits: DataFrame) -> DataFrame:
    """``ip, second, hits``: copies of a row count once, and rows without a file or line number do not count.

    In order, copies are neighbours, and the last row of a second has its full
    count. So the hits are shuffled once, not first by line and then by second.
    """
    placed = hits.select("ip", dates.wall_seconds(F.col("time")).alias("second"), "file", "line_no")
    order = Window.partitionBy("ip", "second").orderBy("file", "line_no")
    copy = F.lag("file").over(order).eqNullSafe(F.col("file")) & F.lag("line_no").over(order).eqNullSafe(F.col("line_no"))
    counts = F.col("file").isNotNull() & F.col("line_no").isNotNull() & ~copy
    marked = placed.withColumns({"counts": counts, "last": F.lead("ip").over(order).isNull()})
    return marked.withColumn("hits", F.count_if("counts").over(order)).where("last").select("ip", "second", "hits")


def unusual_days(report: DataFrame, share: float = 0.2) -> DataFrame:
    """``logdate, figure, value, usual, unusual``: daily figures against the median of the same weekday.

    A value is unusual if it differs from the median by more than ``share`` of
    it. Only real dates written ``yyyy_MM_dd`` are compared. ``report`` has one
    row per day.
    """
    date = F.when(F.col("logdate").rlike(r"^[0-9]{4}_[0-9]{2}_[0-9]{2}$"), F.try_to_date("logdate", "yyyy_MM_dd"))
    dated = report.withColumn("weekday", F.weekday(date)).where(F.col("weekday").isNotNull())
    figures = F.array(*[F.struct(F.lit(f).alias("figure"), F.col(f).alias("value")) for f in ("pv", "reguser", "ip", "jumper")])
    values = dated.select("logdate", "weekday", F.inline(figures))
    usual = values.groupBy("weekday", "figure").agg(F.median("value").alias("usual"))
    off = F.abs(F.col("value") - F.col("usual")) > F.round(F.col("usual") * share, 6)
    return values.join(usual, ["weekday", "figure"]).select("logdate", "figure", "value", "usual", off.alias("unusual"))
