"""Recurring formats among log lines, such as those that the parser rejects.

A line is a row of tokens, the runs of characters above U+0020. Tokens with a
digit are taken to vary, so lines that are equal apart from them have one
*shape*. Shapes of the same length are then grouped by their common words:
words that many lines of that length have at the same place. A shape of which
less than half the words are common stays by itself, so that a rare format is
not lost in a vague one.

Lines are reduced to one row per shape and place inside each task, so neither
a format that makes up most of the lines nor a very long line is a burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators import sizing

VARIES = "<*>"


def _has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def line_cells(lines: DataFrame) -> DataFrame:
    """``shape, size, pos, low, high, lines``: the least and greatest token at each place of a shape of ``size`` tokens.

    Place 0 holds whole lines. Null lines count as lines without tokens.
    """
    tokens = F.filter(F.split(F.coalesce("line", F.lit("")), r"[\x00-\x20]+"), lambda t: t != "")
    words = F.transform("tokens", lambda t: F.when(_has_digit(t), "0").otherwise(t))
    shaped = lines.select("line", tokens.alias("tokens")).select(
        F.md5(F.array_join(words, " ")).alias("shape"),
        F.size("tokens").alias("size"),
        F.concat(F.array("line"), "tokens").alias("places"),
    )  # once per line, before its tokens become rows
    cells = shaped.select("shape", "size", F.posexplode("places").alias("pos", "token"))
    return cells.groupBy("shape", "size", "pos").agg(
        F.min("token").alias("low"), F.max("token").alias("high"), F.count("*").alias("lines")
    )


def line_patterns(cells: DataFrame, share: float = 0.1) -> DataFrame:
    """``pattern, line_count, example`` from ``cells`` of ``line_cells``, which are read several times.

    A word is common if at least ``share`` of the lines with as many tokens
    have it at the same place. ``<*>`` stands for a token that varies.
    """
    words = cells.where((F.col("pos") > 0) & ~_has_digit(F.col("low"))).select("shape", "size", "pos", "low", "lines")
    sizes = cells.where("pos = 0").groupBy("size").agg(F.sum("lines").alias("of"))
    counted = words.groupBy("size", "pos", "low").agg(F.sum("lines").alias("lines"))
    common = counted.join(sizing.for_join(sizes), "size").where(F.col("lines") >= F.col("of") * share)
    marked = words.drop("lines").join(
        sizing.for_join(common.select("size", "pos", "low", F.lit(True).alias("common"))), ["size", "pos", "low"], "left"
    )
    kept = F.collect_list(F.when(F.col("common"), F.struct("pos", "low")))
    shapes = marked.groupBy("shape", "size").agg(F.array_sort(kept).alias("kept"), F.count("*").alias("words"))
    groups = shapes.where(2 * F.size("kept") >= F.col("words")).select(
        "shape", F.md5(F.to_json(F.struct("size", "kept"))).alias("group")
    )
    places = cells.join(groups, "shape", "left").groupBy(F.coalesce("group", "shape").alias("group"), "pos").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("lines").alias("lines")
    )
    whole = F.col("pos") == 0
    token = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(VARIES).alias("token")
    found = places.groupBy("group").agg(
        F.array_sort(F.collect_list(F.when(~whole, F.struct("pos", token)))).alias("tokens"),
        F.max(F.when(whole, F.col("lines"))).alias("lines"),
        F.max(F.when(whole, F.col("low"))).alias("example"),
    )
    pattern = F.array_join(F.transform("tokens", lambda t: t.token), " ").alias("pattern")
    # Lines that hold the text "<*>" themselves can lead to a pattern that exists already.
    return found.groupBy(pattern).agg(F.sum("lines").alias("line_count"), F.min("example").alias("example"))
