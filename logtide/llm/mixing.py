"""Mix sources by temperature: flatter shares, realised as permuted blocks.

The share of a source becomes ``share ** exponent``, normalised. An exponent
of 1 keeps the natural mix, 0 gives every source the same weight. The exponent
is found by bisection, either as the largest one that reaches a target entropy
or as the smallest one that keeps repetitions of a source within a limit.

A weight and the token budget say how often a source is read. Its documents
lie in blocks; each epoch reads the blocks in a new order, and the last epoch
stops at the block where the budget is used up. Which documents that includes
follows from one number per source, so texts are neither shuffled nor sorted
(unless there are over a million sources, too many to send to every task).

Without a budget, the smallest one is taken at which every source is read
once in full: no document is lost, and smaller sources repeat.

Defined cases: tokens are words between white space, at least one per
document, so empty and null texts take part. Null sources are a source. Rows
with equal ids are read together. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators import sizing
from logtide.session import checkpoint_root

BLOCKS = 4096
# Exponents tried at once; each round narrows the range by this factor.
SECTIONS = 16
ROUNDS = 5


def token_count(text: Column) -> Column:
    """Words of a text, at least one."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text.cast("string"), F.lit(""))), "\\s+")), F.lit(1)).cast("long")


def _block(id_column: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(BLOCKS)).cast("int")


def _place(seed: int, epoch: Column) -> Column:
    """Position of a block in an epoch's order, a hash from 0 to 2^63 - 1."""
    return F.xxhash64(F.lit(seed), epoch.cast("int"), "source", "block").bitwiseAND(F.lit(2**63 - 1))


def flattened(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent, the entropy of the weights and the most often a source repeats.

    Repetitions are relative to the largest source. ``shares`` has one row per
    source with its natural ``share``; only sums of it reach the driver.
    """
    p, sums = F.col("share"), []
    for k, a in enumerate(exponents):
        sums += [F.sum(F.pow(p, F.lit(a))).alias(f"z{k}"), F.sum(F.pow(p, F.lit(a)) * F.log(p)).alias(f"l{k}")]
    row = shares.agg(*sums, F.max(p).alias("most"), F.min(p).alias("least")).select(
        *[(F.log(f"z{k}") - a * F.col(f"l{k}") / F.col(f"z{k}")).alias(f"h{k}") for k, a in enumerate(exponents)],
        (F.col("most") / F.col("least")).alias("ratio"),
    )
    found = row.first()
    return [(found[f"h{k}"], found["ratio"] ** (1 - a)) for k, a in enumerate(exponents)]


def bisect(shares: DataFrame, holds: Callable[[float, float], bool], rising: bool) -> float:
    """The exponent from 0 to 1 where ``holds(entropy, repeats)`` changes, on the side where it holds.

    ``rising``: it holds for large exponents. Several inner points are tried
    per round, so that few jobs are needed.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        points = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        good = [holds(*x) for x in flattened(shares, points)]
        if rising:
            k = good.index(True) if True in good else SECTIONS
            low, high = points[max(0, k - 1)], points[k]
        else:
            k = SECTIONS - good[::-1].index(True) if True in good else 0
            low, high = points[k], points[min(SECTIONS, k + 1)]
        if low == high:
            break
    return high if rising else low


def mix(
    docs: DataFrame,
    entropy: float | None = None,
    max_repeats: float | None = None,
    budget: int | None = None,
    id_column: str = "doc_id",
    seed: int = 7,
) -> DataFrame:
    """``docs`` with ``epoch`` (from 1) and ``place``; a document comes once for each epoch that reads it.

    Sort by ``epoch, place`` to read the mix in order. With both a target
    ``entropy`` (in nats) and ``max_repeats``, the limit wins.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("epoch", "place")
    blocks = docs.select("source", _block(id_column, seed).alias("block"), token_count(F.col("text")).alias("n"))
    blocks = blocks.groupBy("source", "block").agg(F.sum("n").alias("n")).checkpoint()
    total = blocks.agg(F.sum("n")).first()[0]
    if not total:
        return docs.withColumns({"epoch": F.lit(1), "place": F.lit(0).cast("long")})
    shares = blocks.groupBy("source").agg((F.sum("n") / F.lit(total)).alias("share"), F.sum("n").alias("tokens")).checkpoint()
    exponent = 1.0
    if entropy is not None:
        exponent = bisect(shares, lambda h, _: h >= entropy, rising=False)
    if max_repeats is not None:
        least = bisect(shares, lambda _, r: r <= max_repeats, rising=True)
        exponent = least if entropy is None else max(exponent, least)
    weight = F.pow("share", F.lit(exponent))
    scale = shares.agg(F.sum(weight).alias("z"), F.max(F.col("share") / weight).alias("once")).first()
    # Times a source is read: its part of the budget over its tokens.
    reads = weight / F.col("share") * (scale.once if budget is None else budget / total / scale.z)
    plan = shares.select("source", "tokens", F.round(reads, 9).alias("reads"))
    plan = plan.withColumn("whole", F.floor("reads").cast("int"))

    mine = plan.select(F.col("source").alias("_s"), "tokens", "reads", "whole")
    last = blocks.join(mine, F.col("source").eqNullSafe(F.col("_s"))).withColumn("place", _place(seed, F.col("whole") + 1))
    order = Window.partitionBy("source").orderBy("place", "block")
    before = F.sum("n").over(order) - F.col("n") / 2  # a block counts if its middle is within the budget
    taken = last.withColumn("before", before).where(F.col("before") <= (F.col("reads") - F.col("whole")) * F.col("tokens"))
    ends = taken.groupBy("source").agg(F.max("place").alias("end"))
    plan = plan.join(ends.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
    plan = plan.select(F.col("source").alias("_source"), "whole", F.coalesce("end", F.lit(-1)).alias("end")).checkpoint()

    placed = docs.join(sizing.for_join(plan), F.col("source").eqNullSafe(F.col("_source"))).withColumn("block", _block(id_column, seed))
    also = (_place(seed, F.col("whole") + 1) <= F.col("end")).cast("int")
    epochs = F.filter(F.sequence(F.lit(0), F.col("whole") + also), lambda e: e > 0)
    return (
        placed.withColumn("epoch", F.explode(epochs)).withColumn("place", _place(seed, F.col("epoch"))).select(*docs.columns, "epoch", "place")
    )


def with_order(mixed: DataFrame, id_column: str = "doc_id", seed: int = 7) -> DataFrame:
    """Rows of ``mix`` that were stored without ``epoch`` and ``place``, with both again.

    A document's rows are its epochs from the first on; the place follows from the id and the epoch.
    """
    copies = Window.partitionBy(id_column, F.xxhash64("source", "text")).orderBy(id_column)
    numbered = mixed.withColumn("epoch", F.row_number().over(copies)).withColumn("block", _block(id_column, seed))
    return numbered.withColumn("place", _place(seed, F.col("epoch"))).drop("block")
