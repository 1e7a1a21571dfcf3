"""Turn reply trees into training conversations.

Messages reply to a parent message, so a conversation is a tree. Every path
from a root to a leaf is one possible conversation. ``paths`` enumerates them
by self-joins: each round doubles how far up a message can see, so a chain of
a thousand turns takes ten joins. Paths are ranked by the mean score of their
messages, and each chosen path is formatted as one text.

The template is ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn. A control
string inside a role or text is escaped: ``\\`` becomes ``\\\\`` and ``<|``
becomes ``<\\|``, and a line break in a role gets a ``\\`` before it, which
``read_turns`` and ``read_loss_text`` undo. The loss mask (``loss_spans``)
covers the texts of the assistant, in characters.

Defined cases: null roles and texts count as empty, null scores as 0. A
message whose parent does not exist is a root. Replies to a cycle of parents
lead to no root and give no path. Rows with a null tree are one tree. An empty table
gives no rows. Everything runs as built-in expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>\n"
# Up to the first line break without a backslash of its own.
ROLE = r"^((?:[^\\\n]++|\\[\s\S])*+)\n"


def escape(text: Column) -> Column:
    """Text in which no control string of the template can occur."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|\n])", "$1")


def chain(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain turn-by-turn conversations as reply trees: each row replies to the row before it.

    Gives ``tree, node, parent, role, text, score``. Rows of one turn are
    ordered by role and text, null turns come first.
    """
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    numbered = turns.select(conversation, "role", "text", F.row_number().over(order).cast("long").alias("node"))
    return numbered.select(
        F.col(conversation).alias("tree"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, node, depth``: the messages of every root-to-leaf path, ``depth`` counting up from the leaf.

    ``messages`` has ``tree, node, parent``, with one row per node of a tree.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("tree", "node", "parent").checkpoint()
    known = nodes.select("tree", F.col("node").alias("parent"))
    same = nodes.tree.eqNullSafe(known.tree) & (nodes.parent == known.parent)
    replies = nodes.join(known, same, "left_semi")
    has_reply = replies.select("tree", F.col("parent").alias("node")).distinct()
    leaves = nodes.join(has_reply, nodes.tree.eqNullSafe(has_reply.tree) & (nodes.node == has_reply.node), "left_anti")
    # above: the ancestor ``reach`` steps up. seen: the part of each leaf's path found so far.
    above = replies.select("tree", "node", F.col("parent").alias("up"))
    seen = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("depth"))
    # No path is longer than its tree has messages, unless parents form a cycle.
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < longest and above.limit(1).count():
        up = above.select(F.col("tree").alias("_t"), F.col("node").alias("_n"), "up")
        further = seen.join(up, seen.tree.eqNullSafe(up._t) & (seen.node == up._n)).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("depth") + reach).alias("depth")
        )
        seen = seen.unionByName(further).checkpoint()
        twice = above.join(
            up.withColumnRenamed("up", "_up"), above.tree.eqNullSafe(F.col("_t")) & (F.col("up") == F.col("_n"))
        ).select("tree", "node", F.col("_up").alias("up"))
        reach *= 2
        above = twice.checkpoint()
    roots = nodes.join(known, same, "left_anti").select(F.col("tree").alias("_t"), F.col("node").alias("_n"))
    rooted = seen.join(roots, seen.tree.eqNullSafe(F.col("_t")) & (seen.node == F.col("_n"))).select("_t", F.col("leaf").alias("_leaf"))
    return seen.join(rooted, seen.tree.eqNullSafe(F.col("_t")) & (seen.leaf == F.col("_leaf")), "left_semi")


def format_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """``tree, leaf, rank, mean_score, formatted, loss_spans`` of the ``best`` paths of each tree.

    ``messages`` has ``tree, node, parent, role, text, score``. Equal scores go
    to the longer path, then to the smaller leaf.
    """
    found = paths(messages)
    said = messages.select(
        F.col("tree").alias("_t"), F.col("node").alias("_n"), "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")
    )
    joined = found.join(said, found.tree.eqNullSafe(said._t) & (found.node == said._n))
    ranked = joined.groupBy("tree", "leaf").agg(F.avg("score").alias("mean_score"), F.count("*").alias("n"))
    order = Window.partitionBy("tree").orderBy(F.desc("mean_score"), F.desc("n"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    chosen = chosen.select(F.col("tree").alias("_tree"), F.col("leaf").alias("_leaf"), "rank", "mean_score")
    kept = joined.join(chosen, joined.tree.eqNullSafe(chosen._tree) & (joined.leaf == chosen._leaf))
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    role = F.replace(role, F.lit("\n"), F.lit("\\\n"))
    turn = F.struct(
        (-F.col("depth")).alias("order"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        text.alias("text"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"),
    )
    turns = kept.groupBy("tree", "leaf", "rank", "mean_score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def place(state: Column, t: Column) -> Column:
        start, length = state.at + F.length(t.head), F.length(t.text).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"), F.when(t.loss, F.concat(state.spans, span)).otherwise(state.spans).alias("spans")
        )

    return turns.select(
        "tree",
        "leaf",
        "rank",
        "mean_score",
        F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.text, F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", begin, place, lambda s: s.spans).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p, i: i > 0)

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(1), F.length(part) - len(END))
        role = F.regexp_extract(body, ROLE, 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(parts, turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), ""
    )
