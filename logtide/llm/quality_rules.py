"""Quality rules whose limits adapt to the language and source of a document.

Each document gets rates (symbols per word, repeated lines, repeated words,
letters per word). Instead of fixed cutoffs, a quantile sketch per language
and source says what is usual there. Sketches of parts of the data merge, so
they are built while reading and no group has to meet in one task. A rate far
above the usual spread of its group rejects the document; letters per word
may also be far below.

A source full of junk must not make its junk usual. So the centre and spread
of a source are bounded by the medians over all sources of its language, each
source counted once, and those of a language by the medians over all sources.
A source with a style of its own, such as code with many symbols, differs in
nearly all of its documents: the bounds widen as far as even the tenth of its
documents nearest to the usual centre stands out. Rates alone cannot tell such
a style from a source with over nine tenths of junk.

The fewer documents a group has, the less they say about it. So its limits are
those of a mixture of its own documents and ``min_documents`` usual ones of its
language, whose limits are mixed with those of all sources in the same way. The
spread of a mixture includes the distance of its parts, which leaves room for
the style of a small source: with the default, seven alike documents are enough,
while fewer are held against their language. Everything runs as built-in
expressions.

Defined cases: words are runs of characters other than space and U+0009 to
U+000D; a null text has none. Null languages and sources form groups of their
own. Rows with equal ids are judged one by one. Documents that fail the base
rules (fewer than 50 words, or over half of the words in repeated three-word
windows) are rejected and do not count as usual. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators import sizing
from logtide.session import checkpoint_root

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# Least spread that counts, per rate: below it, differences are not worth a rejection.
SLACK = {"symbol_rate": 0.02, "repeated_line_rate": 0.1, "repeated_word_rate": 0.1, "word_length": 0.5}
SPREADS = 4.0
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
ACCURACY = 1000


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    """``text`` without the given characters; one fast search for each."""
    for c in characters:
        text = F.replace(text, F.lit(c))
    return text


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice."""

    def covered(w: Column) -> Column:
        hashes = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
        )
        # Most texts repeat nothing, which a look at the bare hashes shows.
        return _bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), placed(h)).otherwise(F.lit(0)))

    def placed(h: Column) -> Column:
        return _bind(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), repeated)

    def repeated(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h))
        return _bind(F.sort_array(F.transform(twice, lambda x: x.i)), total)

    def total(at: Column) -> Column:
        widths = F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3))))
        return F.aggregate(widths, F.lit(0), lambda a, b: a + b)

    return _bind(F.transform(words, lambda x: F.xxhash64(x)), covered).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and rates of ``text`` in a struct column ``measures``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    by_words = _bind(
        F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda w: w != ""),
        lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")),
    )
    by_lines = _bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    counts = _bind(
        F.struct(by_words.alias("w"), by_lines.alias("l")),
        lambda x: F.struct(
            x.w.n.alias("n_words"),
            F.length(_without(text, WHITE_SPACE)).cast("long").alias("word_chars"),
            (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            x.l.repeated.cast("long").alias("n_dup_lines"),
            x.l.n.cast("long").alias("n_lines"),
            x.w.repeated.alias("n_repeat_words"),
        ),
    )
    c = F.col("counts")
    words, lines = F.greatest(c.n_words, F.lit(1)), F.greatest(c.n_lines, F.lit(1))
    return (
        docs.drop("counts", "measures")
        .withColumn("counts", counts)
        .withColumn(
            "measures",
            F.struct(
                "counts.*",
                ((c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > 50 * c.n_words)).alias("base_failed"),
                (c.n_symbols / words).alias("symbol_rate"),
                (c.n_dup_lines / lines).alias("repeated_line_rate"),
                (c.n_repeat_words / words).alias("repeated_word_rate"),
                (c.word_chars / words).alias("word_length"),
            ),
        )
        .drop("counts")
    )


def usual_ranges(measured: DataFrame) -> DataFrame:
    """``lang, source, n`` and the ``QUANTILES`` of each rate, over the ``n`` documents that pass the base rules.

    ``measured`` has ``lang``, ``source`` and ``measures``.
    """
    # Nulls instead of a filter, which would be pushed down and measure every text twice.
    good = ~F.col("measures.base_failed")
    rates = [F.when(good, F.col(f"measures.{r}")).alias(r) for r in SLACK]
    usable = measured.select("lang", "source", good.cast("int").alias("good"), *rates)
    quantiles = [F.percentile_approx(r, QUANTILES, ACCURACY).alias(r) for r in SLACK]
    return usable.groupBy("lang", "source").agg(F.sum("good").alias("n"), *quantiles)


def _bounded(own: Column, usual: Column, n: Column, min_documents: int) -> Column:
    """Centre and spread of a group of ``n`` documents, mixed with ``min_documents`` that are usual around it."""
    apart = F.greatest(own.low - usual.middle, usual.middle - own.high, F.lit(0.0))
    room = SPREADS * apart
    middle = F.greatest(F.least(own.middle, usual.middle + room), usual.middle - room)
    spread = F.least(own.spread, usual.spread + room)
    share = n / (n + F.lit(min_documents))
    between = F.sqrt(share * (1 - share)) * F.abs(middle - usual.middle)
    return F.struct(
        (share * middle + (1 - share) * usual.middle).alias("middle"),
        (share * spread + (1 - share) * usual.spread + between).alias("spread"),
    )


def group_limits(ranges: DataFrame, min_documents: int = 100) -> DataFrame:
    """``lang, source`` and the ``middle`` and ``spread`` of each rate that its documents are held against."""
    parts = ("low", "middle", "high", "spread")

    def described(rate: str) -> Column:
        low, first, middle, third, high = (F.col(rate)[i] for i in range(len(QUANTILES)))
        values = (low, middle, high, F.greatest(third - first, F.lit(SLACK[rate])))
        return F.struct(*[v.alias(p) for v, p in zip(values, parts, strict=True)]).alias(rate)

    def medians(rate: str) -> Column:
        return F.struct(*[F.percentile_approx(f"{rate}.{p}", 0.5).alias(p) for p in parts])

    sources = ranges.where("n > 0").select("lang", "source", "n", *[described(r) for r in SLACK])
    everyone = sources.agg(*[medians(r).alias(f"_all_{r}") for r in SLACK])
    languages = sources.groupBy(F.col("lang").alias("_k")).agg(F.sum("n").alias("_n"), *[medians(r).alias(r) for r in SLACK])
    languages = languages.join(F.broadcast(everyone)).select(  # one row
        "_k", *[_bounded(F.col(r), F.col(f"_all_{r}"), F.col("_n"), min_documents).alias(f"_usual_{r}") for r in SLACK]
    )
    joined = sources.join(sizing.for_join(languages.checkpoint()), F.col("lang").eqNullSafe(F.col("_k")))
    return joined.select(
        "lang", "source", *[_bounded(F.col(r), F.col(f"_usual_{r}"), F.col("n"), min_documents).alias(r) for r in SLACK]
    )


def judge(measured: DataFrame, ranges: DataFrame, min_documents: int = 100) -> DataFrame:
    """``measured`` with ``kept``: true where no rate is far from what is usual in the document's group.

    ``ranges`` has one row per language and source and is stored first, so that
    it is counted cheaply; documents are shuffled only if it is too large to send.
    """
    checkpoint_root(measured.sparkSession)
    limits = group_limits(ranges.checkpoint(), min_documents).checkpoint()
    limits = limits.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), F.struct(*SLACK).alias("_usual"))
    joined = measured.join(
        sizing.for_join(limits), F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s")), "left"
    )
    far = F.lit(False)
    for rate in SLACK:
        usual = F.col("_usual")[rate]
        far = far | (F.col("measures")[rate] > usual.middle + SPREADS * usual.spread)
        if rate == "word_length":
            far = far | (F.col("measures")[rate] < usual.middle - SPREADS * usual.spread)
    return joined.withColumn("kept", ~F.col("measures.base_failed") & ~F.coalesce(far, F.lit(False))).drop("_l", "_s", "_usual")
