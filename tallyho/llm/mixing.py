"""Mix sources to target weights by hash thresholds.

Every source gets a word budget. Whole passes over a source are taken as they
are; the rest of its budget is filled with the documents whose hash lies below
a threshold, so no sorting and no sampling state is needed and a document is
in a larger mix whenever it is in a smaller one.

The threshold comes from histograms. Words are summed by source and leading
hash digit, the digit in which the budget ends is found from running sums, and
only the documents of that one digit are summed again by the next digit. Every
level reads a table of hashes and sizes, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.sources.sinks import checkpoint_root
from tallyho.sources.tables import MAX_BROADCAST_ROWS

#: Bits of a hash digit, and digits used: 4,096 buckets a level, 48 bits in all.
DIGIT_BITS = 12
DIGITS = 4

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_hash(docs: DataFrame, key: str, text: str) -> Column:
    """48-bit hash of a document. The text takes part, so that documents
    without a key spread over the buckets as well."""
    return F.xxhash64(docs[key], docs[text]).bitwiseAND(F.lit((1 << DIGIT_BITS * DIGITS) - 1))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: float) -> DataFrame:
    """Word budget of each source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code point order, NULL last, take ``weights`` in turn. Together they get
    ``share`` times all words by weight, but none more than ``max_passes``
    times its own size; what a full source can't take goes to the others by
    weight. Sorted by size per weight, the full sources come first, so one
    running sum finds the level that the others share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
    )
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_passes)))
    whole = Window.partitionBy()
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = ranked.withColumn("level", level)
    shared = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(whole)
    target = F.least(F.col("cap"), F.coalesce(shared * F.col("weight"), F.col("cap")))
    return levelled.select("source", "source_size", target.alias("target"))


def hash_thresholds(hashed: DataFrame, targets: DataFrame, *, few: bool = False) -> DataFrame:
    """Add to ``targets`` the whole passes over each source and the hash below
    which one pass more is taken.

    With ``few`` sources their bounds are broadcast, so that the documents of a
    large source stay spread over all tasks.

    ``hashed`` has ``source``, ``hash`` and ``size`` per document. The last
    digit's bucket holds documents of one hash; it is taken when that comes
    nearer to the budget than leaving it.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    bounds = targets.withColumn("passes", passes.cast("bigint")).select(
        *targets.columns,
        "passes",
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("want"),
        F.lit(0).cast("bigint").alias("bucket"),
    )
    fixed = [*targets.columns, "passes"]
    for level in range(1, DIGITS + 1):
        left = DIGIT_BITS * (DIGITS - level)
        b, h = (F.broadcast(bounds) if few else bounds).alias("b"), hashed.alias("h")
        inside = F.shiftright("h.hash", left + DIGIT_BITS) == F.col("b.bucket")
        histogram = (
            h.join(b, F.col("h.source").eqNullSafe(F.col("b.source")) & inside)
            .groupBy(*[F.col(f"b.{c}").alias(c) for c in [*fixed, "want"]], F.shiftright("h.hash", left).alias("bucket"))
            .agg(F.sum("h.size").alias("words"))
        )
        # at most one row per digit value and source
        running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        bounds = (
            histogram.withColumn("upto", F.sum("words").over(running))
            .where((F.col("want") < F.col("upto")) & (F.col("want") >= F.col("upto") - F.col("words")))
            .withColumn("want", F.col("want") - F.col("upto") + F.col("words"))
            .select(*fixed, "want", "bucket", "words")
        )
    nearer = F.when(F.col("want") * 2 >= F.col("words"), 1).otherwise(0)
    ends = bounds.select(F.col("source").alias("_s"), (F.col("bucket") + nearer).alias("threshold"))
    return (
        targets.join(ends, F.col("source").eqNullSafe(F.col("_s")), "left")
        .withColumn("passes", passes.cast("bigint"))
        .select(*fixed, F.coalesce("threshold", F.lit(0)).cast("bigint").alias("threshold"))
    )


def mix_sources(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_passes: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's budget in words), ``copies`` (how
    often the mix takes the document) and ``taken`` (``size`` times
    ``copies``).

    A NULL text has size 0 and NULL sources form one source. Equal rows share
    one hash and are taken together. An empty table gives an empty result.
    Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    hashed = docs.select(
        docs[key].alias("doc_id"),
        docs[source].alias("source"),
        word_count(docs[text]).alias("size"),
        document_hash(docs, key, text).alias("hash"),
    ).checkpoint()
    sizes = hashed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_passes).checkpoint()
    few = targets.count() <= MAX_BROADCAST_ROWS
    bounds = hash_thresholds(hashed, targets, few=few)
    d, b = hashed.alias("d"), (F.broadcast(bounds) if few else bounds).alias("b")
    copies = F.col("b.passes") + F.when(F.col("d.hash") < F.col("b.threshold"), 1).otherwise(0)
    return d.join(b, F.col("d.source").eqNullSafe(F.col("b.source"))).select(
        "d.doc_id", "d.source", "d.size", "d.hash", "b.source_size", "b.target",
        copies.alias("copies"), (F.col("d.size") * copies).alias("taken"),
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with ``mix_copies``: how often each is taken.

    Options as in :func:`mix_sources`. Documents without words take no part of
    a budget; they are left out unless their source is taken whole. Of equal rows all are
    taken or none. An empty table gives an empty result.
    """
    key, text = options.get("key", "doc_id"), options.get("text", "text")
    decided = mix_sources(docs, **options).groupBy("doc_id", "hash", "source").agg(F.max("copies").alias("copies")).where("copies > 0")
    plain = docs.drop("mix_copies")
    same = (
        plain[key].eqNullSafe(decided["doc_id"])
        & (document_hash(plain, key, text) == decided["hash"])
        & plain[options.get("source", "source")].eqNullSafe(decided["source"])
    )
    return plain.join(decided, same).select(*[plain[c] for c in plain.columns], decided["copies"].alias("mix_copies"))
