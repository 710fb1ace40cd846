"""Fingerprints of texts that add up over paragraphs.

A paragraph is hashed to a wide vector of whole numbers, and a text's
fingerprint is the sum of its paragraphs' vectors modulo powers of two. The
order of paragraphs doesn't matter, and adding or subtracting one paragraph's
vector inserts or deletes it without reading the rest.

The first lanes are sums of the paragraph's own hash and tell texts apart. The
next one counts its word triples, and the others count, bit by bit, the ones in
the triples' hashes: the angle between two texts' counts tells how much they
share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.sources.sinks import checkpoint_root

#: Salts of a paragraph's two 64-bit hashes. A word triple has two as well.
SALTS = (1, 2)
#: Every lane counts modulo this.
MODULUS = 1 << 32
#: Lanes of paragraph hashes; one lane of triples and 128 of hash bits follow.
EXACT = 2 * len(SALTS)


def _triples(paragraph: Column) -> Column:
    """Hashes of the word triples of a paragraph, or of all its words if there are fewer."""

    def grouped(words: Column) -> Column:
        n = F.size(words)
        following = [F.slice(words, F.lit(k), n) for k in (2, 3)]
        triples = F.slice(F.arrays_zip(words, *following), F.lit(1), F.greatest(n - 2, F.lit(1)))
        return F.transform(triples, lambda t: F.xxhash64(t))

    # inside the transform the words are split once and then named
    return F.flatten(F.transform(F.array(F.split(paragraph, r"[\x20\x09-\x0D]+")), grouped))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Returns ``keys`` and ``fingerprint`` (array of bigint), one row per distinct key.

    ``keys`` name a text; rows that repeat a key with the same text count once.
    A NULL text counts as empty, and an empty text is one empty paragraph.
    Other columns are ignored.
    """
    paragraph = F.posexplode(F.split(F.coalesce(text, F.lit("")), "\n", -1)).alias("_p", "_text")
    triple = F.posexplode(_triples(F.col("_text"))).alias("_i", "_h1")
    features = texts.select(*keys, paragraph).select(*keys, "_p", "_text", triple)
    first, low = F.col("_i") == 0, F.lit(MODULUS - 1)
    hashed = features.select(
        *keys,
        (first & (F.col("_p") == 0)).cast("int").alias("_copy"),
        *[F.when(first, F.xxhash64(F.lit(s), "_text")).alias(f"_own{s}") for s in SALTS],
        "_h1",
        F.xxhash64("_h1").alias("_h2"),
    )
    own = [F.sum(half) for s in SALTS for half in (F.col(f"_own{s}").bitwiseAND(low), F.shiftrightunsigned(f"_own{s}", 32))]
    # two bits, 32 apart, are counted in one number
    pair = F.lit(1 << 32 | 1)
    bits = [F.sum(F.shiftrightunsigned(f"_h{s}", b).bitwiseAND(pair)) for s in SALTS for b in range(32)]
    sums = hashed.groupBy(*keys).agg(
        F.sum("_copy").alias("_copies"), F.array(*own, F.count("_copy")).alias("_whole"), F.array(*bits).alias("_bits")
    )
    # Repeated rows have added up, so every sum is a multiple of their number.
    return sums.select(*keys, F.expr(f"""concat(
        transform(_whole, x -> (x div _copies) % {MODULUS}),
        flatten(transform(_bits, x -> array((x div _copies) % {MODULUS}, shiftrightunsigned(x div _copies, 32)))))"""
    ).alias("fingerprint"))


def insert(fingerprint: Column, other: Column) -> Column:
    """Fingerprint after the paragraphs of ``other`` are added."""
    return F.zip_with(fingerprint, other, lambda a, b: (a + b) % MODULUS)


def delete(fingerprint: Column, other: Column) -> Column:
    """Fingerprint after the paragraphs of ``other`` are taken out."""
    return F.zip_with(fingerprint, other, lambda a, b: (a - b + MODULUS) % MODULUS)


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprinted texts share: the cosine of their hash-bit counts,
    each less its expected half. 1 for equal fingerprints, 0 for none in common
    or a NULL fingerprint. The standard error is about 0.09."""

    def centred(f: Column) -> Column:
        n = F.get(f, F.lit(EXACT))
        return F.transform(F.slice(f, EXACT + 2, 64 * len(SALTS)), lambda x: (2 * x - n).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    x, y = centred(a), centred(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    cosine = F.when(size > 0, dot(x, y) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)), F.lit(0.0)))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: its lanes in hexadecimal."""
    return F.lower(F.array_join(F.transform(fingerprint, F.hex), "."))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited version, and compare them.

    ``docs`` has ``doc_id``, ``text``, ``edited`` and ``following``, the id of a
    document to compare with. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    sha = F.sha2("edited", 256)
    versions = F.explode(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("version")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("version")),
    )).alias("v")
    # the hash tells apart rows that share an id
    rows = docs.select("doc_id", F.xxhash64("text").alias("row"), "following", F.length("text").cast("bigint").alias("n_chars"),
                       sha.alias("edited_sha256"), versions)
    keys = ["doc_id", "row", "following", "n_chars", "edited_sha256"]
    prints = fingerprints(rows.select(*keys, "v.is_edited", "v.version"), [*keys, "is_edited"], "version")
    of = {edited: F.max(F.when(F.col("is_edited") == edited, F.col("fingerprint"))) for edited in (False, True)}
    both = prints.groupBy(*keys).agg(of[False].alias("_own"), of[True].alias("_edited"))
    # most lanes hold small numbers, which a Parquet table packs and a checkpoint doesn't
    stored = f"{checkpoint_root(docs.sparkSession)}/versions-{uuid.uuid4().hex}"
    both.write.parquet(stored)
    both = docs.sparkSession.read.parquet(stored)
    nexts = both.groupBy(F.col("doc_id").alias("following")).agg(F.min("_own").alias("_next"))
    return both.join(nexts, "following", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        written(F.col("_own")).alias("fingerprint"),
        written(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )
