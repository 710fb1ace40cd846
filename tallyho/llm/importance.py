"""Draw documents that resemble a target collection, by importance of hashed words.

A text's features are its words and pairs of neighbouring words, hashed into
buckets. A bucket's gain says how much more common it is in the target than in the
corpus. Documents are drawn by their mean gain plus Gumbel noise, which samples
without replacement in proportion to the importance weights.

Much of a corpus repeats line by line, so its features are counted by segment: line
ends cut texts into lines, the features of each distinct line are computed once and
multiplied by how often it occurs, and the pairs that lie across a line end are
segments of their own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.numbering import number_rows
from tallyho.sources.sinks import checkpoint_root

# Letters, digits and all beyond ASCII make words, in lower case for A-Z. The line
# end stays, and everything else becomes a space.
WORDS = bytes(c if c > 127 or chr(c).isalnum() or c == 10 else 32 for c in range(256)).lower()


def segments(text: str) -> list[bytes]:
    """Lines of a text that hold words, as words joined by a space, and the two
    words around each border between such lines, joined by a line end."""
    lines = [words for line in text.encode().translate(WORDS).split(b"\n") if (words := line.split())]
    return [*map(b" ".join, lines), *(a[-1] + b"\n" + b[0] for a, b in zip(lines, lines[1:]))]


def pair_hashes(words: list[bytes], hashes: list[int]) -> Iterator[int]:
    """CRC-32 of neighbouring words joined by a space, continued from the first word's."""
    return map(crc32, words[1:], [crc32(b" ", h) for h in hashes])


def feature_hashes(words: list[bytes]) -> list[int]:
    """CRC-32 of every word and every pair of neighbours."""
    hashes = [*map(crc32, words)]
    return [*hashes, *pair_hashes(words, hashes)]


def segment_hashes(segment: bytes) -> list[int]:
    if b"\n" in segment:
        words = segment.split(b"\n")
        return [*pair_hashes(words, [*map(crc32, words)])]
    return feature_hashes(segment.split())


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one string column) fall into each bucket."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(s for text in batch.column(0).to_pylist() if text for s in segments(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["segment", "n"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for segment, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                np.add.at(total, np.array(segment_hashes(segment)) % buckets, n)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], names=["bucket", "n"])

    distinct = texts.mapInArrow(cut, "segment binary, n bigint").groupBy("segment").agg(F.sum("n").alias("n"))
    counted = distinct.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():  # a row per bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in
    the corpus, rounded down. One more feature is added to each bucket."""
    n = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array(
        [
            math.floor(1000 * math.log(float((t + 1) * all_corpus) / float((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def importance_ranks(
    docs: DataFrame, target: DataFrame, *, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7,
    key: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words so that they
    resemble the texts of ``target``.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight`` (mean gain in
    thousandths, rounded down; 0 without words), ``score`` (weight plus noise that
    depends on the seed and the id) and ``rank``, from 1 for the highest score, NULL if
    the document isn't drawn. Ties go to the smaller id. NULL texts have no words. Rows
    without an id share their noise, and so do rows that share one; each is ranked by
    itself. An empty target makes the rarest words weigh most; an empty table gives an
    empty result. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs.select(docs[text]), buckets), bucket_counts(target.select(target[target_text]), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, weights = [], []
            for text in batch.column(1).to_pylist():
                words = (text or "").encode().translate(WORDS).split()
                hashes = feature_hashes(words)
                n_words.append(len(words))
                weights.append(int(gains[np.array(hashes) % buckets].sum()) // len(hashes) if words else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(weights, pa.int64())], names=["doc_id", "n_words", "weight"]
            )

    kind = docs.schema[key].dataType.simpleString()
    weighed = docs.select(docs[key].alias("doc_id"), docs[text]).mapInArrow(weigh, f"doc_id {kind}, n_words bigint, weight bigint")
    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(drawn_by, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    scored = weighed.select(
        "doc_id",
        F.greatest(F.col("n_words") * 2 - 1, F.lit(0)).cast("bigint").alias("n_features"),
        "weight",
        (F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))).cast("bigint").alias("score"),
        (F.col("n_words") >= min_words).alias("long_enough"),
    ).checkpoint()
    ranked = number_rows(scored.where("long_enough"), [F.col("score").desc(), F.col("doc_id")], "rank")
    n_drawn = percent * scored.where("long_enough").count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank")).union(
        scored.where("not long_enough").select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )


def resample(docs: DataFrame, target: DataFrame, *, key: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns; see :func:`importance_ranks`.
    Documents without an id are never drawn, and rows that share a drawn id all stay."""
    drawn = importance_ranks(docs, target, key=key, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, docs[key] == drawn["doc_id"], "left_semi")
