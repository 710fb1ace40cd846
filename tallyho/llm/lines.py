"""Drop lines that repeat across documents, keeping one occurrence.

Long lines are hashed and range-partitioned by hash, then document from the
largest id down, and sorted in that order. Each partition is read once, as a
stream: the first document of a hash keeps its lines, and the others lose
theirs once enough documents have shown the line. A line found in very many
documents spreads over several partitions, because the document takes part in
the ranges; the few hashes that lie across a partition's edge are counted
beforehand.

The result per document is a compressed bitmap of the lines to keep, never
text, so only documents that lose lines are rewritten.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.sources.sinks import checkpoint_root

BLANKS = " \t\n\x0b\x0c\r"
LINES = "k1 bigint, k2 bigint, doc bigint, row bigint, n_lines int, at array<int>"


def line_keys(text: str, min_chars: int) -> dict[bytes, list[int]]:
    """Positions of each distinct long line, by the 128-bit hash of its key: the
    line without outer ASCII white space, A-Z in lower case."""
    found: dict[bytes, list[int]] = {}
    for i, line in enumerate(text.split("\n")):
        if len(line) >= min_chars and len(key := line.strip(BLANKS)) >= min_chars:
            # lower() of bytes changes A-Z only
            found.setdefault(xxhash.xxh3_128_digest(key.encode().lower()), []).append(i)
    return found


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each document and distinct long line, with the line's positions."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, doc, row, n_lines, at = [], [], [], [], []
            for d, r, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                lines = text.count("\n") + 1
                for key, where in line_keys(text, min_chars).items():
                    keys.append(key)
                    doc.append(d)
                    row.append(r)
                    n_lines.append(lines)
                    at.append(where)
            k = np.frombuffer(b"".join(keys), dtype=">i8").astype("i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(k[:, 0]), pa.array(k[:, 1]), pa.array(doc, pa.int64()), pa.array(row, pa.int64()),
                 pa.array(n_lines, pa.int32()), pa.array(at, pa.list_(pa.int32()))],
                names=["k1", "k2", "doc", "row", "n_lines", "at"],
            )

    return docs.select("doc", "row", "text").where(F.length("text") >= min_chars).mapInArrow(hashed, LINES)


def keep_bitmap(n_lines: int, dropped: np.ndarray) -> bytes:
    """Compressed bitmap with a set bit for each line that stays."""
    bits = np.ones(n_lines, dtype=np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits).tobytes())


def apply_bitmap(text: str, bitmap: bytes) -> str:
    """The lines of ``text`` whose bit is set, joined by line ends."""
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8), count=len(lines))
    return "\n".join(line for line, bit in zip(lines, bits.tolist(), strict=True) if bit)


def _edge_totals(ordered: DataFrame) -> dict[tuple[int, int], tuple[int, int | None]]:
    """Documents and largest document id of every hash that lies across
    partitions: at most one hash per partition."""
    key = F.struct("k1", "k2")
    ends = ordered.groupBy("part").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    follows = F.lag("last").over(Window.orderBy("part")) == F.col("first")
    across = ends.select(F.when(follows, F.col("first")).alias("k")).where("k is not null").distinct()
    rows = (
        ordered.join(F.broadcast(across), key == F.col("k"), "left_semi")
        .groupBy("k1", "k2", "doc").agg(F.lit(1).alias("one"))
        .groupBy("k1", "k2").agg(F.count("one").alias("docs"), F.max("doc").alias("holder"))
        .collect()
    )
    return {(r.k1, r.k2): (r.docs, r.holder) for r in rows}


def repeated_line_bitmaps(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``doc``, ``row``, ``dropped`` (lines) and ``keep`` (bitmap) of each document that loses lines;
    ``docs`` has ``doc`` (id), ``row`` (hash of the text) and ``text``."""
    checkpoint_root(docs.sparkSession)
    order = [F.col("k1"), F.col("k2"), F.col("doc").desc_nulls_last()]
    ordered = (
        long_lines(docs, min_chars)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    across = _edge_totals(ordered)

    def losers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, key, holder, known = None, None, None, False  # of the hash that the last rows belong to
        for df in frames:
            if held is not None:
                df = pd.concat([held, df], ignore_index=True)
                held = None
            if not len(df):
                continue
            k1, k2 = df["k1"].to_numpy(), df["k2"].to_numpy()
            # NULL ids sort last and count as one document below every other
            doc = df["doc"].astype("Int64").fillna(np.iinfo(np.int64).min).to_numpy(dtype=np.int64)
            starts = np.flatnonzero(np.r_[True, (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])])
            new_doc = np.r_[True, doc[1:] != doc[:-1]]
            new_doc[starts] = True
            n_docs, first = np.add.reduceat(new_doc.astype(np.int64), starts), doc[starts].copy()
            for g in (0, len(starts) - 1):
                if (hit := across.get((int(k1[starts[g]]), int(k2[starts[g]])))) is not None:
                    n_docs[g], first[g] = hit[0], np.iinfo(np.int64).min if hit[1] is None else hit[1]
            if known and key == (k1[0], k2[0]):
                n_docs[0], first[0] = min_docs, holder
            sizes = np.diff(np.r_[starts, len(df)])
            lose = np.repeat(n_docs >= min_docs, sizes) & (doc != np.repeat(first, sizes))
            key, holder, known = (k1[-1], k2[-1]), first[-1], bool(n_docs[-1] >= min_docs)
            if not known:  # fewer than min_docs documents: wait for the next rows
                held = df.iloc[starts[-1] :]
            yield df.loc[lose, ["doc", "row", "n_lines", "at"]].astype({"doc": "Int64"})

    @F.pandas_udf("binary")
    def bitmap(n_lines: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series([keep_bitmap(n, np.concatenate(list(x))) for n, x in zip(n_lines, at, strict=True)], dtype=object)

    return (
        ordered.drop("part")
        .mapInPandas(losers, "doc bigint, row bigint, n_lines int, at array<int>")
        # equal rows of the input carry the same positions
        .groupBy("doc", "row").agg(F.max("n_lines").alias("n"), F.collect_set("at").alias("at"))
        .select("doc", "row", F.size(F.flatten("at")).cast("bigint").alias("dropped"), bitmap("n", "at").alias("keep"))
    )


def drop_repeated_lines(
    docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove lines of at least ``min_chars`` characters found in at least
    ``min_docs`` documents, except from the document with the largest id.

    Returns the columns of ``docs`` with the text rewritten, ``dropped_lines``
    (how many went) and ``keep_lines`` (the bitmap of the others, NULL where
    all stay). A document that keeps no
    line has an empty text. NULL and empty texts stay as they are. Documents
    without an id count as one document below all others; rows that share an
    id keep or lose a line together. An empty table gives an empty result.
    """
    plain = docs.drop("dropped_lines", "keep_lines")
    row = F.xxhash64(plain[text])
    bitmaps = repeated_line_bitmaps(
        plain.select(plain[key].cast("bigint").alias("doc"), row.alias("row"), plain[text].alias("text")), min_chars, min_docs
    )

    @F.pandas_udf("string")
    def rewritten(texts: pd.Series, keeps: pd.Series) -> pd.Series:
        return pd.Series([None if k is None else apply_bitmap(t, k) for t, k in zip(texts, keeps, strict=True)], dtype=object)

    joined = plain.join(bitmaps, plain[key].cast("bigint").eqNullSafe(bitmaps["doc"]) & (row == bitmaps["row"]), "left")
    keep = bitmaps["keep"]
    loses = keep.isNotNull()
    # texts that lose nothing are not sent to Python
    new = F.when(loses, rewritten(F.when(loses, plain[text]), keep)).otherwise(plain[text])
    return joined.select(
        *[new.alias(c) if c == text else plain[c] for c in plain.columns],
        F.coalesce(bitmaps["dropped"], F.lit(0)).cast("bigint").alias("dropped_lines"),
        keep.alias("keep_lines"),
    )
