"""Hard negatives for contrastive training, from exact scores by table lookup.

Vectors become whole numbers. For each group of eight dimensions an anchor gets a
table with the sums of all subsets of its eight components. A candidate's vector is
kept as bit planes: for each binary digit, the bits of eight dimensions make one
byte. That byte is the index into the anchor's table, so a score needs one lookup
and one shifted addition per byte and no multiplication, and it is exact.

Candidates are dealt into tiles of bounded size and stay there; the anchors, a small
part of the rows, are copied to every tile. Each tile returns its best few rows per
anchor, and the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.sources.sinks import checkpoint_root

#: Vector components that a tile holds, at most about.
TILE_CELLS = 16_000_000
#: Scores computed at once.
BLOCK_CELLS = 4_000_000
#: All bytes as rows of bits: the subsets of eight dimensions.
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    out = np.zeros((len(vectors), dims), dtype=np.int64)
    out[np.arange(dims) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes of eight dimensions each, by plane, group and vector. The first plane is the sign's."""
    largest = max(abs(int(vectors.min(initial=0)) + 1), int(vectors.max(initial=0)))
    digits = range(largest.bit_length(), -1, -1)
    return np.stack([np.packbits((vectors >> d & 1).astype(np.uint8), axis=1).T for d in digits])


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of each candidate (row) with each anchor (column)."""
    n, dims = anchors.shape
    padded = np.zeros((n, planes.shape[1] * 8), dtype=np.int64)
    padded[:, :dims] = anchors
    bound = int(np.abs(padded).sum(axis=1).max(initial=0)) << len(planes)
    kind = np.int32 if bound < 1 << 31 else np.int64
    tables = [(SUBSETS @ padded[:, g : g + 8].T).astype(kind) for g in range(0, padded.shape[1], 8)]
    total = np.zeros((planes.shape[2], n), dtype=kind)
    for digit, plane in enumerate(planes):
        total <<= 1
        for table, index in zip(tables, plane):
            total += table[index]
        if digit == 0:  # the sign's plane counts as negative
            np.negative(total, out=total)
    return total


def highest(values: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest values, highest first, ties by position."""
    at = np.arange(len(values))
    if len(values) > k:
        at = np.flatnonzero(values >= np.partition(values, -k)[-k])
    return at[np.argsort(-values[at].astype(np.int64), kind="stable")][:k]


class Tile:
    """Candidates by label, then id, as bit planes."""

    def __init__(self, rows: pa.Table, dims: int):
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = matrix(rows["vector"].combine_chunks(), dims)
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0]] if len(order) else order  # one row for each id
        order = order[np.lexsort((ids[order], labels[order]))]
        self.ids, self.labels, self.planes = ids[order], labels[order], bit_planes(vectors[order])

    def blocks(self, anchors: np.ndarray, part: slice) -> Iterator[tuple[int, np.ndarray]]:
        """Each anchor's number and its scores with the candidates in ``part``."""
        planes = self.planes[:, :, part]
        step = min(256, max(1, BLOCK_CELLS // max(1, planes.shape[2])))
        for i in range(0, len(anchors), step):
            yield from enumerate(np.ascontiguousarray(scores(anchors[i : i + step], planes).T), i)

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, (label, label + 1)).tolist())


def _in_tiles(candidates: DataFrame, anchors: DataFrame, parts: int, compare, dims: int, out: str) -> DataFrame:
    """``compare(tile, anchors)`` for every tile and batch of anchors; it returns columns of ``out``.
    Both tables have ``id``, ``label``, ``vector`` and ``wanted``."""
    columns = ["tile", "probe", "id", "label", "vector", "wanted"]
    own = candidates.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("probe", F.lit(0))
    copies = anchors.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("probe", F.lit(1))
    names = [c.split()[0] for c in out.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tile = [], None
        for batch in batches:
            split = int(np.searchsorted(batch.column("probe").to_numpy(), 1))
            if split:
                held.append(batch.slice(0, split))
            if split < batch.num_rows and held:
                tile = tile or Tile(pa.Table.from_batches(held), dims)
                found = compare(tile, batch.slice(split))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names), names=names)

    dealt = own.select(columns).union(copies.select(columns)).repartitionById(parts, F.col("tile"))
    return dealt.sortWithinPartitions("probe").mapInArrow(run, out)


def hard_negatives(
    vectors: DataFrame, *, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For rows whose id is divisible by ``every`` (anchors), rows of other labels that
    score nearly as high as a row of the same label.

    Components are multiplied by ``scale`` and rounded down, and scores are inner
    products. An anchor's positives are the ``positives`` other rows of its label with
    the highest scores. For each, the ``negatives`` highest rows of other labels are
    returned whose score is between ``low`` and ``high`` percent of the positive's.
    Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; a positive without
    negatives has no row.

    Rows with a NULL id, label or vector, or a component that is NULL or not finite, take
    no part. Short vectors are filled up with zeros. Of rows with one id, that with the
    smallest label counts, then that with the smallest vector. An empty table gives an
    empty result, other columns are ignored, and vectors whose scores might exceed 64
    bits raise an error.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    wanted = "array<struct<score:bigint,id:bigint>>"
    known = vectors.select(
        vectors[key].cast("bigint").alias("id"), vectors[label].cast("bigint").alias("label"),
        vectors[vector].cast("array<double>").alias("vector"), F.lit(None).cast(wanted).alias("wanted"),
    ).where("id is not null and label is not null and vector is not null").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    ).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    size = known.agg(F.count("id"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    n, dims, largest = size[0], max(1, size[1] or 0), (size[2] or 0) + 1
    if 4 * dims * largest * largest >= 1 << 63:
        raise ValueError(f"scores of vectors with components up to {largest / scale:g} may exceed 64 bits")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n * dims // TILE_CELLS))
    chosen = known.where(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = chosen.select("id", "row.label", "row.vector", F.lit(None).cast(wanted).alias("wanted"))

    def near(tile: Tile, batch: pa.RecordBatch) -> Iterator[tuple]:
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        numbers = matrix(batch.column("vector"), dims)
        for value in np.unique(labels):
            part, mine = tile.same_label(value), np.flatnonzero(labels == value)
            others = tile.ids[part]
            for i, row in tile.blocks(numbers[mine], part):
                anchor = ids[mine[i]]
                best = highest(row, positives + 1)
                best = best[others[best] != anchor][:positives]
                yield from ((anchor, others[at], row[at]) for at in best)

    best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "positive_id")
    found = _in_tiles(known, anchors, parts, near, dims, "anchor_id bigint, positive_id bigint, score bigint")
    top = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    listed = top.groupBy("anchor_id").agg(F.collect_list(F.struct("score", F.col("positive_id").alias("id"))).alias("wanted"))
    asking = anchors.drop("wanted").join(listed, F.col("id") == F.col("anchor_id")).drop("anchor_id").checkpoint()

    def hard(tile: Tile, batch: pa.RecordBatch) -> Iterator[tuple]:
        ids, labels = batch.column("id").to_pylist(), batch.column("label").to_pylist()
        asked = batch.column("wanted").to_pylist()
        for i, row in tile.blocks(matrix(batch.column("vector"), dims), slice(None)):
            other = np.ones(len(row), dtype=bool)
            other[tile.same_label(labels[i])] = False
            # only scores that fit some positive
            tops = [p["score"] for p in asked[i]]
            at = np.flatnonzero(other & (100 * row.astype(np.int64) >= low * min(tops)) & (100 * row.astype(np.int64) <= high * max(tops)))
            at = at[np.argsort(tile.ids[at], kind="stable")]
            hundredfold = 100 * row[at].astype(np.int64)
            for p in asked[i]:
                fits = at[(hundredfold >= low * p["score"]) & (hundredfold <= high * p["score"])]
                yield from ((ids[i], p["id"], p["score"], tile.ids[x], row[x]) for x in fits[highest(row[fits], negatives)])

    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    out = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    ranked = _in_tiles(known, asking, parts, hard, dims, out).withColumn("rank", F.row_number().over(place))
    return ranked.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
