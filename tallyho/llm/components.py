"""Connected components of a large graph: links are joined in blocks, then in rounds of joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.sources.sinks import checkpoint_root

#: Links that one task joins by itself.
BLOCK_LINKS = 1_000_000


def stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes over the links a-b."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def joined_blocks(links: DataFrame, blocks: int) -> DataFrame:
    """Deal ``links`` into blocks and turn each block into links from every node to the
    smallest one that it reaches there."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        nodes, at = np.unique(np.r_[table["a"].to_numpy(), table["b"].to_numpy()], return_inverse=True)
        label = stars(at[: len(table)], at[len(table) :], len(nodes))
        moved = np.flatnonzero(label != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], names=["a", "b"])

    return links.repartition(blocks).mapInArrow(join, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b`` bigint) with the smallest node it reaches.

    Returns ``node`` and ``component``. Links that fit one block are joined at once.
    Otherwise each block leaves fewer links, and rounds of two steps move those to
    smaller neighbours until each component is a star around its smallest node; long
    chains shorten by a factor every round. Each round is stored in the shared
    checkpoint folder, so a lost executor costs one round at most. Links with a NULL
    end are ignored.
    """
    checkpoint_root(links.sparkSession)
    given = links.where("a <> b").select("a", "b").checkpoint()
    blocks = max(1, -(-given.count() // BLOCK_LINKS))
    down = joined_blocks(given, blocks).checkpoint()
    state = None
    while True:
        now = blocks > 1 and down.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if blocks == 1 or now == state or not now[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                down.select("b", "b").distinct()
            )
        state = now
        # larger neighbours move to the smallest one
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # then smaller neighbours, and the node itself
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        small = up.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = small.union(least).distinct().checkpoint()
