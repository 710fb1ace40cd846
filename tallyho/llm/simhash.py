"""Near-duplicate documents by SimHash, compared exactly in tiles.

Equal fingerprints are one node. Nodes are laid out in tiles by the number of
set bits in each quarter of the fingerprint. Two fingerprints that differ in r
bits have bit counts that differ by r in total at most, so a tile is compared
only with the tiles within that distance, by exclusive-or and bit counts on
whole arrays. All other pairs of tiles are skipped without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.components import connected_components, stars
from tallyho.sources.sinks import checkpoint_root

#: A task compares the fingerprints near a cell for each so many in the cell itself.
TILE_ROWS = 20_000
#: Cells of the largest array in a comparison.
BLOCK_CELLS = 4_000_000
#: Quarter bit counts are packed five bits apart; valid ones are 0 to 16.
PACK = (15, 10, 5, 0)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    A-Z count as lower case and words are split at ASCII white space. A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()  # of bytes: only ASCII changes
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    k = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[k - 1 :].tolist())]
    h, ones = np.array(hashes, dtype=">u8"), np.zeros(64, dtype=np.int64)
    for i in range(0, len(h), 1 << 16):
        part = h[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(h)).tobytes(), "big")


def tile_links(own: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Links between a tile's fingerprints and others that differ in ``radius``
    bits or fewer, reduced to one link per fingerprint and block."""
    out = [np.empty((0, 2), dtype=np.uint64)]
    step = max(1, BLOCK_CELLS // max(1, len(own)))
    for i in range(0, len(others), step):
        block = others[i : i + step]
        x, y = np.nonzero(np.bitwise_count(own[:, None] ^ block[None, :]) <= radius)
        if len(x) and (other := own[x] != block[y]).any():
            nodes, at = np.unique(np.r_[own[x[other]], block[y[other]]], return_inverse=True)
            label = stars(at[: len(at) // 2], at[len(at) // 2 :], len(nodes))
            moved = label != np.arange(len(nodes))
            out.append(np.stack([nodes[moved], nodes[label[moved]]], axis=1))
    return np.concatenate(out)


def tiles(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint (``fp``, distinct) in the cells where it must be compared.

    ``probe`` is 0 for the cell's own fingerprints and 1 for those that come from cells
    within ``radius``, its own included. A large cell is dealt into parts: each arriving
    fingerprint goes to one of them, and the cell's own, which are far fewer, to all.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fp", s).bitwiseAND(F.lit(0xFFFF))) for s in (48, 32, 16, 0)]
    cell = sum((F.shiftleft(q, p) for q, p in zip(quarters[1:], PACK[1:])), F.shiftleft(quarters[0], PACK[0]))
    placed = prints.select("fp", cell.alias("cell"))
    # Half of the neighbouring cells, so that each pair of cells meets once. A
    # count below 0 or above 16 packs to a cell that holds nothing.
    steps = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    packed = [sum(x << p if x >= 0 else -((-x) << p) for x, p in zip(d, PACK)) for d in steps]
    # at most 17**4 rows, so it can be broadcast at any size of the input
    full = F.broadcast(placed.groupBy("cell").agg(F.ceil(F.count("fp") / F.lit(TILE_ROWS)).cast("int").alias("parts")))
    own = (
        placed.join(full, "cell")
        .select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("probe"), "fp")
    )
    probes = (
        placed.select("fp", F.explode(F.array(*[F.col("cell") + F.lit(p) for p in packed])).alias("cell"))
        .join(full, "cell")
        .select("cell", F.pmod(F.xxhash64("fp"), "parts").cast("int").alias("part"), F.lit(1).alias("probe"), "fp")
    )
    return own.union(probes)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (``fp``, distinct) within ``radius`` bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, own_fp = None, np.empty(0, dtype=np.uint64)
        for batch in batches:
            cell_, part, probe = (batch.column(i).to_numpy() for i in range(3))
            fp = batch.column(3).to_numpy().view(np.uint64)
            ids = cell_.astype(np.int64) << 32 | part
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else []
            links = [np.empty((0, 2), dtype=np.uint64)]
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                split = a + int(np.searchsorted(probe[a:b], 1))
                if ids[a] != tile:
                    tile, own_fp = ids[a], fp[a:split]
                elif split > a:
                    own_fp = np.concatenate([own_fp, fp[a:split]])
                links.append(tile_links(own_fp, fp[split:b], radius))
            found = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return tiles(prints, radius).repartition("cell", "part").sortWithinPartitions("cell", "part", "probe").mapInArrow(compare, "a bigint, b bigint")


def _printed(docs: DataFrame, shingle: int, key: str, text: str) -> DataFrame:
    """``doc_id``, ``fp`` and ``digest`` of each text."""

    @F.pandas_udf("bigint")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(docs[key].alias("doc_id"), printed(docs[text]).alias("fp"), F.xxhash64(docs[text]).alias("digest"))


def _linked(prints: DataFrame, least: Column, radius: int) -> DataFrame:
    """``fp``, ``least`` of its documents, and ``group``."""
    nodes = prints.groupBy("fp").agg(least.alias("least")).checkpoint()
    groups = connected_components(near_links(nodes.select("fp"), radius))
    return nodes.join(groups, nodes["fp"] == groups["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in its group (NULL only if no row of
    the group has an id). Texts without words, NULL included, have fingerprint
    zero and are linked like any other. Repeated rows fall into one group. An
    empty table gives an empty result. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = _printed(docs, shingle, key, text).drop("digest").checkpoint()
    linked = _linked(prints, F.min("doc_id"), radius)
    smallest = linked.groupBy("group").agg(F.min("least").alias("component_id"))
    named = linked.join(smallest, "group").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, *, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One document of each group of :func:`near_duplicate_groups`: that with the
    smallest id. Of different texts with that id, and of a group without any id, one
    text stays; of equal rows one."""
    checkpoint_root(docs.sparkSession)
    prints = _printed(docs, shingle, key, text).checkpoint()
    least = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest"))
    first = _linked(prints, least, radius).groupBy("group").agg(F.min("least").alias("least"))
    first = first.select(F.col("least.doc_id").alias("_first"), F.col("least.digest").alias("_digest"))
    same = docs[key].eqNullSafe(first["_first"]) & (F.xxhash64(docs[text]) == first["_digest"])
    return docs.join(first, same, "left_semi").dropDuplicates([key, text])
