"""Near-duplicate documents by the similarity of their word shingles, found with set sketches.

A sketch has many registers. Each keeps the smallest of the set's hash values under
its own hash function, on an exponential scale and truncated at both ends, so it
fits two bytes. The sketch of a union is the larger register in each place, and
similar sets agree in most registers.

Documents that agree in a whole band of registers are compared by all registers:
the likelihood of how many are larger, smaller and equal, given both set sizes, tells
whether the similarity may reach the threshold. Texts connected in this way form
families. Within a family the full sets are compared, which confirms every link.

Both comparisons look for connections, not for pairs: what is connected already isn't
compared again, so a group of copies costs little more than its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.components import connected_components
from tallyho.sources.sinks import checkpoint_root

#: Registers per band and bands. Two sets with a similarity of 0.85 share no band once in 4 million pairs.
ROWS, BANDS = 6, 32
#: Base of the registers' scale, rate of the hash values and largest register.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
#: Standard errors by which an estimate may fall short before a pair is ruled out.
MARGIN = 4.5
#: Texts of a band, and shingles of a family, that are compared in one piece.
TILE_TEXTS, TILE_SHINGLES = 4_000, 400_000

_ODD = np.random.default_rng(12).integers(0, 1 << 63, ROWS * BANDS + 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES, _FUNCTIONS = _ODD[-16:], _ODD[:-16]


def shingle_set(words: list[bytes], shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``shingle`` words; fewer words are one run."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = np.array([*map(xxhash.xxh3_64_intdigest, words)], dtype=np.uint64)
    k = min(shingle, len(h))
    total = np.full(len(h) - k + 1, k, dtype=np.uint64)
    for i in range(k):
        mixed = h[i : len(h) - k + 1 + i] * _PLACES[i % 16] + np.uint64(i)
        total += (mixed ^ (mixed >> np.uint64(29))) * _PLACES[(i + 1) % 16]
    return np.unique((total ^ (total >> np.uint64(32))) * _PLACES[0])


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set."""
    least = np.full(ROWS * BANDS, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 1024):
        np.minimum(least, (hashes[i : i + 1024, None] * _FUNCTIONS).min(axis=0), out=least)
    # uniform hash values become exponential ones
    value = -np.log1p(-np.minimum((least + 0.5) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(value) / math.log(BASE)), 0, TOP).astype(np.uint16)


def may_reach(larger: np.ndarray, smaller: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the likeliest similarity of two sets with ``a`` and ``b`` elements is at
    least ``similarity``, where so many registers of the first are larger and smaller.

    The likelihood has one peak, so its slope at ``similarity`` tells the side.
    """
    u, v, step = a / (a + b), b / (a + b), (BASE - 1) / BASE

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:  # that a register is larger, and its slope
        x = np.maximum(x, 1e-9)
        return -np.log1p(-x * step) / math.log(BASE), step / (1 - x * step) / math.log(BASE)

    (p, dp), (q, dq) = chance(u - v * similarity), chance(v - u * similarity)
    equal = ROWS * BANDS - larger - smaller
    return equal * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-9) >= larger * v * dp / p + smaller * u * dq / q


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a`` and ``b``; a label is a row of its group."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def likely_links(cell: np.ndarray, sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """A label per row that connects the rows of each cell that may be similar.
    Rows of a cell are neighbours; they are compared at growing distance."""
    least = percent / 100 - MARGIN * math.sqrt(percent / 100 * (1 - percent / 100) / sketches.shape[1])
    label = np.arange(len(cell))
    for k in range(1, len(cell)):
        x = np.flatnonzero(cell[k:] == cell[:-k])
        if not len(x):
            break
        x = x[label[x] != label[x + k]]
        a, b = sizes[x], sizes[x + k]
        x = x[100 * np.minimum(a, b) >= percent * np.maximum(a, b)]
        for part in np.array_split(x, len(x) // 10_000 + 1):
            a, b = sketches[part], sketches[part + k]
            near = may_reach((a > b).sum(axis=1), (a < b).sum(axis=1), sizes[part], sizes[part + k], least)
            label = _merge(label, part[near], part[near] + k)
    return label


def confirmed_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set that connects sets with a similarity of ``percent`` or more."""
    n, sizes = len(sets), np.array([*map(len, sets)])
    label, member = np.arange(n), np.repeat(np.arange(n), sizes)
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    member, hashes = member[order], hashes[order]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    # for each element, how many sets further on hold it too
    ends = np.searchsorted(hashes, hashes, side="right")[place]
    place += 1
    at = np.r_[0, np.cumsum(sizes)]
    for i in range(n - 1):
        start, more = place[at[i] : at[i + 1]], ends[at[i] : at[i + 1]] - place[at[i] : at[i + 1]]
        runs = np.repeat(start - np.r_[0, np.cumsum(more)[:-1]], more) + np.arange(more.sum())
        common = np.bincount(member[runs], minlength=n)
        linked = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes - common))
        linked = linked[(linked > i) & (sizes[linked] > 0)]
        label = _merge(label, np.full(len(linked), i), linked)
    return label


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``cell``, in tables that hold each cell whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        start = int(np.searchsorted(cell, cell[-1]))
        if start or (held and held[-1].column("cell")[-1].as_py() != cell[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks()
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _connect(rows: DataFrame, group: str, parts: Column, connect: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` between nodes of one group; ``connect`` labels the rows of whole cells.

    A group is one cell. A larger one is dealt into ``parts``, and every two parts
    make a cell, so all of its rows meet and none of the cells is large.
    """
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda q: q != F.col("part"))
    cells = F.when(F.col("parts") <= 1, F.array(F.xxhash64(group))).otherwise(
        F.transform(others, lambda q: F.xxhash64(group, F.least("part", q), F.greatest("part", q)))
    )
    dealt = rows.withColumn("parts", parts.cast("bigint")).withColumn("part", part).withColumn("cell", F.explode(cells))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            node, label = table["node"].to_numpy(), connect(table)
            moved = np.flatnonzero(node != node[label])
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[label[moved]])], names=["a", "b"])

    return dealt.drop("parts", "part", group).repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a bigint, b bigint")


def similar_documents(
    docs: DataFrame, *, shingle: int = 5, percent: int = 85, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs have a Jaccard similarity of
    at least ``percent`` / 100, directly or in steps.

    A-Z count as lower case and words are split at ASCII white space. A text with fewer
    words is one run; without words, or NULL, it has an empty set and is linked with
    nothing. Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id of its group; NULL only if no row of the group has an
    id) and ``kept``, whether the row has that id. Repeated rows fall into one group. An
    empty table gives an empty result. Other columns are ignored.

    Texts are told apart by 64-bit hashes of their words. Within a family of similar texts,
    work grows with the square of the number of different texts.
    """
    checkpoint_root(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, sketches = [], [], []
            for value in batch.column(2).to_pylist():
                words = (value or "").encode().lower().split()  # of bytes: only ASCII changes
                found = shingle_set(words, shingle)
                nodes.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
                sizes.append(len(found))
                sketches.append(registers(found).tobytes() if words else None)
            columns = [batch.column(0), batch.column(1), np.array(nodes, np.uint64).view(np.int64), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["doc_id", "row", "node", "n", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    row = F.xxhash64(docs[key], docs[text])
    prints = docs.select(docs[key].alias("doc_id"), row.alias("row"), docs[text].alias("text")).mapInArrow(
        sketch, f"doc_id {kind}, row bigint, node bigint, n bigint, sketch binary"
    ).checkpoint()
    nodes = prints.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.min("row").alias("row"), F.max("n").alias("n"), F.first("sketch").alias("sketch")
    ).checkpoint()

    # texts that share a band
    width = 2 * ROWS
    keys = [F.xxhash64(F.lit(i), F.substring("sketch", 1 + width * i, width)) for i in range(BANDS)]
    bands = nodes.select("node", F.explode(F.array(*keys)).alias("band"))
    shared = bands.groupBy("band").agg(F.count("node").alias("texts")).where("texts > 1")
    meeting = bands.join(shared, "band").join(nodes.select("node", "n", "sketch"), "node")

    def likely(table: pa.Table) -> np.ndarray:
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint16).reshape(-1, ROWS * BANDS)
        return likely_links(table["cell"].to_numpy(), sketches, table["n"].to_numpy(), percent)

    families = connected_components(_connect(meeting, "band", F.ceil(F.col("texts") / TILE_TEXTS), likely))

    # full sets of each family
    members = families.join(nodes.select("node", "row", "n"), "node")
    weights = members.groupBy("component").agg(F.sum("n").alias("weight"))
    asked = members.join(weights, "component").select("component", "weight", "node", F.col("row").alias("asked"))
    texts = docs.select(docs[text].alias("text"), row.alias("row")).join(asked, F.col("row") == F.col("asked")).drop("row", "asked")

    def confirmed(table: pa.Table) -> np.ndarray:
        cell = table["cell"].to_numpy()
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        sets = [shingle_set(t.encode().lower().split(), shingle) for t in table["text"].to_pylist()]
        return np.concatenate([a + confirmed_links(sets[a:b], percent) for a, b in zip(starts, [*starts[1:], len(cell)])])

    groups = connected_components(_connect(texts, "component", F.ceil(F.col("weight") / TILE_SHINGLES), confirmed))

    named = nodes.select("node", "least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least").alias("smallest"))
    found = named.join(smallest, "component").select("node", "smallest")
    linked = prints.where("n > 0").join(found, "node").select("doc_id", "n", "smallest")
    alone = prints.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("smallest"))
    return linked.union(alone).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("smallest").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("smallest")).alias("kept")
    )
