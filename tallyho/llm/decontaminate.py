"""Find benchmark items inside documents, small edits included.

An item may differ from a passage in a share of its characters: its error
budget. Cut into one piece more than that budget, at least one piece must
appear unchanged. One automaton finds the pieces of all items in a single pass
over a text, and only the stretch around a hit is compared with the item, by
Myers' bit-parallel edit distance. Short items must begin and end with whole words.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.sources.sinks import checkpoint_root

#: Characters of benchmark text sent to the executors at once. More items are searched in further passes over the documents.
ROUND_CHARS = 16_000_000
HITS = "array<struct<item_id: bigint, distance: int>>"


def normal(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def search_distance(pattern: dict[str, int], m: int, text: str) -> int:
    """Least edit distance between an item and any passage of ``text``.

    ``pattern`` maps each character to the bits of its positions in the item of
    length ``m``.
    """
    mask, high = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = mask, 0, m, m
    for c in text:
        eq = pattern.get(c, 0)
        across = (((eq & up) + up) ^ up) | eq
        eq |= down
        plus, minus = down | ~(across | up) & mask, up & across
        if plus & high:
            score += 1
        elif minus & high:
            score -= 1
            best = min(best, score)
        plus, minus = plus << 1 & mask, minus << 1 & mask
        up, down = minus | ~(eq | plus) & mask, plus & eq
    return best


def inside_word(text: str, at: int) -> bool:
    """Whether a word runs on across ``at``. From U+2E80 on, scripts mostly write words without blanks."""
    return 0 < at < len(text) and all(c.isalnum() and c < "\u2e80" for c in text[at - 1 : at + 1])


def edit_distance(a: str, b: str) -> int:
    """Edits between two short texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def whole_words_distance(item: str, budget: int, text: str, start: int) -> int:
    """Least distance between an item and whole words of ``text`` that begin near ``start``."""
    best = budget + 1
    for a in range(max(0, start - budget), start + budget + 1):
        for b in range(a + len(item) - budget, a + len(item) + budget + 1):
            if a < b <= len(text) and not inside_word(text, a) and not inside_word(text, b):
                best = min(best, edit_distance(item, text[a:b]))
    return best


class ItemIndex:
    """Benchmark items cut into pieces, searchable in one pass. Those shorter than
    ``min_chars`` must begin and end with whole words."""

    def __init__(self, items: Sequence[tuple[int | None, str]], error_rate: float, min_chars: int):
        self.min_chars = min_chars
        self.items, pieces = [], {}
        for item_id, text in items:
            m, budget = len(text), int(len(text) * error_rate)
            bits: dict[str, int] = {}
            for i, c in enumerate(text):
                bits[c] = bits.get(c, 0) | 1 << i
            for i in range(budget + 1):
                a, b = i * m // (budget + 1), (i + 1) * m // (budget + 1)
                pieces.setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append((item_id, text, budget, bits))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int | None, int]]:
        """Items found in a text, each with its least edit distance."""
        if not text or not self.items:
            return []
        text, stretches, short = normal(text), {}, {}
        for end, where in self.automaton.iter(text):
            for k, offset in where:
                _, item, budget, _ = self.items[k]
                if len(item) < self.min_chars:
                    if short.get(k, 1):
                        distance = whole_words_distance(item, budget, text, end + 1 - offset)
                        if distance <= budget:
                            short[k] = min(distance, short.get(k, distance))
                    continue
                a = max(0, end + 1 - offset - budget)
                b = end + 1 - offset + len(item) + budget
                own = stretches.setdefault(k, [])
                if own and a <= own[-1][1] and a >= own[-1][0]:  # overlapping stretches are compared as one
                    own[-1][1] = max(b, own[-1][1])
                else:
                    own.append([a, b])
        found = [(self.items[k][0], distance) for k, distance in short.items()]
        for k, own in stretches.items():
            item_id, item, budget, bits = self.items[k]
            parts = [text[a:b] for a, b in own]
            best = 0 if any(item in x for x in parts) else min(search_distance(bits, len(item), x) for x in parts)
            if best <= budget:
                found.append((item_id, best))
        return found


_BUILT: dict[tuple[str, float, int], ItemIndex] = {}


def _index(shared: Broadcast, error_rate: float, min_chars: int) -> ItemIndex:
    """Each Python worker builds an index once, and keeps the latest."""
    name, items = shared.value
    key = (name, error_rate, min_chars)
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = ItemIndex(items, error_rate, min_chars)
    return _BUILT[key]


def _search(shared: Broadcast, error_rate: float, min_chars: int) -> Callable[[Column], Column]:
    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.Series:
        index = _index(shared, error_rate, min_chars)
        return pd.Series([[{"item_id": k, "distance": d} for k, d in index.find(t)] for t in texts], dtype=object)

    return search


def _searches(benchmark: DataFrame, error_rate: float = 0.06, min_chars: int = 32) -> Iterator[tuple[Callable[[Column], Column], bool]]:
    """Searches of a text for a part of the items each, and whether there are several.

    Of several, only one part is in memory at a time: what a search finds must be
    stored before the next is taken.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    rounds = -(-chars // ROUND_CHARS) or 1
    for i in range(rounds):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == i).collect()
        part = [(r.item_id, t) for r in rows if (t := normal(r.text))]
        shared = benchmark.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, part))
        del rows, part
        yield _search(shared, error_rate, min_chars), rounds > 1
        shared.destroy()


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``
    and ``distance`` (edits between the item and the nearest passage).

    ``benchmark`` has ``item_id`` and ``text``. An item may differ in a share of
    ``error_rate`` of its characters (0.06). Items shorter than ``min_chars``
    characters (32), in single spaces, must also begin and end with whole words.
    NULL and blank items are left out. A NULL or empty text holds no item. Equal
    items are each reported. Documents without a leak have no row. Repeated
    documents are each reported.
    """
    stored = []
    for search, several in _searches(benchmark, **options):
        hits = docs.select("doc_id", F.explode(search(docs["text"])).alias("hit")).select("doc_id", "hit.item_id", "hit.distance")
        if not several:
            return hits
        checkpoint_root(docs.sparkSession)
        stored.append(hits.checkpoint())
    return reduce(DataFrame.union, stored)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, all columns as they are. Options
    and odd cases as in :func:`find_leaks`."""
    stored = []
    for search, several in _searches(benchmark, **options):
        if not several:
            return docs.where(F.size(search(docs["text"])) == 0)
        checkpoint_root(docs.sparkSession)
        leaking = docs.where(F.size(search(docs["text"])) > 0)
        stored.append(leaking.select(F.sha2("text", 256).alias("_leaking")).distinct().checkpoint())
    found = reduce(DataFrame.union, stored)
    return docs.join(found, F.sha2(docs["text"], 256) == found["_leaking"], "left_anti")
