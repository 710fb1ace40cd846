"""Similar documents against a plain loop over all pairs of made-up texts."""

import random

import numpy as np
import pytest

from tallyho.llm import sketches
from tallyho.llm.sketches import registers, shingle_set, similar_documents


def plain_set(text):
    words = (text or "").encode().lower().split()
    k = min(5, len(words))
    return {b" ".join(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()


def plain_groups(rows, percent=85):
    sets = [(i, plain_set(t)) for i, t in rows]
    label = [*range(len(sets))]
    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if a and b and label[x] != label[y] and 100 * len(a & b) >= percent * len(a | b):
                label = [label[y] if v == label[x] else v for v in label]
    least = {}
    for (i, _), v in zip(sets, label):
        least[v] = min(least.get(v, i), i)
    return sorted((i, len(s), least[v], i == least[v]) for (i, s), v in zip(sets, label))


def made_up_texts(seed=3, families=25, copies=12):
    """Texts of made-up words with edited copies; many similarities lie close to the threshold."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(families):
        base = draw.choices(vocabulary, k=draw.choice([3, 6, 20, 60, 200, 700]))
        for _ in range(copies):
            words = [w if draw.random() > draw.choice([0, 0.005, 0.015, 0.03]) else draw.choice(vocabulary) for w in base]
            rows.append(" ".join(words))
    rows += [rows[0].upper(), rows[5] + "\n", None, "", " \t\n", None, "É é", "é É", "word " * 40_000, "word " * 50]
    draw.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("texts, shingles", [(sketches.TILE_TEXTS, sketches.TILE_SHINGLES), (3, 700)])
def test_matches_all_pairs(spark, monkeypatch, texts, shingles):
    monkeypatch.setattr(sketches, "TILE_TEXTS", texts)  # the second values cut groups into many cells
    monkeypatch.setattr(sketches, "TILE_SHINGLES", shingles)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, n int, cell string").repartition(6)
    want = plain_groups(rows)
    assert 30 < sum(r[3] for r in want) < 200
    assert sorted(map(tuple, similar_documents(docs).collect())) == want


def test_sketches_merge_and_agree_like_their_sets():
    words = [f"a{i}".encode() for i in range(6000)]
    a, b = shingle_set(words[:4500], 1), shingle_set(words[1500:], 1)
    assert (np.maximum(registers(a), registers(b)) == registers(np.union1d(a, b))).all()
    assert abs((registers(a) == registers(b)).mean() - 0.5) < 0.15


def test_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "one two"), (None, "one two"), (None, None), (4, "one  TWO"), (4, "one two"), (7, "three")]
    got = similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (0, 1, 4, False), (0, 1, 4, False), (4, 1, 4, True), (4, 1, 4, True), (7, 1, 7, True)
    ]
