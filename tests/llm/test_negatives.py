"""Hard negatives against a plain loop over made-up vectors."""

import math

import numpy as np
import pytest

from tallyho.llm import negatives
from tallyho.llm.negatives import bit_planes, hard_negatives, scores

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def plain_negatives(rows, every=4):
    known = {}
    for i, v, label, *_ in rows:
        if i is None or v is None or label is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        item = (label, [math.floor(256 * float(np.float32(x))) for x in v])
        known[i] = min(known.get(i, item), item)

    def score(a, b):
        return sum(x * y for x, y in zip(known[a][1], known[b][1]))

    out = []
    for a in sorted(i for i in known if i % every == 0):
        ranked = sorted((-score(a, b), b) for b in known if b != a)
        same = [(-s, b) for s, b in ranked if known[b][0] == known[a][0]][:5]
        for p, b in same:
            fits = [(-s, c) for s, c in ranked if known[c][0] != known[a][0] and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, b, n, c, p, s) for n, (s, c) in enumerate(fits, 1)]
    return sorted(out)


def made_up_rows(seed=5, n=300, dims=11):
    random = np.random.default_rng(seed)
    centre = random.normal(size=dims) / 4
    rows = [(i, [float(x) for x in centre + random.normal(size=dims) / 5], int(random.choice([1, 1, 2, 7])), "x") for i in range(n)]
    # copies, an id with several rows, and rows that take no part
    rows += [(n + i, rows[8][1], 1 + i % 2, "x") for i in range(30)] + [(12, rows[3][1], 1, "x"), rows[20]]
    rows += [(8, [x + 1e-4 for x in rows[8][1]], rows[8][2], "x")]
    rows += [(400, None, 1, "x"), (404, rows[0][1], None, "x"), (408, [float("nan")] * dims, 1, "x"), (None, rows[0][1], 1, "x")]
    return [*rows, (412, [None, *rows[0][1][1:]], 1, "x"), (416, rows[0][1][:5], 1, "x"), (420, [], 2, "x"), (424, [0.0] * dims, 9, "x")]


@pytest.mark.parametrize("cells", [negatives.TILE_CELLS, 50])
def test_matches_a_plain_loop(spark, monkeypatch, cells):
    monkeypatch.setattr(negatives, "TILE_CELLS", cells * 11)  # the second value makes many tiles
    rows = made_up_rows()
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), every=4)
    want = plain_negatives(rows)
    assert len(want) > 300 and sorted(map(tuple, found.collect())) == want


def test_lookups_give_exact_inner_products():
    random = np.random.default_rng(1)
    for top in (1, 2, 200, 1 << 27):
        a, b = random.integers(-top, top + 1, (7, 13)), random.integers(-top, top, (50, 13))
        assert (scores(a, bit_planes(b)) == b @ a.T).all()


def test_odd_tables(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = [(50, [0.5], 1, None), (1, [1.0], 2, None)]  # an anchor without positives
    assert hard_negatives(spark.createDataFrame(alone, SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        hard_negatives(spark.createDataFrame([(50, [1e30], 1, None)], SCHEMA))
