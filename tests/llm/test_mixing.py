from collections import defaultdict

import pytest

from tallyho.llm import mixing

DOCS = "doc_id bigint, text string, source string"


def targets_by_rounds(sizes, weights, share, passes):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(w[s] for s in open_)
        full = {s for s in open_ if left * w[s] / total > passes * sizes[s]}
        if not full:
            return out | {s: left * w[s] / total for s in open_}
        for s in full:
            out[s] = passes * sizes[s]
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def rows(spark):
    docs = [(i, " ".join(["w"] * (1 + i % 7)), "hot" if i % 3 else f"s{i % 5}") for i in range(600)]
    docs += [(900, None, "s1"), (901, "", None), (902, "a\tb c d", None), (None, "no id here", "s2"), (903, "x " * 400, "s3")]
    return spark.createDataFrame(docs, DOCS)


def test_targets_match_repeated_sharing_and_taken_words_come_near(spark):
    out = mixing.mix_sources(rows(spark)).collect()
    assert len(out) == 605
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size
    expected = targets_by_rounds(sizes, (3, 1, 2), 1.5, 2.0)
    for s, want in expected.items():
        largest = max(r.size for r in out if r.source == s)
        assert target[s] == pytest.approx(want)
        assert abs(taken[s] - want) <= largest
    assert next(r.size for r in out if r.doc_id == 902) == 3  # a no-break space splits no word


def test_same_mix_each_run_and_nested_in_a_larger_one(spark):
    docs = rows(spark)
    a, b = ({r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()} for _ in range(2))
    assert a == b
    small = {r.doc_id: r.copies for r in mixing.mix_sources(docs, share=0.5).collect()}
    assert all(small[d] <= 2 for d in small)


def test_take_mix_keeps_columns_and_counts(spark):
    docs = rows(spark).selectExpr("*", "'x' as size", "1 as mix_copies")
    mixed = mixing.take_mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "size", "mix_copies"]
    copies = {(r.doc_id, r.source): r.copies for r in mixing.mix_sources(docs).collect()}
    assert {(r.doc_id, r.source): r.mix_copies for r in mixed.collect()} == {k: v for k, v in copies.items() if v}


def test_empty_table_and_sources_without_words(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).collect() == []
    out = mixing.mix_sources(spark.createDataFrame([(1, None, "a"), (1, None, "a")], DOCS)).collect()
    assert [(r.size, r.target, r.taken) for r in out] == [(0, 0.0, 0)] * 2
