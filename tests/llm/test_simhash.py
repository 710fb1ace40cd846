import random

import brute
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tallyho.llm import simhash
from tallyho.llm import components
from tallyho.llm.components import connected_components

DOCS = "doc_id bigint, text string"


@given(st.one_of(st.none(), st.text(max_size=60), st.text("aAbÉ \n ", max_size=60)))
def test_fingerprint_matches_plain_version(text):
    assert simhash.fingerprint(text) == brute.simhash(text)


def test_groups_match_plain_version(spark):
    r = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    docs = []
    for i in range(60):
        base = r.choices(words, k=r.choice((0, 1, 2, 120, 200)))
        for _ in range(r.choice((1, 1, 3, 6))):
            copy = [r.choice(words) if r.random() < 0.004 else w for w in base]
            docs.append((len(docs) * 3, " ".join(copy)))
    docs += [(5, None), (None, None), (7, docs[40][1]), (7, docs[40][1])]
    got = simhash.near_duplicate_groups(spark.createDataFrame(docs, DOCS).selectExpr("*", "1 as fp")).collect()
    prints = [brute.simhash(t) for _, t in docs]
    label = brute.groups(prints, 3)
    least = {}
    for (d, _), g in zip(docs, label):
        if d is not None:
            least[g] = min(d, least.get(g, d))
    expected = sorted((str(d), f"{p:016x}", least[g]) for (d, _), p, g in zip(docs, prints, label))
    assert sorted((str(x.doc_id), x.fingerprint, x.component_id) for x in got) == expected
    assert len(set(label)) < len(docs) - 20


@pytest.mark.parametrize("rows", [simhash.TILE_ROWS, 1])
def test_links_at_the_radius_across_tiles(spark, monkeypatch, rows):
    """Chains of fingerprints that differ in exactly three bits, and pairs that differ in four."""
    monkeypatch.setattr(simhash, "TILE_ROWS", rows)
    r = random.Random(3)
    prints, chains = [], []
    for _ in range(40):
        x = r.getrandbits(64)
        chain = [x]
        for _ in range(5):
            for b in r.sample(range(64), 3):
                x ^= 1 << b
            chain.append(x)
        chains.append(chain)
        prints += chain
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fp bigint").distinct(), 3)
    got = {r.node % (1 << 64): r.component for r in connected_components(links).collect()}
    for chain in chains:
        assert len({got[x] for x in chain}) == 1
    assert len(set(got.values())) == 40


def test_a_fingerprint_arrives_once_in_each_neighbouring_cell(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 2)
    near = [(sum(1 << b for b in bits),) for bits in ([0], [1], [2], [3], [4], [16], [17], [0, 1], [5, 6])]
    dealt = simhash.tiles(spark.createDataFrame(near, "fp bigint"), 3)
    arrived = [(r.fp, r.cell) for r in dealt.where("probe = 1").collect()]
    assert len(arrived) == len(set(arrived)) > len(near)
    assert dealt.where("probe = 0").groupBy("fp").count().agg({"count": "max"}).first()[0] == 3  # five of one cell, two in a part


@pytest.mark.parametrize("block", [components.BLOCK_LINKS, 40])
def test_components_of_a_long_chain_and_a_hub(spark, monkeypatch, block):
    monkeypatch.setattr(components, "BLOCK_LINKS", block)
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 700)] + [(3, 3), (900, None)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(500, 700), 500)}


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_one_document_stays_of_groups_without_ids_and_with_shared_ids(spark):
    a, b, c = ("".join(f"{w}{i} " for i in range(60)) for w in ("red", "sea", "oak"))
    # a text in upper case has the same words, so it is a near copy
    rows = [(None, a), (None, a.upper()), (None, b), (2, b.upper()), (3, c), (3, c.upper()), (3, c)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as _first", "2 as _digest")
    kept = simhash.keep_one_per_group(docs).collect()
    assert sorted((str(x.doc_id), x.text.lower()) for x in kept) == [("2", b), ("3", c), ("None", a)]
