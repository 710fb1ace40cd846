import random

from brute import passage_distance
from tallyho.llm import decontaminate as d

ITEMS = "item_id bigint, text string"


def test_distance_matches_the_full_table():
    r = random.Random(4)
    for _ in range(200):
        item, text = ("".join(r.choices("abc ", k=r.randint(1, n))) for n in (70, 90))
        bits = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in item}
        assert d.search_distance(bits, len(item), text) == passage_distance(item, text)


def test_finds_every_passage_within_the_budget(spark):
    r = random.Random(5)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(300)]
    items = [(i, " ".join(r.choices(words, k=r.randint(9, 30)))) for i in range(20)]
    docs = []
    for i in range(120):
        text = list(r.choice(items)[1]) if i % 2 else []
        for _ in range(r.randint(0, 12)):
            if text:
                text[r.randrange(len(text))] = r.choice(["", "z", "q q"])
        docs.append((i, " ".join(r.choices(words, k=20)) + "\n" + "".join(text).upper() + "  " + " ".join(r.choices(words, k=9))))
    got = {(x.doc_id, x.item_id): x.distance for x in d.find_leaks(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, ITEMS)).collect()}
    expected = {}
    for k, t in docs:
        for i, item in items:
            if (n := passage_distance(item, d.normal(t))) <= int(len(item) * 0.06):
                expected[k, i] = n
    assert got == expected and len(expected) > 10


def test_odd_rows_and_empty_tables(spark):
    item = "thirty-two characters are enough to tell a leak from chance"
    items = spark.createDataFrame([(1, item), (1, item), (None, f"{item} too"), (2, None), (3, ""), (4, "short")], ITEMS)
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, f"so {item} too", 0), (4, "short", 0)], "doc_id bigint, text string, item_id int")
    assert sorted((r.doc_id, str(r.item_id), r.distance) for r in d.find_leaks(docs, items).collect()) == [(3, "1", 0), (3, "1", 0), (3, "None", 0), (4, "4", 0)]
    assert [r.doc_id for r in d.drop_leaking(docs, items).orderBy("doc_id").collect()] == [1, 2]
    assert d.find_leaks(docs, items.limit(0)).count() == 0
    assert d.drop_leaking(docs, items.limit(0)).count() == 4
    assert d.find_leaks(docs.limit(0), items).count() == 0


def test_short_items_are_found_as_whole_words():
    index = d.ItemIndex([(1, "who wrote emma?"), (2, "art of war"), (3, "最长的河"), (4, "how many legs has a spider")], 0.06, 32)
    for text, found in {
        "Q: Who  wrote\nEmma? A: Austen": [1], "who wrote emmas?": [], "the start of war": [], "part of war, art of war": [2], "art of warfare": [],
        "世界上最长的河是": [3], "How many legs has a spider": [4], "how many leg has a piper": [],
    }.items():
        assert index.find(text) == [(k, 0) for k in found], text
    assert index.find("so how many leg has a spider?") == index.find("how many legs has a spidr") == index.find("how many legs has a xspider") == [(4, 1)]


def test_short_items_match_a_plain_version():
    r = random.Random(6)
    for _ in range(300):
        item = " ".join("".join(r.choices("ab", k=r.randint(1, 6))) for _ in range(5))[:31].strip()
        text = [*r.choices("ab ", k=9), " ", *item, " ", *r.choices("ab ", k=9)]
        for _ in range(r.randint(0, 2)):
            text[r.randrange(len(text))] = r.choice(["", "b", " "])
        text, budget = d.normal("".join(text)), int(len(item) * 0.06)
        cuts = [i for i in range(len(text) + 1) if not d.inside_word(text, i)]
        best = min((d.edit_distance(item, text[a:b]) for a in cuts for b in cuts if a < b and abs(b - a - len(item)) <= budget), default=99)
        assert d.ItemIndex([(1, item)], 0.06, 32).find(text) == ([(1, best)] if best <= budget else []), (item, text)


def test_a_large_benchmark_is_searched_part_by_part(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"question number {i} of a benchmark that is large") for i in range(100, 140)], ITEMS)
    docs = spark.createDataFrame([(i, f"so question number {i} of a benchmark that is large" if i % 2 else None if i % 4 else "x") for i in range(100, 140)], "doc_id bigint, text string")
    options = {"error_rate": 0.0}
    whole = sorted(d.find_leaks(docs, items, **options).collect())
    sizes = []
    broadcast = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: (sizes.append(len(value[1])), broadcast(self, value))[1])
    monkeypatch.setattr(d, "ROUND_CHARS", 500)
    found = d.find_leaks(docs, items, **options)
    # all parts were searched and released before the result is read
    assert len(sizes) == 4 and sum(sizes) == 40
    assert sorted(found.collect()) == whole and len(whole) == 20
    clean = d.drop_leaking(docs.selectExpr("*", "1 as _leaking"), items, **options)
    assert clean.columns == ["doc_id", "text", "_leaking"]
    assert {r.doc_id for r in clean.collect()} == set(range(100, 140, 2))
