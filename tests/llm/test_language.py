import random
import zlib

import numpy as np
from tallyho.llm import language as la

DOCS = "doc_id bigint, text string, lang string"
SYLLABLES = {"aa": "ba ru ti no ke".split(), "bb": "sch ung ver ich en".split(), "cc": "жи да во ра не".split()}


def text(lang, n, r):
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_rejection(spark):
    r = random.Random(7)
    docs = [(i, text(lang := r.choice(list(SYLLABLES)), r.randint(8, 200), r), lang) for i in range(400)]
    odd = [(1000, None, "aa"), (1001, "123 !!", "aa"), (None, text("bb", 30, r), None), (1003, "ΩΨΦ " * 80, None), (1004, text("aa", 30, r), None)]
    df = spark.createDataFrame(docs + odd, DOCS).selectExpr("*", "1 as score", "2 as i", "3 as _named", "4 as named")
    out = la.identify_languages(df)
    assert out.columns == ["doc_id", "text", "lang", "i", "_named", "named", "held_out", "lang_pred", "score"]
    got = {x.doc_id: x for x in out.collect()}
    assert len(got) == 405
    for d, x in got.items():
        assert x.held_out == (d is not None and zlib.crc32(str(d).encode()) % 5 == 0)
        assert 0 <= x.score <= 1
    tested = [got[d] for d, _, _ in docs if got[d].held_out]
    assert sum(x.lang_pred == x.lang for x in tested) >= 0.98 * len(tested) > 50
    assert [got[d].lang_pred for d in (1000, 1001, None, 1004)] == ["und", "und", "bb", "aa"]
    kept = la.drop_foreign(df)
    assert kept.columns == df.columns
    assert {x.doc_id for x in kept.collect()} == set(got) - {1000, 1001, 1003}


def test_a_text_has_one_profile_in_any_company():
    r = random.Random(8)
    texts = [text("aa", 40, r), "", "a\nb", "中文字" * 50, "x", text("cc", 5, r), "".join(map(chr, range(0x4E00, 0x5400)))]
    together = la.profiles(texts)
    for t, row in zip(texts, together):
        assert np.array_equal(la.profiles([t])[0], row)
    words = " ban ana "
    expected = sum(
        np.roll(la.letter_vector(ord(a) if a != " " else 0), 2) * np.roll(la.letter_vector(ord(b)), 1) * la.letter_vector(ord(c) if c != " " else 0)
        for a, b, c in zip(words, words[1:], words[2:]) if b != " "
    )
    assert np.array_equal(la.profiles(["Ban-ANA"])[0], expected)


def test_empty_table_and_no_labels(spark):
    empty = spark.createDataFrame([], DOCS)
    assert la.identify_languages(empty).count() == 0
    unlabelled = spark.createDataFrame([(1, "some words", None)], DOCS)
    assert [tuple(x) for x in la.identify_languages(unlabelled).select("lang_pred", "score").collect()] == [("und", 0.0)]


def test_a_language_without_labels_is_dropped(spark):
    r = random.Random(9)
    # made-up languages that share an alphabet and a few syllables
    own = {"ee": "ba ru ti no ke schi".split(), "ff": "sen ung ver ich ti ar".split(), "gg": "ma lo du pa ni ver".split()}
    langs = [r.choice(list(own)) for _ in range(240)]
    docs = [(i, " ".join("".join(r.choices(own[x], k=r.randint(1, 4))) for _ in range(r.randint(50, 200))), x) for i, x in enumerate(langs)]
    for left_out in own:
        rows = [(i, t, None if x == left_out or i % 4 == 0 else x) for i, t, x in docs] + [(1000, docs[0][1][:100], None)]
        kept = {x.doc_id for x in la.drop_foreign(spark.createDataFrame(rows, DOCS)).collect()}
        assert kept == {i for i, _, x in docs if x != left_out} | {1000}


def test_without_labels_only_texts_without_letters_are_dropped(spark):
    rows = [(1, "some words " * 40, None), (2, "слова", None), (3, "12 !", None), (4, None, None)]
    assert {x.doc_id for x in la.drop_foreign(spark.createDataFrame(rows, DOCS)).collect()} == {1, 2}
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 0)
    assert la.drop_foreign(spark.createDataFrame([(held, "the only labelled text", "aa")], DOCS)).count() == 1


def test_short_foreign_texts_are_dropped_too(spark):
    r = random.Random(10)
    rows = [(i, text(r.choice(["aa", "bb"]), r.choice([12, 30, 90]), r)) for i in range(400)]
    labelled = [(i, t, None if i % 5 == 0 else "aa" if set(t) <= set("".join(SYLLABLES["aa"]) + " ") else "bb") for i, t in rows]
    other = ["mlo", "dwy", "pfa", "xub", "gju"]  # a made-up language in the same alphabet
    foreign = [(1000 + i, " ".join("".join(r.choices(other, k=3)) for _ in range(12)), None) for i in range(40)]
    kept = {x.doc_id for x in la.drop_foreign(spark.createDataFrame(labelled + foreign, DOCS).selectExpr("*", "1 as named")).collect()}
    assert not kept & {i for i, _, _ in foreign} and len(kept) >= 395


def test_the_nearest_prototype_names_a_text(spark):
    r = random.Random(11)
    docs = [(i, text(x := r.choice(list(SYLLABLES)), r.randint(1, 30), r), x) for i in range(150)]
    kept = [d for d in docs if zlib.crc32(str(d[0]).encode()) % 5]
    names = sorted({x for _, _, x in kept})
    sums = [sum(v / np.linalg.norm(v) for v in (la.profiles([t])[0].astype(float) for _, t, lang in kept if lang == name)) for name in names]
    for row in la.identify_languages(spark.createDataFrame(docs, DOCS)).collect():
        v = la.profiles([row.text])[0].astype(float)
        cosines = [float(v @ p / np.linalg.norm(v) / np.linalg.norm(p)) for p in sums]
        assert row.lang_pred == names[int(np.argmax(cosines))] and abs(row.score - min(1, max(0, *cosines))) < 1e-4


def test_cutoffs_are_learned_from_every_labelled_text(spark, monkeypatch):
    learned, learn = [], la.learn_cutoffs
    monkeypatch.setattr(la, "learn_cutoffs", lambda docs, languages, sums, *names: learned.append(sums) or learn(docs, languages, sums, *names))
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('the same letters ', id) as text", "'aa' as lang")
    assert la.drop_foreign(docs).count() == 12_000
    # each text adds a vector of length 1, and all point the same way
    assert abs(np.linalg.norm(learned[0]) - 12_000) < 1
