"""Target resampling against a plain loop over made-up texts."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from tallyho.llm.importance import importance_ranks, resample, segments

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_ranks(docs, target, percent, min_words, buckets=10_000):
    def count(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in features(t)[1])

    s, t = count(x for _, x in docs), count(target)
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for i, text in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in (crc32(f.encode()) % buckets for f in found)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted((i, n, w, score, rank.get(i)) for i, _, n, w, score in rows)


DOCS = [(i, f"Common line with words\n{'rare ' * (i % 5)}été{i} X-{i % 3}\n\n the_end, {i}\nCommon line with words") for i in range(40)]
DOCS += [(100, None), (101, ""), (102, "-- !!\n\n.."), (103, "Été\nIİ K 9z\x00a" * 3), (104, "long " * 30_000), (105, DOCS[0][1])]
TARGET = ["rare words", "the end 7", None]


def test_matches_a_plain_loop(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in DOCS], "doc_id bigint, text string, weight string, rank int").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = sorted(map(tuple, importance_ranks(docs, target, percent=25, min_words=8).collect()))
    assert got == plain_ranks(DOCS, TARGET, 25, 8)
    drawn = {r[0] for r in got if r[4]}
    kept = resample(docs, target, percent=25, min_words=8)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == drawn


def test_segments_hold_each_feature_once():
    assert segments("A b\n--\nc d\n\ne") == [b"a b", b"c d", b"e", b"b\nc", b"d\ne"]


def test_odd_tables(spark):
    target = spark.createDataFrame([], "text string")
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert importance_ranks(empty, target).count() == 0
    # repeated rows and rows without an id are each ranked
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")]
    got = importance_ranks(spark.createDataFrame(rows, empty.schema), target, percent=100, min_words=1).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3, 4] and len({r.weight for r in got}) == 1
