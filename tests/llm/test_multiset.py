import random

import pyspark.sql.functions as F
from tallyho.llm import multiset as m

TEXTS = "id string, text string"


def prints(spark, texts):
    return m.fingerprints(spark.createDataFrame(list(texts.items()), TEXTS).repartition(3), ["id"])


def prose(seed, paragraphs):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefg   ", k=150)) for _ in range(paragraphs)]


def test_order_insertion_and_deletion(spark):
    a, b = prose(1, 12), prose(2, 5)
    texts = {"a": "\n".join(a), "shuffled": "\n".join(a[::-1]), "b": "\n".join(b), "both": "\n".join(b + a), "twice": "\n".join(a + a)}
    got = {r.id: r.fingerprint for r in prints(spark, texts).collect()}
    assert got["a"] == got["shuffled"] != got["twice"]
    row = spark.createDataFrame([got], "a array<bigint>, shuffled array<bigint>, b array<bigint>, both array<bigint>, twice array<bigint>")
    out = row.select(m.insert(F.col("a"), F.col("b")), m.delete(F.col("both"), F.col("b")), m.delete(F.col("twice"), F.col("a"))).first()
    assert (out[0], out[1], out[2]) == (got["both"], got["a"], got["a"])


def test_likeness_follows_what_texts_share(spark):
    a, other = prose(3, 40), prose(4, 40)
    texts = {str(k): "\n".join(a[:k] + other[k:]) for k in (40, 30, 20, 0)}
    got = prints(spark, texts).withColumn("one", F.lit(1))
    whole = got.where("id = '40'").select("one", F.col("fingerprint").alias("whole"))
    near = {r.id: r.near for r in got.join(whole, "one").select("id", m.likeness(F.col("whole"), F.col("fingerprint")).alias("near")).collect()}
    assert near["40"] == 1
    for k in (30, 20, 0):
        assert abs(near[str(k)] - k / 40) < 0.3
    assert near["30"] > near["0"] + 0.3


def test_repeated_rows_null_and_empty(spark):
    rows = [("a", "x y z w\np"), ("a", "x y z w\np"), ("b", "x y z w\np"), (None, None), ("e", ""), ("s", " ")]
    df = spark.createDataFrame(rows, TEXTS).withColumn("fingerprint", F.lit(0))
    got = {r.id: r.fingerprint for r in m.fingerprints(df, ["id"]).collect()}
    assert len(got) == 5 and got["a"] == got["b"] and got[None] == got["e"] != got["s"]
    assert m.fingerprints(df.limit(0), ["id"]).count() == 0


def test_compare_versions(spark):
    rows = [(1, "a b c d e\nf g h", "a b c d e\nf g h", 2), (2, "p q r s t", "zz yy xx ww", 1), (2, "p q r s t", "zz yy xx ww", 1)]
    out = m.compare_versions(spark.createDataFrame(rows, "doc_id bigint, text string, edited string, following bigint")).collect()
    one = next(r for r in out if r.doc_id == 1)
    assert one.fingerprint == one.edited_fingerprint and one.near_edited == 1 and one.n_chars == 15
    assert all(0 <= x <= 1 for r in out for x in (r.near_edited, r.near_next))
