"""All stages of the corpus pipeline over made-up documents."""

import random

import corpus_pipeline
import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, dropped_lines int, c1 string, named string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(1)
    syllables = "ba ru ti no ke lo mi sa".split()

    def prose(n):
        return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n))

    common = "This very long line stands in many different documents."
    rows = {i: prose(150) for i in range(60)}
    rows |= {i: f"{common}\n{rows[i]}" for i in range(10, 20)}
    rows |= {20: common, 30: rows[31].upper(), 40: f"{rows[40]} {(item := prose(20))} {prose(20)}", 50: "123 456", 51: None, 52: "", 53: "zwyx qphf " * 60}
    folder = str(tmp_path_factory.mktemp("tables"))
    data = [(i, t, None if i == 53 else "aa", f"s{i % 3}", len(t or ""), 7, "x", "y") for i, t in rows.items()]
    spark.createDataFrame(data, DOCS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # 19 keeps the common line, as it has the largest id but for 20, which is nothing else
    gone = {"language": {50, 51, 52, 53}, "lines": set(), "near_duplicates": {31}, "benchmarks": {40}}
    before = set(range(60))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        now = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        assert before - set(now) == gone[name], name
        assert all(r.dropped_lines == 7 and r.c1 == "x" and r.named == "y" and r.n_chars == len(r.text) for r in now.values())
        before = set(now)
        if name == "lines":
            assert [i for i, r in sorted(now.items()) if "very long line" in r.text] == [20]
    mixed = corpus_pipeline.weighted_mix(spark, docs, folder).collect()
    assert mixed and {r.doc_id for r in mixed} <= before and all(1 <= r.mix_copies <= 2 for r in mixed)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(mixed)


def test_a_document_of_repeated_lines_only_goes(spark):
    line = "A line that is long enough and found in six documents"
    rows = [(i, line, None, None, 1, 0, "", "") for i in range(6)]
    kept = corpus_pipeline.unrepeated_lines(spark, spark.createDataFrame(rows, DOCS), "")
    assert [(r.doc_id, r.text, r.n_chars) for r in kept.collect()] == [(5, line, len(line))]


def test_empty_tables(spark, folder):
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
