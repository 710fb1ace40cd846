import random

from brute import kept_text
from tallyho.llm import lines

DOCS = "doc_id bigint, text string"


def sample(n=300):
    r = random.Random(1)
    common = [f"Common line number {i} that several documents share, word for word" for i in range(30)]
    docs = []
    for i in range(n):
        own = [f"only document {i} says {r.random()} in a line of this length" for _ in range(r.randint(0, 4))]
        own += [f"  {x.upper()}\t" if r.random() < 0.3 else x for x in r.sample(common, r.randint(0, 4))]
        own += ["short line"] * r.randint(0, 2) + ["This very line stands in each document of the table"] * r.randint(1, 2)
        r.shuffle(own)
        docs.append((i, "\n".join(own)))
    return docs


def test_matches_plain_version_with_a_line_in_every_document(spark):
    docs = sample()
    got = lines.drop_repeated_lines(spark.createDataFrame(docs, DOCS).repartition(7)).collect()
    expected = kept_text(docs, 40, 5)
    assert {r.doc_id: r.text for r in got} == expected
    by_id = dict(docs)
    for r in got:
        assert r.dropped_lines == by_id[r.doc_id].count("\n") + 1 - (r.text.count("\n") + 1 if r.text or not r.keep_lines else 0)
        if r.keep_lines is not None:
            assert lines.apply_bitmap(by_id[r.doc_id], r.keep_lines) == r.text


def test_odd_rows(spark):
    line = "a line of text that is long enough to be looked at"
    docs = [(i, line) for i in range(4)] + [(3, line), (3, f"{line}\nmore"), (None, line), (None, f"x\n{line}"), (9, None), (10, "")]
    df = spark.createDataFrame(docs, DOCS).selectExpr("*", "'mine' as row", "5 as keep_lines", "'d' as doc")
    got = lines.drop_repeated_lines(df).collect()
    assert len(got) == len(docs) and df.columns[:3] == ["doc_id", "text", "row"]
    # ids 0 to 3 and the rows without an id are five documents; id 3 keeps the line in each of its rows
    kept = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in got)
    assert kept == [(-1, ""), (-1, "x"), (0, ""), (1, ""), (2, ""), (3, line), (3, line), (3, f"{line}\nmore"), (9, ""), (10, "")]
    assert next(r.text for r in got if r.doc_id == 9) is None


def test_four_documents_are_too_few(spark):
    line = "a line of text that is long enough to be looked at"
    got = lines.drop_repeated_lines(spark.createDataFrame([(i, f"{line}\n{line}") for i in range(4)], DOCS)).collect()
    assert {r.text for r in got} == {f"{line}\n{line}"}


def test_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], DOCS)).collect() == []
