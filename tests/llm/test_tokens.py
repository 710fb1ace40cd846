import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyho.llm import tokens

PIECES = ["'s", "'t", "'re", "'ve", "'ll", "'", "r", "v", "l", "e", " ", "  ", "\n", "\xa0", "a", "the", "ing", "12", "²", "!", "é", "中", "😀",
          "\x1c", "\x85", "<|endoftext|>", "S", "\r\n", "\0"]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both(path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        counter = tokens.TokenCounter(f.read())
    return counter, lambda texts: [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.lists(st.sampled_from(PIECES)).map("".join), st.text()), max_size=30))
def test_counts_equal_the_library(both, texts):
    counter, library = both
    assert counter.counts(texts).tolist() == library(texts)


def test_long_words_and_chunk_edges(both):
    counter, library = both
    r = random.Random(6)
    texts = ["".join(r.choices("aehilnorst", k=n)) for n in (1, 30, 700)] + ["".join(r.choices(PIECES, k=6000)) for _ in range(5)]
    texts += [" " * 5000 + "x", "-" * 3000, "'" * 1023 + "re", "", "a" * 20000]
    assert counter.counts(texts).tolist() == library(texts)


def test_forgetting_changes_nothing(both, monkeypatch):
    counter, library = both
    monkeypatch.setattr(tokens.WordTransducer, "MOST_STATES", 50)
    monkeypatch.setattr(tokens.WordTransducer, "MOST_WORDS", 20)
    texts = [" ".join("".join(random.Random(i).choices("aeinrst", k=9)) for i in range(j, j + 40)) for j in range(30)]
    assert counter.counts(texts).tolist() == library(texts)


def test_odd_rows(spark, path):
    docs = spark.createDataFrame([(1, None, 7), (None, "", 7), (3, "é a b", 7), (3, "é a b", 7), (4, "a " * 600, 7)], "doc_id bigint, text string, n_tokens int")
    out = tokens.count_tokens(docs, tokenizer=path)
    got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in out.collect())
    assert got == [("1", 0, 0, False), ("3", 6, 3, False), ("3", 6, 3, False), ("4", 1200, 601, True), ("None", 0, 0, False)]
    assert tokens.count_tokens(docs.limit(0), tokenizer=path).count() == 0
