"""All addresses, numbers and cards here are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tallyho.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(kind, text):
    for m in re.finditer(PLAIN[kind], text):
        digits = re.sub("[^0-9]", "", m[0])
        if (
            kind == "email"
            or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
            or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
            or kind == "phone" and 8 <= len(digits) <= 15
        ):
            yield m.span()


PIECES = ["a@b.co", "@", ".", "x.y", "+1", " ", "-", "(", ")", "255", "256", "0", "4111 1111 1111 1111", "4111-1111", "é", "%", "\n", "1"]


@settings(max_examples=600)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_found_as_written_like_the_plain_patterns(text):
    for kind in personal.KINDS:
        expected = list(plain_spans(kind, text))
        assert list(personal.DETECTORS[kind](text)) == expected
        assert [(a, b) for k, a, b, new in personal.find_identifiers(text) if k == kind and not new] == expected


def found(text):
    return [(k, text[a:b], new) for k, a, b, new in personal.find_identifiers(text)]


def test_disguises_map_back_to_the_source():
    cases = {
        "mail jane.doe [at] mail-1 (dot) example [dot] com now": ("email", "jane.doe [at] mail-1 (dot) example [dot] com"),
        "é: jane at example dot com.": ("email", "jane at example dot com"),
        "jаne@exаmple.com with Cyrillic letters": ("email", "jаne@exаmple.com"),
        "call plus one five five five one two three four five!": ("phone", "plus one five five five one two three four five"),
        "call ＋１ ５５５ １２３ ４５６７ now": ("phone", "＋１ ５５５ １２３ ４５６７"),
        "host 10 dot 0 dot 0 dot 1, port 80": ("ip", "10 dot 0 dot 0 dot 1"),
        "card four one one one 1111 1111 1111 ok": ("card", "four one one one 1111 1111 1111"),
        "ja​ne@exam​ple.com": ("email", "ja​ne@exam​ple.com"),
    }
    for text, (kind, source) in cases.items():
        assert (kind, source, True) in found(text), text


def test_prose_is_left_alone():
    for text in (
        "Look at example.com and at the dot on one or two of three pages.",
        "One, two, three: we met at noon. Dot said plus one is fine, at home.",
        "Chapter one two three at the end", "", None,
    ):
        assert personal.find_identifiers(text) == []


def test_long_runs_take_linear_time():
    for run in ("1" * 300_000, "a" * 300_000, "1 " * 200_000, "+1" + " " * 300_000, "one " * 60_000, "a@" * 100_000):
        personal.find_identifiers(run)


def test_column_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.co", 1), (None, None, 2), (3, "", 3)], "doc_id bigint, text string, identifiers int")
    out = {r.doc_id: [tuple(s) for s in r.identifiers] for r in personal.with_identifiers(docs).collect()}
    assert out == {1: [("email", 0, 6, False)], None: [], 3: []}
    assert personal.with_identifiers(docs.limit(0)).count() == 0


def test_disguises_in_other_languages_map_back_to_their_source():
    cases = {
        "email": ["jane arobase exemple point fr", "jane [arroba] correo [punto] ejemplo [punto] es", "jane (ät) beispiel punkt de", "jane arroba correo punto ejemplo punto com",
                  "𝐣𝐚𝐧𝐞@example.com", "jane@𝚎𝚡𝚊𝚖𝚙𝚕𝚎.com"],
        "phone": ["plus quatre neuf un deux trois sept huit zéro zéro", "plus vier neun eins zwei drei fünf sechs sieben null null", "más tres cuatro uno dos tres siete ocho nueve cero"],
        "ip": ["10 punkt 20 punkt 30 punkt 40", "𝟏𝟎.𝟐.𝟑.𝟒"],
    }
    for kind, texts in cases.items():
        for text in texts:
            assert personal.find_identifiers(f"Ça va: {text}, ok") == [(kind, 7, 7 + len(text), True)], text
    for text in ("Le point est un deux trois", "jane@host point final", "Der Punkt am Ende", "what is the point at issue"):
        assert personal.find_identifiers(text) == [], text
