"""Find personal data in texts, disguised or not, with exact source positions.

Identifiers are first found as written. Then transducers rewrite the text:
look-alike letters, digits and signs become ASCII, spelled digits become digits,
and "name [at] host dot com" becomes an address again. The same detectors run
over the rewritten text, and each find is mapped back to the characters it came
from.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

Span = tuple[int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that begins inside a run of digits would have begun at its first digit.
# Runs are never given back, so long ones are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    last = 0
    for m in HOST.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.span()


DETECTORS: dict[str, Callable[[str], Iterator[Span]]] = {"email": emails, "ip": ips, "card": cards, "phone": phones}

# Letters that look like ASCII ones: Cyrillic and Greek.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXo",
)
# Latin letters beside ASCII.
LOOKALIKES |= str.maketrans("ɑɡıȷſ", "agijs")
# Mathematical, circled and other styled letters and digits that stand for a single ASCII one.
LOOKALIKES |= {
    c: plain
    for block in (range(0x2070, 0x20A0), range(0x2100, 0x2150), range(0x2460, 0x2500), range(0x1D400, 0x1D800), range(0x1FBF0, 0x1FBFA))
    for c in block
    if len(plain := normalize("NFKC", chr(c))) == 1 and plain.isascii() and plain.isalnum()
}
# Full-width forms stand at a fixed distance from ASCII.
LOOKALIKES |= {c + 0xFEE0: c for c in range(0x21, 0x7F)}
# Dashes, spaces and full stops of other kinds.
LOOKALIKES |= dict.fromkeys([*range(0x2010, 0x2016), 0x2212, 0xFE63], "-")
LOOKALIKES |= dict.fromkeys([0xA0, *range(0x2000, 0x200B), 0x202F, 0x3000], " ")
LOOKALIKES |= dict.fromkeys([0x3002, 0xFF61, 0x2024], ".")
# Digits of other scripts: Arabic-Indic, its eastern form, and Devanagari.
LOOKALIKES |= {zero + d: str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)}

# Digits in English, French, German and Spanish, in order from 0.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {word: str(d) for words in NUMBER_WORDS for d, word in enumerate(words.split())}
_DIGIT = rf"(?:{'|'.join(sorted(DIGITS, key=len, reverse=True))})"
# "at", "dot" and their translations. Some are ordinary words: alone they only count
# within a spelled-out host with one of these endings, or between digits.
_ENDING = r"(?:com|org|net|edu|gov|info|biz|io|eu|uk|de|fr|es|at|ch|be|mx|ar)"
_POINT = r"(?:point|punkt|punto)"
_DOT = (
    rf"(?:\s*[\[({{<]\s*(?:dot|{_POINT})\s*[\])}}>]\s*|\ dot\ "
    rf"|\ {_POINT}\ (?=(?:[a-z0-9-]+\ {_POINT}\ ){{0,4}}{_ENDING}\b)|(?<=[0-9])\ {_POINT}\ (?=[0-9]))"
)
_AT = r"(?:at|ät|arobase|arroba|klammeraffe)"
DISGUISE = re.compile(
    rf"""(?P<gap>[\u00ad\u200b-\u200d\u2060\ufeff]+)
    | (?P<plus>\b(?:plus|más)\ (?={_DIGIT}\b|[0-9]))
    | (?P<digits>\b{_DIGIT}(?:[\ -]{{1,2}}{_DIGIT}){{2,}}\b)
    | (?P<at>\s*[\[({{<]\s*{_AT}\s*[\])}}>]\s*|\ {_AT}\ (?=[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)*?{_DOT}{_ENDING}\b))
    | (?P<dot>(?<=[a-z0-9]){_DOT}(?=[a-z0-9]))""",
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
#: Any of these comes with a disguise that DISGUISE rewrites.
HINT = re.compile(
    rf"[\u00ad\u200b-\u200d\u2060\ufeff]|[\[({{<]\s*(?:{_AT}|dot|{_POINT})\s*[\])}}>]|\ (?:dot|{_POINT})\ |\b(?:plus|más)\ |\b{_DIGIT}[\ -]{{1,2}}{_DIGIT}\b",
    re.IGNORECASE | re.ASCII,
)
WORD = re.compile(_DIGIT, re.IGNORECASE)
OUTPUT = {"gap": "", "plus": "+", "at": "@", "dot": "."}


class Rewritten:
    """A text with its disguises undone, and the way back to the source."""

    def __init__(self, source: str):
        plain = source if source.isascii() else source.translate(LOOKALIKES)  # one character for one
        self.changed = plain is not source and plain != source
        parts: list[str] = []
        # starts of the pieces in the new text and in the source; whether a piece was copied
        self.new, self.old, self.copied = [], [], []
        self.size = 0

        def add(text: str, start: int, copied: bool) -> None:
            if text:
                self.new.append(self.size)
                self.old.append(start)
                self.copied.append(copied)
                parts.append(text)
                self.size += len(text)

        last = 0
        for m in DISGUISE.finditer(plain) if HINT.search(plain) else ():
            self.changed = True
            add(plain[last : m.start()], last, True)
            if m.lastgroup == "digits":
                for w in WORD.finditer(m[0]):
                    add(DIGITS[w[0].lower()], m.start() + w.start(), False)
            else:
                add(OUTPUT[m.lastgroup], m.start(), False)
            last = m.end()
        add(plain[last:], last, True)
        self.text = "".join(parts)

    def source_span(self, start: int, end: int, source: str) -> Span:
        """Source characters from which ``text[start:end]`` was made."""
        a, b = bisect_right(self.new, start) - 1, bisect_right(self.new, end - 1) - 1
        first = self.old[a] + (start - self.new[a] if self.copied[a] else 0)
        if self.copied[b]:
            return first, self.old[b] + end - self.new[b]
        w = WORD.match(source, self.old[b])  # identifiers end in letters or digits
        return first, w.end() if w else self.old[b] + 1


def find_identifiers(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end (exclusive) and whether disguised, by kind and start."""
    if not text:
        return []
    new, out = Rewritten(text), []
    for kind in KINDS:
        spans = [(a, b, False) for a, b in DETECTORS[kind](text)]
        if new.changed:
            plain, starts = spans[:], [a for a, _, _ in spans]
            for found in DETECTORS[kind](new.text):
                a, b = new.source_span(*found, text)
                i = bisect_right(starts, b - 1)
                if not i or plain[i - 1][1] <= a:  # what was found as written stays as it is
                    spans.append((a, b, True))
            spans.sort()
        out += [(kind, *s) for s in spans]
    return out


def identifier_spans(text: Column) -> Column:
    """Array of ``kind``, ``start``, ``end`` and ``disguised`` for each identifier in ``text``.

    Positions count code points, the end is exclusive. Spans are ordered by
    kind (email, ip, card, phone), then start, and those of a kind don't
    overlap. NULL and empty texts give an empty array.
    """

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        keys = ("kind", "start", "end", "disguised")
        return pd.Series([[dict(zip(keys, s, strict=True)) for s in find_identifiers(t)] for t in texts], dtype=object)

    return found(text)


def with_identifiers(docs: DataFrame, text: str = "text", name: str = "identifiers") -> DataFrame:
    """``docs`` with the column ``name`` of :func:`identifier_spans`; a column of that name is replaced."""
    return docs.withColumn(name, identifier_spans(docs[text]))
