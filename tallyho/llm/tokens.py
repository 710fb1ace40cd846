"""Token counts by finite-state transducers, equal to those of a byte-level BPE tokenizer.

Two transducers do the work, and both write numbers instead of tokens:

* one over characters finds where words begin. It has a dozen states, so a
  chunk of text is a map from the state before it to the state after it. The
  maps of all chunks are built side by side, composed by a parallel prefix
  scan, and give every chunk its starting state;
* one over the bytes of a word has the number of tokens that a byte adds on
  each transition (below zero where a byte joins earlier tokens). It is compiled
  on demand from the merge list: its states are what later tokens can depend on,
  so that different words share them.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Character classes. Lower-case letters of the endings 's 't 'm 'd 're 've 'll have their own.
LETTER, SHORT, R, V, LL, E, NUMBER, SPACE, BLANK, QUOTE, OTHER, END = range(12)
# States: inside a run of letters, numbers or other signs; after a quote that may begin an
# ending; after 'r, 'v or 'l; after an ending; after one or more white spaces, by the last one.
START, IN_L, IN_N, IN_O, AFTER_Q, Q_R, Q_V, Q_L, DONE, SPACE1, BLANK1, SPACES, BLANKS = range(13)
#: Unicode white space.
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Output bits: a word begins at this character, or at the one before it.
HERE, BEFORE = 1, 2
CHUNK = 512


def _step(state: int, c: int) -> tuple[int, int]:
    """Next state and output of the word-boundary transducer."""
    if c == END:
        return START, HERE | (BEFORE if state in (Q_R, Q_V, Q_L) else 0)
    white = c in (SPACE, BLANK)
    if state in (Q_R, Q_V) and c == E or state == Q_L and c == LL:
        return DONE, 0
    if state in (Q_R, Q_V, Q_L):  # no ending after all: the letter began a word
        after, out = _step(IN_L, c)
        return after, out | BEFORE
    if state == AFTER_Q:
        if c == SHORT:
            return DONE, 0
        if c in (R, V, LL):
            return {R: Q_R, V: Q_V, LL: Q_L}[c], 0
    if white:
        if state in (SPACE1, BLANK1, SPACES, BLANKS):
            return (SPACES if c == SPACE else BLANKS), 0
        return (SPACE1 if c == SPACE else BLANK1), HERE
    kind = IN_L if c <= E else IN_N if c == NUMBER else IN_O
    if state in (SPACE1, SPACES):  # the last space belongs to the word after it
        return kind, BEFORE if state == SPACES else 0
    if kind == state or state == AFTER_Q and kind == IN_O:
        return kind, 0
    return (AFTER_Q if c == QUOTE else kind), HERE | (BEFORE if state == BLANKS else 0)


_TABLE = np.array([[_step(s, c) for c in range(12)] for s in range(13)], dtype=np.uint8)
NEXT, OUT = (np.ascontiguousarray(_TABLE[:, :, i]).ravel() for i in (0, 1))


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    table = np.full(sys.maxunicode + 2, OTHER, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for pattern, c in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for m in regex.finditer(pattern, every):
            a, b = ord(m[0][0]), ord(m[0][-1])
            table[a : b + 1] = c
    table[WHITE] = BLANK
    for chars, c in (("stmd", SHORT), ("r", R), ("v", V), ("l", LL), ("e", E), (" ", SPACE), ("'", QUOTE)):
        table[[ord(x) for x in chars]] = c
    table[-1] = END
    return table


def compose(maps: np.ndarray) -> np.ndarray:
    """Inclusive prefix scan: row i becomes the map over chunks 0 to i."""
    maps, step = maps.copy(), 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    return maps


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Positions where words begin in a stream of character classes; each text
    ends in END, which counts as a start."""
    chunks = -(-len(classes) // CHUNK)
    padded = np.full(chunks * CHUNK, END, dtype=np.uint8)
    padded[: len(classes)] = classes
    by_step = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)  # the i-th character of all chunks together
    state = np.repeat(np.arange(13, dtype=np.uint8)[None], chunks, axis=0)
    for i in range(CHUNK):
        state = NEXT[state * np.intp(12) + by_step[i][:, None]]
        if state.shape[1] > 1 and i % 8 == 7 and (state == state[:, :1]).all():
            state = state[:, :1]  # every start has led to the same state
    maps = np.ascontiguousarray(np.broadcast_to(state, (chunks, 13)))
    now = np.r_[np.uint8(START), compose(maps)[:-1, START]].astype(np.intp)
    out = np.empty_like(by_step)
    for i in range(CHUNK):
        at = now * 12 + by_step[i]
        out[i] = OUT[at]
        now = NEXT[at].astype(np.intp)
    flat = out.T.ravel()[: len(classes)]
    starts = (flat & HERE).astype(bool)
    starts[:-1] |= (flat[1:] & BEFORE).astype(bool)
    return np.flatnonzero(starts)


class WordTransducer:
    """Number of BPE tokens of a word, byte by byte.

    A state holds each end of the word so far that can begin a token (the empty
    one included), with the token before it and the number of tokens up to there,
    counted from now. A token may follow another exactly if the two encode to
    themselves, and only one such token ends at each byte.
    """

    #: States kept, and words whose counts are remembered. Beyond this they are found anew.
    MOST_STATES, MOST_WORDS = 200_000, 300_000

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        #: when a token is made, and of what
        self.made = {bytes([i]): (-1, b"", b"") for i in range(256)} | {a + b: (i, a, b) for (a, b), i in self.rank.items()}
        self.openings = {t[:i] for t in self.made for i in range(1, len(t))}
        self.words: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.states = [((b"", None, 0),)]
        self.ids = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def follows(self, a: bytes | None, b: bytes) -> bool:
        """Whether the tokens ``a`` and ``b`` stay apart when their bytes are encoded together.

        Merges are undone from the latest. What then lies at the border stood
        side by side until that merge, and must not have a merge of its own
        before it. Equal merges run from the left.
        """
        if a is None:
            return True
        until = len(self.rank)
        while True:
            if self.rank.get((a, b), until) < until:
                return False
            (when_a, _, right), (when_b, left, _) = self.made[a], self.made[b]
            if when_a == when_b == -1:
                return True
            if when_a > when_b:
                until, a = when_a, right
            else:
                until, b = when_b + 1, left

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        made, openings, last = self.made, self.openings, bytes([byte])
        ends = [(end + last, token, n) for end, token, n in self.states[state]]
        for new_token, token, n in ends:
            if new_token in made and self.follows(token, new_token):
                break
        added = n + 1
        new = (*[(end, token, n - added) for end, token, n in ends if end in openings], (b"", new_token, 0))
        if (to := self.ids.get(new)) is None:
            to = self.ids[new] = len(self.states)
            self.states.append(new)
        self.steps[state << 8 | byte] = to, added
        return to, added

    def count(self, word: str) -> int:
        if len(self.states) > self.MOST_STATES:
            self.forget()
        state, n, steps = 0, 0, self.steps
        for byte in word.encode():
            state, added = steps.get(state << 8 | byte) or self._compile(state, byte)
            n += added
        if len(self.words) >= self.MOST_WORDS:
            self.words.clear()
        self.words[word] = n
        return n


def _byte_letters() -> dict[str, int]:
    """Tokenizer files write bytes as letters: printable ones as themselves,
    the others in order from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the tokenizer in a byte-level BPE file (``.json``) does."""

    def __init__(self, config: str):
        spec = json.loads(config)
        pre, model = spec["pre_tokenizer"] or {}, spec["model"]
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer or prefix space is supported")
        letters = _byte_letters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.words = WordTransducer(tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs)
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. The strings of added tokens count as one each."""
        out = np.zeros(len(texts), dtype=np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            cut = self.added.split(text) if self.added else [text]
            out[i] = len(cut) - 1
            parts += cut
            owner += [i] * len(cut)
        if not parts:
            return out
        # a stand-in character for each end keeps positions equal in text and classes
        stream = "\0".join(parts) + "\0"
        classes = _classes()[np.frombuffer(stream.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        classes[ends] = END
        starts = word_starts(classes)
        last = np.searchsorted(starts, ends)  # each end is a start itself, of nothing
        bounds, known, count = starts.tolist(), self.words.words, self.words.count
        n = np.zeros(len(starts) + 1, dtype=np.int64)
        first = 0
        for end in last.tolist():
            words = [stream[a:b] for a, b in zip(bounds[first:end], bounds[first + 1 : end + 1])]
            n[first + 1 : end + 1] = [known.get(w) or count(w) for w in words]
            first = end + 1
        total = np.cumsum(n)
        np.add.at(out, owner, total[last] - total[np.r_[0, last[:-1] + 1]])
        return out


@lru_cache(2)
def _counter(config: str) -> TokenCounter:
    """Each Python worker compiles a tokenizer once."""
    return TokenCounter(config)


#: Characters counted at once; a longer text is counted on its own.
BATCH_CHARS = 1_000_000


def _batches(texts: Iterable[str]) -> Iterator[list[str]]:
    batch, chars = [], 0
    for t in texts:
        if batch and chars + len(t) > BATCH_CHARS:
            yield batch
            batch, chars = [], 0
        batch.append(t)
        chars += len(t)
    if batch:
        yield batch


def count_tokens(
    docs: DataFrame, *, tokenizer: str | None = None, limit: int = 512, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    ``tokenizer`` is the path of a byte-level BPE file on the machine that
    starts the job, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``; its
    content travels with the job. No begin, end or padding tokens are counted.
    NULL and empty texts have none. One row per input row; other columns are
    ignored.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        config = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        counter = _counter(config.value)
        return pd.Series(np.concatenate([np.zeros(0, np.int64), *(counter.counts(b) for b in _batches(texts))]))

    whole = F.coalesce(docs[text], F.lit(""))
    return (
        docs.select(docs[key].alias("doc_id"), F.octet_length(whole).cast("bigint").alias("n_bytes"), counted(whole).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
