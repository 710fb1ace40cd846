"""Language identification with high-dimensional letter profiles.

Every letter has a random vector of plus and minus ones. Three letters in a row
are bound into one vector by multiplying theirs, each permuted by its place, and
a text is the sum of its bound vectors. The sum over the texts of a language is its
prototype; the prototype at the smallest angle to a text names its language.

Random vectors are nearly orthogonal, so equal triples add up and different ones
cancel out, whatever the alphabet. Nothing is stored per triple.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DIMENSIONS = 1024
UNKNOWN = "und"
#: Characters and documents profiled together, at most, unless one text is longer.
BATCH_CHARS, BATCH_TEXTS = 1_000_000, 512
#: Different triples whose vectors are held at once.
BLOCK = 4096


@lru_cache(4096)
def letter_vector(code: int) -> np.ndarray:
    """Random signs of a character, the same on every machine."""
    return np.random.Generator(np.random.PCG64(code)).choice(np.array([-1, 1], dtype=np.float32), DIMENSIONS)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts between line ends: once with zero for
    anything but letters, once as they are."""
    codes = np.frombuffer(("\n" + "\n".join(texts).lower() + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    used = np.flatnonzero(np.bincount(codes))
    table = np.zeros(int(used[-1]) + 1, dtype=np.uint32)
    letters = [c for c in used.tolist() if chr(c).isalpha()]
    table[letters] = letters
    return table[codes], codes


def profiles(texts: list[str]) -> np.ndarray:
    """Summed vector of each text (rows); zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    if not texts:
        return out
    # line ends inside texts are blanks like any other, so they can part the texts
    plain = [t.replace("\n", " ") for t in texts]
    letters, codes = _letters(plain)
    owner = np.cumsum(codes == 10) - 1
    keep = (letters != 0) | np.r_[True, letters[:-1] != 0]
    letters, owner = letters[keep], np.minimum(owner[keep], len(texts) - 1)
    alphabet, at = np.unique(letters, return_inverse=True)
    if len(letters) < 3 or len(alphabet) < 2:
        return out
    n = len(alphabet)
    triple = (at[:-2] * n + at[1:-1]) * n + at[2:]
    # a triple that reaches into the next text has a blank in its middle
    triple, owner = triple[letters[1:-1] != 0], owner[1:-1][letters[1:-1] != 0]
    if n**3 <= 1 << 24:
        seen = np.flatnonzero(np.bincount(triple, minlength=n**3))
        column = np.zeros(n**3, dtype=np.int64)
        column[seen] = np.arange(len(seen))
        column = column[triple]
    else:
        seen, column = np.unique(triple, return_inverse=True)
    signs = np.stack([letter_vector(int(c)) for c in alphabet])
    first, second = np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1)
    order = np.argsort(column // BLOCK, kind="stable") if len(seen) > BLOCK else slice(None)
    column, owner = column[order], owner[order]
    ends = np.searchsorted(column // BLOCK, np.arange(-(-len(seen) // BLOCK) + 1))
    for b, (i, j) in enumerate(zip(ends, ends[1:])):
        own = seen[b * BLOCK : (b + 1) * BLOCK]
        bound = first[own // (n * n)] * second[own // n % n] * signs[own % n]
        cells = owner[i:j] * len(own) + column[i:j] - b * BLOCK
        counts = np.bincount(cells, minlength=len(texts) * len(own)).reshape(len(texts), -1)
        out += counts.astype(np.float32) @ bound
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)


def _batches(texts: list[str | None]) -> Iterator[list[str]]:
    batch, chars = [], 0
    for t in texts:
        t = t or ""
        if batch and (chars + len(t) > BATCH_CHARS or len(batch) == BATCH_TEXTS):
            yield batch
            batch, chars = [], 0
        batch.append(t)
        chars += len(t)
    if batch:
        yield batch


def sum_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the sums (rows) of the profiles of all their labelled texts.

    Each task sums its texts by language, so what is gathered grows with the
    number of languages and tasks only. Texts weigh the same whatever their
    length. Rows with a NULL text or language are left out.
    """

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for df in frames:
            langs, i = df["lang"].to_numpy(), 0
            for batch in _batches(df["text"].tolist()):
                rows, own = unit(profiles(batch)), langs[i : i + len(batch)]
                i += len(batch)
                for x in set(own):
                    sums[x] = sums.get(x, 0) + rows[own == x].sum(axis=0, dtype=np.float64)
        yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]}, dtype=object)

    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).dropna()
    parts = rows.mapInPandas(summed, "lang string, vector array<double>")
    places = parts.select("lang", F.posexplode("vector").alias("i", "v")).groupBy("lang", "i").agg(F.sum("v").alias("v"))
    whole = places.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("v")).orderBy("lang").collect()
    vectors = np.array([[x.v for x in r.v] for r in whole], dtype=np.float32).reshape(-1, DIMENSIONS)
    return [r.lang for r in whole], vectors


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes (rows of length 1) from every labelled text."""
    languages, sums = sum_profiles(labelled, text, lang)
    return languages, unit(sums)


#: Labelled texts of a language and length from which a cutoff is learned, at least.
LEAST_TEXTS = 5


def length_band(text: Column) -> Column:
    """Texts of up to twice the length share a band."""
    return F.floor(F.log2(F.greatest(F.length(text), F.lit(1)))).cast("int")


def learn_cutoffs(labelled: DataFrame, languages: list[str], sums: np.ndarray, text: str = "text", lang: str = "lang") -> dict[tuple[str, int], float]:
    """Cosine below which a text isn't in a language, by language and length band: a
    tenth less than where the language's own labelled texts of that length end, but for odd
    ones. That is as far below their median as four times the distance to their lower quartile.

    Each text is compared with the sum of the others, so that a language with few
    texts isn't taken for a narrow one. There is no cutoff where fewer than
    ``LEAST_TEXTS`` texts tell; that of the next shorter band holds there.
    """
    place = {x: i for i, x in enumerate(languages)}

    @F.pandas_udf("double")
    def fit(texts: pd.Series, langs: pd.Series) -> pd.Series:
        out, i = [], 0
        for batch in _batches(texts.tolist()):
            rows = unit(profiles(batch))
            others = sums[[place[x] for x in langs[i : i + len(batch)]]] - rows
            i += len(batch)
            size = np.linalg.norm(others, axis=1)
            out += [float(c / n) if n > 0.01 else None for c, n in zip((rows * others).sum(axis=1), size)]
        return pd.Series(out, dtype=object)

    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).dropna()
    fits = rows.select("lang", length_band(F.col("text")).alias("band"), fit("text", "lang").alias("fit"))
    lowest = fits.groupBy("lang", "band").agg(F.percentile_approx("fit", [0.25, 0.5]).alias("fit"), F.count("fit").alias("n"))
    return {(r.lang, r.band): 0.9 * (4 * r.fit[0] - 3 * r.fit[1]) for r in lowest.where(F.col("n") >= LEAST_TEXTS).collect()}


def identify(text: Column, languages: list[str], prototypes: np.ndarray) -> Column:
    """Struct of ``lang`` and ``score`` (cosine with its prototype, 0 to 1) for a text.

    A NULL text, one without a letter, and any text when no language was learned
    are ``und`` with score 0. Equal angles go to the first language by name.
    """

    @F.pandas_udf("lang string, score double")
    def named(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for batch in _batches(texts.tolist()):
            rows = profiles(batch)
            known = np.abs(rows).max(axis=1) > 0 if languages else np.zeros(len(batch), bool)
            cosine = unit(rows) @ prototypes.T if languages else np.zeros((len(batch), 1))
            best = cosine.argmax(axis=1)
            langs += [languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += np.where(known, cosine.max(axis=1).clip(0, 1), 0).tolist()
        return pd.DataFrame({"lang": pd.Series(langs, dtype=object), "score": pd.Series(scores, dtype=float)})

    return named(text)


def held_out(key: Column, folds: int = 5) -> Column:
    """One part in ``folds`` of all keys, by their CRC-32."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 0, F.lit(False))


def unused_name(docs: DataFrame) -> str:
    """A name for the predictions that no column of ``docs`` has."""
    name = "named"
    while name in docs.columns:
        name += "_"
    return name


def identify_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Learn from the labelled documents that aren't held out, and name the
    language of every document from its text alone.

    Returns ``docs`` with ``held_out``, ``lang_pred`` and ``score``; columns of these
    names are replaced. Odd texts as in :func:`identify`. A NULL key isn't held
    out. An empty table gives an empty result.
    """
    plain = docs.drop("held_out", "lang_pred", "score").withColumn("held_out", held_out(docs[key]))
    languages, prototypes = learn_prototypes(plain.where("not held_out"), text, lang)
    name = unused_name(plain)
    named = plain.withColumn(name, identify(plain[text], languages, prototypes))
    return named.select(*plain.columns, F.col(name)["lang"].alias("lang_pred"), F.col(name)["score"].alias("score"))


def drop_foreign(docs: DataFrame, *, least: float = 0.1, text: str = "text", lang: str = "lang") -> DataFrame:
    """Drop texts without a letter, and those in none of the labelled languages.

    A text is in none of them if its cosine with the nearest is below that language's
    cutoff for texts of its length (:func:`learn_cutoffs`). Where the text has a label,
    the label counts, unless the cosine is below ``least`` too. Languages and cutoffs are
    learned from all labelled texts. Without any label, only texts without a letter are
    dropped, NULL and empty ones included. The columns of ``docs`` stay as they are, and an
    empty table gives an empty result.
    """
    languages, sums = sum_profiles(docs, text, lang)
    if not languages:
        return docs.where(docs[text].rlike(r"\p{L}"))
    cutoffs, name = learn_cutoffs(docs, languages, sums, text, lang), unused_name(docs)
    found, cutoff = docs.withColumn(name, identify(docs[text], languages, unit(sums))), F.lit(None).cast("double")
    for (language, band), value in sorted(cutoffs.items()):  # the longest band that a text reaches counts
        cutoff = F.when((F.col(name)["lang"] == language) & (length_band(docs[text]) >= band), value).otherwise(cutoff)
    cutoff = F.when(docs[lang].isNull(), cutoff).otherwise(F.when(cutoff.isNotNull(), F.least(cutoff, F.lit(least))))
    foreign = (F.col(name)["lang"] == UNKNOWN) | F.coalesce(F.col(name)["score"] < cutoff, F.lit(False))
    return found.where(~foreign).drop(name)
