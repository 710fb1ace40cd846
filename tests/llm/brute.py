"""Plain versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import re
from collections import defaultdict

import xxhash

BLANKS = " \t\n\x0b\x0c\r"


def simhash(text: str | None) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], radius: int) -> list[int]:
    """Index of the first member of each print's group."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def kept_text(docs: list[tuple[int, str]], min_chars: int, min_docs: int) -> dict[int, str]:
    def key(line: str) -> str:
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    seen = defaultdict(set)
    for doc_id, text in docs:
        for line in text.split("\n"):
            if len(key(line)) >= min_chars:
                seen[key(line)].add(doc_id)
    drop = {k: max(ids) for k, ids in seen.items() if len(ids) >= min_docs}
    return {d: "\n".join(x for x in t.split("\n") if drop.get(key(x), d) == d) for d, t in docs}


def passage_distance(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)
