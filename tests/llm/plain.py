"""Slow, direct versions of the corpus operators, one document at a time."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import xxhash

UPPER = {c: c + 32 for c in range(65, 91)}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def common_lines_removed(texts: dict, min_docs: int) -> dict:
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(UPPER)
    seen = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < min_docs]
        out[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def benchmark_hits(texts: dict, items: dict, window: int) -> dict:
    cut = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(UPPER))
    windows: dict = {}
    for item, text in items.items():
        w = cut(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + window]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in texts.items():
        w, hit, found = cut(text), set(), set()
        for i in range(len(w)):
            for size in sizes:
                if i + size <= len(w) and tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        out[doc] = (len(w), len(hit), sorted(map(str, found)))
    return out


def quality_counts(text: str | None) -> tuple:
    w = words(text)
    windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    repeated = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def simhash(text: str | None) -> int:
    w = words((text or "").translate(UPPER))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_groups(prints: dict, distance: int) -> dict:
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def repeats_removed(texts: dict, size: int) -> dict:
    bodies = {doc: (text or "").encode() for doc, text in texts.items()}
    seen = Counter(b[i:i + size] for b in bodies.values() for i in range(len(b) - size + 1))
    out = {}
    for doc, body in bodies.items():
        gone, reached = bytearray(len(body)), 0
        for i in range(len(body) - size + 1):
            if seen[body[i:i + size]] > 1:
                reached, start = i + size, max(i, reached)
                gone[start:reached] = b"\1" * (reached - start)
        out[doc] = (len(body), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                    sha(bytes(c for c, g in zip(body, gone) if not g)))
    return out


def earlier_passages_removed(texts: dict, size: int) -> dict:
    first: dict = {}
    for doc in sorted(texts):
        w = words(texts[doc])
        for i in range(len(w) - size + 1):
            first.setdefault(tuple(w[i:i + size]), doc)
    out = {}
    for doc, text in texts.items():
        w, gone = words(text), set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i:i + size])] < doc:
                gone.update(range(i, i + size))
        out[doc] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def middle_moved(doc: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    one, other, change, turn = (int(sha(f"1:{doc}")[i:i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or change % 100 >= 90:
        return len(units), "plain", None, None, sha(text), sha(text)
    form = "spm" if turn % 100 < 20 else "psm"
    output = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
    return len(units), form, len(prefix), len(middle), sha(output), sha(text)


def clustered(vectors: list[tuple], k: int, size: int, rounds: int) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (sha(f"2:{'' if r[0] is None else r[0]}"), r[1]))
    centroids = [v for _, v in order[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))

    def placed():
        return [min((apart(v, c), number) for number, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = placed()
        for number in {n for _, n in near}:
            members = [v for (_, v), (_, n) in zip(kept, near) if n == number]
            centroids[number] = [sum(column) // len(members) for column in zip(*members)]
    near = placed()
    return [(i, number, distance, sum(d for d, n in near if n == number), sum(d for d, _ in near),
             sha(",".join(map(str, centroids[number])))) for (i, _), (distance, number) in zip(kept, near)]
