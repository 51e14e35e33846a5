"""Benchmark passages inside documents, found by a prefix-filtered join.

An item is cut into windows of ``window`` consecutive words; a shorter item is
one window.  A document must hold a whole window, so by the prefix filter it
must hold the window's rarest shingle.  The join therefore looks only for that
shingle, whose rarity is counted over all documents.  Where it occurs, its
place in the window fixes where the window would start; windows that would
begin before or end after the document are ruled out by position and length,
and the rest are compared word by word.

Windows are taken in blocks of bounded size, and every document meets every
block, so a benchmark of any size needs bounded memory.

Words are runs of 0-9, a-z (after A-Z are lowered) and non-ASCII characters.
Null texts have no words; null item ids are kept out of the item list but their
windows still mark words.  Repeated rows each get their own result.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import per_batch, stored, texts

WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
                        ("items", pa.list_(pa.string()))])
FOUND_SQL = "struct<n_words:bigint,starts:array<int>,ends:array<int>,items:array<string>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per distinct window text, with the ids of the items that hold it."""
    @arrow_udf("array<string>")
    def cut(column: pa.Array) -> pa.Array:
        out = []
        for text in texts(column):
            words = words_of(text)
            out.append(list({b" ".join(words[i:i + window]).decode("utf-8", "replace")
                             for i in range(max(1, len(words) - window + 1))} if words else ()))
        return pa.array(out, pa.list_(pa.string()))

    return (benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(cut("text")).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


class ShingleScan:
    """Finds known shingles of one to ``size`` words in a list of words."""

    def __init__(self, shingles):
        self.first: dict[bytes, set[int]] = defaultdict(set)
        for shingle in shingles:
            self.first[shingle[0]].add(len(shingle))
        self.known = shingles

    def __call__(self, words: list[bytes]):
        first, known = self.first, self.known
        for at in [i for i, word in enumerate(words) if word in first]:
            for size in first[words[at]]:
                shingle = tuple(words[at:at + size])
                if len(shingle) == size and shingle in known:
                    yield at, shingle


def shingles_of(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    size = min(size, len(words))
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def shingle_counts(docs: DataFrame, shingles: set[tuple[bytes, ...]]) -> dict[tuple[bytes, ...], int]:
    """Occurrences of the given shingles over all documents."""
    scan = ShingleScan(shingles)

    def count(batch: pa.RecordBatch) -> dict:
        found = Counter(s for text in texts(batch.column(0)) for _, s in scan(words_of(text)))
        return {"shingle": [b" ".join(s) for s in found], "n": list(found.values())}

    schema = pa.schema([("shingle", pa.binary()), ("n", pa.int64())])
    rows = (docs.select("text").mapInArrow(per_batch(count, schema), "shingle binary, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).collect())
    return {tuple(bytes(r.shingle).split(b" ")): r.n for r in rows}


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 2,
                         block_windows: int = 100_000) -> DataFrame:
    """Every document with the benchmark windows it contains.

    Returns the columns of ``docs`` as struct ``doc`` with ``n_words``,
    ``n_hit`` (words inside any window's occurrence) and ``items`` (sorted ids
    of the items with such a window).
    """
    windows = stored(item_windows(benchmark, window), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block_windows))
    state = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(FOUND_SQL).alias("found"))
    for block in range(blocks):
        held = {tuple(r.words.encode().split(b" ")): r["items"] for r in
                windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()}
        counts = shingle_counts(docs, {s for w in held for s in shingles_of(w, shingle)})
        state = state.select("doc", _match(held, counts, shingle)("doc.text", "found").alias("found"))
        if block + 1 < blocks:
            state = stored(state, "benchmark-matches")

    spans = F.array_sort(F.arrays_zip(F.col("found.starts").alias("starts"), F.col("found.ends").alias("ends")))
    hit = F.aggregate(
        spans, F.struct(F.lit(0).alias("reached"), F.lit(0).alias("n")),
        lambda state, span: F.struct(
            F.greatest(state["reached"], span["ends"]).alias("reached"),
            (state["n"] + F.greatest(F.lit(0), span["ends"] - F.greatest(span["starts"], state["reached"]))).alias("n")),
        lambda state: state["n"].cast("long"))
    return state.select("doc", "found.n_words", hit.alias("n_hit"),
                        F.array_sort(F.array_distinct("found.items")).alias("items"))


def _match(held: dict, counts: dict, shingle: int):
    """Function that adds one block's windows to what earlier blocks found."""
    starts_at: dict[tuple[bytes, ...], set[tuple[int, int]]] = defaultdict(set)
    for words in held:
        options = shingles_of(list(words), shingle)
        place = min(range(len(options)), key=lambda i: (counts.get(options[i], 0), i))
        if counts.get(options[place], 0):
            starts_at[options[place]].add((place, len(words)))
    scan = ShingleScan(dict(starts_at))

    @arrow_udf(FOUND_SQL)
    def match(column: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, old in zip(texts(column), before.to_pylist()):
            words, spans, items = words_of(text), set(), set()
            for at, found in scan(words):
                for place, size in starts_at[found]:
                    begin = at - place
                    if begin < 0 or begin + size > len(words):
                        continue
                    ids = held.get(tuple(words[begin:begin + size]))
                    if ids is not None:
                        spans.add((begin, begin + size))
                        items.update(ids)
            old = old or {"starts": None, "ends": None, "items": None}
            out.append({"n_words": len(words), "starts": (old["starts"] or []) + [a for a, _ in spans],
                        "ends": (old["ends"] or []) + [b for _, b in spans],
                        "items": (old["items"] or []) + sorted(items)})
        return pa.array(out, FOUND_TYPE)

    return match
