"""Removal of word passages that an earlier document already has.

A word goes if a window of ``size`` words that covers it also starts in a document
with a smaller id.  Windows are judged on the input.

The words to match against, the reference, are the first places of all windows that
come back later.  They are cut into shards of bounded size.  Each shard becomes a
suffix automaton over words, which is sent to every task that has texts for it.  Texts
stream past: for each word the automaton knows the longest stretch ending there that
the reference also has, and the earliest document that has it.

Hashes only choose what has to meet.  Every window has an anchor, the quarter of its
length with the lowest hash, and equal windows have equal anchors.  Windows whose
anchors stay in one document are left out at once.  The others are handled as stretches
of windows with one anchor.  Equal stretches stream past once for all their copies, and
only past the shard that holds their anchor.  An anchor with a large reference is spread
over several shards, and a shard that many stretches need is copied to several tasks.

Null and empty texts have no words.  A null id counts as larger than all others.
Repeated rows have equal ids, so none of them is earlier.  Very long texts only have
more stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import ROW_KEY, packed, stored, texts

BASE = 0x9E3779B97F4A7C15
STRETCH = ["anchor", "whole"]
#: Windows in the reference of one shard, and stretches that one task streams past it.
SHARD, STREAM = 100_000, 200_000
#: A stretch with more than this share of all places is joined in several tasks.
HOT_SHARE, HOT_PARTS = 0.001, 64
NEVER = (1 << 63) - 1


class WordHashes:
    """Hashes of all word sequences of one text, from running sums."""

    def __init__(self, text: bytes):
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, text.split())), ">u8").astype(np.uint64)
        self.n = len(hashes)
        self.up = _powers(BASE, self.n)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(hashes * _powers(pow(BASE, -1, 1 << 64), self.n), out=self.sums[1:])

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return ((self.sums[stop] - self.sums[start]) * self.up[start]).view(np.int64)

    def anchored(self, size: int) -> dict[str, np.ndarray]:
        """Windows in a row with one anchor: first start, one after the last, and hashes of the anchor and of all words."""
        part, starts = max(size // 4, 1), self.n - size + 1
        if starts < 1:
            return dict.fromkeys(("start", "stop", "anchor", "whole"), np.empty(0, np.int64))
        at = np.arange(self.n - part + 1)
        parts = self.between(at, at + part)
        lowest = parts.view(np.uint64) & np.uint64(0xFFFFFFFF << 32) | at.astype(np.uint64)
        span, width = size - part + 1, 1
        while 2 * width <= span:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[:starts], lowest[span - width:span - width + starts])
        place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        stop = np.append(start[1:], starts)
        return {"start": start, "stop": stop, "anchor": parts[place[start]], "whole": self.between(start, stop - 1 + size)}


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(max(n, 1), base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class PassageAutomaton:
    """Suffix automaton over the words of passages, with the earliest document of every state."""

    def __init__(self):
        self.next, self.link, self.length, self.first = [{}], [-1], [0], [NEVER]
        self.last, self.passages, self.settled = 0, 0, True

    def add(self, words: list[bytes], doc: int) -> None:
        """Add one passage, with an end of its own so that no match runs into the next."""
        self.passages += 1
        self.settled = False
        for word in [*words, self.passages]:
            self._extend(word, doc)

    def _state(self, following: dict, link: int, length: int, doc: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first.append(doc)
        return len(self.next) - 1

    def _extend(self, word: bytes | int, doc: int) -> None:
        at = self.last
        new = self._state({}, 0, self.length[at] + 1, doc)
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] > self.length[at] + 1:
                part = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1, NEVER)
                self.link[target] = part
                while at >= 0 and self.next[at].get(word) == target:
                    self.next[at][word] = part
                    at = self.link[at]
                target = part
            self.link[new] = target
        self.last = new

    def _settle(self) -> None:
        """Give every state the earliest document of all places where its words end."""
        for state in np.argsort(self.length, kind="stable")[:0:-1].tolist():
            up = self.link[state]
            self.first[up] = min(self.first[up], self.first[state])
        self.settled = True

    def earliest(self, words: list[bytes], size: int) -> Iterator[tuple[int, int, int]]:
        """Windows in a row (first start, one after the last) that one document was the first to have, and its id."""
        if not self.settled:
            self._settle()
        state = matched = start = stop = 0
        doc = NEVER
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched < size:
                continue
            matched = size
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if self.first[state] != doc or at - size != stop:
                if stop > start:
                    yield start, stop, doc
                start, doc = at - size, self.first[state]
            stop = at - size + 1
        if stop > start:
            yield start, stop, doc


def _stretch_lists(per_text: list[dict[str, np.ndarray]]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x["start"]) for x in per_text])]).astype(np.int32)
    names = list(per_text[0]) if per_text else ["start", "stop", "anchor", "whole"]
    columns = [np.concatenate([x[name] for x in per_text]) if per_text else np.empty(0, np.int64) for name in names]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names))


def _matcher(size: int):
    """Build each shard's automaton from its passages, which come first, then stream the shard's stretches past it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = automaton = None
        for batch in batches:
            found = []
            for shard, part, places, anchor, whole, doc, body in zip(*(c.to_pylist() for c in batch.columns)):
                if (shard, part) != group:
                    group, automaton = (shard, part), PassageAutomaton()
                words = body.split()
                if places is None:
                    found.extend((anchor, whole, *windows) for windows in automaton.earliest(words, size))
                    continue
                places.sort()
                cuts = [0, *(i for i in range(1, len(places)) if places[i] > places[i - 1] + 1), len(places)]
                for low, high in zip(cuts, cuts[1:]):
                    automaton.add(words[places[low]:places[high - 1] + size], doc)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 names=[*STRETCH, "low", "high", "first"])
    return run


def earlier_passages(rows: DataFrame, size: int) -> DataFrame:
    """Word spans ``start`` to ``stop - 1`` of packed ``rows`` that documents with smaller ids already have."""
    @arrow_udf("array<bigint>")
    def anchors(column: pa.Array) -> pa.Array:
        return pa.array([np.unique(WordHashes(t).anchored(size)["anchor"]) for t in texts(column)], pa.list_(pa.int64()))

    @arrow_udf("array<struct<start:bigint,stop:bigint,anchor:bigint,whole:bigint>>")
    def stretches(column: pa.Array) -> pa.Array:
        return _stretch_lists([WordHashes(t).anchored(size) for t in texts(column)])

    @arrow_udf("array<struct<anchor:bigint,whole:bigint,last:bigint,windows:array<bigint>,body:binary>>")
    def bodies(column: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts(column), wanted.to_pylist()):
            words, hashes = text.split(), WordHashes(text)
            for run in runs:
                starts = np.arange(run.pop("start"), run.pop("stop"))
                run["windows"] = hashes.between(starts, starts + size)
                run["body"] = b" ".join(words[starts[0]:starts[-1] + size])
            out.append(runs)
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("whole", pa.int64()), ("last", pa.int64()),
                                                 ("windows", pa.list_(pa.int64())), ("body", pa.binary())])))

    place = [*ROW_KEY, "rank"]
    rows = rows.select(*ROW_KEY, F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(NEVER)).alias("rank"), "doc.text")
    shared = stored(rows.select("rank", F.explode(anchors("text")).alias("anchor")).groupBy("anchor")
                    .agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last").select("anchor"),
                    "shared-anchors")
    live = stored(rows.select(*place, F.explode(stretches("text")).alias("s")).select(*place, "s.*")
                  .join(shared, "anchor", "left_semi"), "anchored-windows")
    distinct = stored(live.groupBy(*STRETCH).agg(
        F.min(F.struct("rank", *ROW_KEY, "start", "stop")).alias("at"), F.max("rank").alias("last"),
        F.count(F.lit(1)).alias("n")).select(*STRETCH, "at.*", "last", "n"), "distinct-stretches")
    holders = stored(distinct.select(*ROW_KEY).distinct(), "texts-with-shared-anchors")
    runs = distinct.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "stop", *STRETCH, "last")).alias("runs"))
    written = stored(rows.join(holders, ROW_KEY, "left_semi").join(runs, ROW_KEY)
                     .select("rank", F.explode(bodies("text", "runs")).alias("b")).select("rank", "b.*"), "stretches")
    first = F.min(F.struct("rank", *STRETCH, "place"))
    origins = (written.select("rank", *STRETCH, "last", F.posexplode("windows").alias("place", "window"))
               .groupBy("window").agg(first.alias("at"), F.max("last").alias("last")).where("at.rank < last")
               .select("at.*").groupBy(*STRETCH).agg(F.collect_list("place").alias("places")))
    found = stored(_streamed(written, stored(origins, "first-places"), size), "earliest-documents")
    hot = distinct.where(F.col("n") > live.count() * HOT_SHARE).select(*STRETCH, F.lit(HOT_PARTS).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    # Each hot stretch has a thousandth of all places or more, so there are at most a thousand of them.
    spread = live.join(F.broadcast(hot), STRETCH, "left").withColumn("part", F.pmod("row_hash", parts))
    copied = found.join(F.broadcast(hot), STRETCH, "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))).drop("parts")
    return spread.join(copied, [*STRETCH, "part"]).where("first < rank").select(
        *ROW_KEY, (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") - 1 + size).alias("stop"))


def _streamed(written: DataFrame, origins: DataFrame, size: int) -> DataFrame:
    """Match all stretches against the shards that hold their anchor, each shard in as many tasks as it needs."""
    held = origins.groupBy("anchor").agg(F.sum(F.size("places")).alias("held"))
    shards = (held.agg(F.sum("held")).first()[0] or 0) // SHARD + 1
    blocks = held.select("anchor", (F.floor(F.col("held") / SHARD) + 1).cast("int").alias("blocks"))
    shard = lambda block: F.pmod(F.xxhash64("anchor", block), F.lit(shards)).cast("int")
    texts_dealt = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(
        shard(b).alias("shard"), F.lit(None).cast("array<int>").alias("places")))
    passages = F.when(F.col("places").isNotNull(), F.array(F.struct(
        shard(F.pmod(F.xxhash64("whole"), F.col("blocks")).cast("int")).alias("shard"), F.col("places"))))
    entries = stored(written.select(*STRETCH).join(blocks, "anchor").join(origins, STRETCH, "left").select(
        *STRETCH, F.explode(F.concat(F.array_distinct(texts_dealt), F.coalesce(passages, F.array()))).alias("e"))
        .select(*STRETCH, "e.*"), "dealt-stretches")
    load = entries.where("places is null").groupBy("shard").agg(
        (F.floor(F.count(F.lit(1)) / STREAM) + 1).cast("int").alias("parts"))
    part = F.when(F.col("places").isNull(), F.array(F.pmod(F.xxhash64("whole"), F.col("parts")).cast("int"))).otherwise(
        F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = entries.join(load, "shard").select("shard", F.explode(part).alias("part"), "places", *STRETCH)
    return (dealt.join(written.select(*STRETCH, "rank", "body"), STRETCH)
            .select("shard", "part", "places", *STRETCH, "rank", "body").repartition("shard", "part")
            .sortWithinPartitions("shard", "part", F.col("places").isNull())
            .mapInArrow(_matcher(size), "anchor long, whole long, low long, high long, first long"))


def drop_earlier_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove all words covered by windows of ``size`` words that start in a document with a smaller id.

    Returns the columns of ``docs`` as struct ``doc`` with ``n_words``, ``n_removed``
    and ``kept``, the remaining words joined by single spaces.
    """
    if size < 2:
        raise ValueError("windows need at least two words")

    @arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def without(column: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts(column), spans.to_pylist()):
            words = text.split()
            kept, at = [], 0
            for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
                kept.extend(words[at:start])
                at = max(at, stop)
            kept.extend(words[at:])
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    rows = packed(docs)
    spans = stored(earlier_passages(rows, size).groupBy(*ROW_KEY)
                   .agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "passage-spans")
    return rows.join(spans, ROW_KEY, "left").select("doc", without("doc.text", "spans").alias("out")).select("doc", "out.*")
