"""Near-duplicate texts by SimHash fingerprints of 64 bits.

A fingerprint is eight bytes, each at its own position.  If two fingerprints
differ in at most ``d`` bits, at least ``8 - d`` positional bytes are equal.  For
the default of three bits that is five bytes, and one half of the fingerprint
then holds three of them.  The inverted index therefore has one list for every
three positional bytes of a half: eight lists per fingerprint.  Within a list,
equal positional bytes are tallied per pair, pairs below the guaranteed number
are dropped, and the rest are verified bit by bit.

Equal fingerprints are one entry from the start.  Lists that outgrow a block are
cut into blocks, and every two blocks meet in a task of their own.  A list never
gives out all its pairs, only enough links to hold its groups together; groups
across lists are then joined by repeated star contraction.

Null texts are empty.  Texts without a word have fingerprint zero and are linked
like any other.  Rows with a null id take part, but an id is a group's smallest
non-null one.  Repeated rows each keep their own row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import ROW_KEY, packed, stored, texts

SEED = 42
CHUNK = 1 << 16
LISTS = [part for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for part in combinations(half, 3)]


def fingerprint(text: bytes, shingle: int) -> int:
    """Bits that more than half of the shingles' hashes set, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    n, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = words[start:start + CHUNK + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: str, shingle: int = 3) -> Column:
    @arrow_udf("bigint")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts(column)], pa.int64())

    return run(F.col(text))


def similar_links(prints: DataFrame, distance: int = 3, block: int = 8192) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``print`` within ``distance`` bits, directly or in steps."""
    if not 0 <= distance <= 3:
        raise ValueError("the index guarantees a common list up to a distance of 3 bits")
    byte = lambda at: F.shiftrightunsigned("print", 8 * at).bitwiseAND(F.lit(255))
    keys = [F.lit(number << 24) + byte(a) * 65536 + byte(b) * 256 + byte(c)
            for number, (a, b, c) in enumerate(LISTS)]
    entries = prints.select("print", F.explode(F.array(*keys)).alias("list"))
    shared = entries.groupBy("list").count().where("count > 1").select(
        "list", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    meetings = entries.join(shared, "list").select(
        "list", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = meetings.select("list", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty((0, 3), np.int64), np.empty(0, np.int64)
        for batch in batches:
            held_keys = np.concatenate([held_keys, np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)])
            held = np.concatenate([held, batch.column(3).to_numpy()])
            cuts = np.flatnonzero((np.diff(held_keys, axis=0) != 0).any(axis=1)) + 1
            if len(cuts):  # the last group may go on in the next batch
                yield from _linked(np.split(held[:cuts[-1]], cuts[:-1]), distance)
                held_keys, held = held_keys[cuts[-1]:], held[cuts[-1]:]
        yield from _linked([held], distance)

    keys = ["list", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long").distinct()


def _linked(groups: list[np.ndarray], distance: int) -> Iterator[pa.RecordBatch]:
    roots, members = [], []
    for group in groups:
        if len(group) > 1:
            for root, found in _components(group.view(np.uint64), distance):
                roots.append(np.full(len(found), root))
                members.append(found)
    if roots:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in (roots, members)], names=["a", "b"])


def _components(prints: np.ndarray, distance: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """A member of each connected group within a list, with the group's other members."""
    left = np.unique(prints)
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached, found = [root], []
        while reached and len(left):
            differing = left ^ reached.pop()
            equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            likely = np.flatnonzero(equal_bytes >= 8 - distance)
            near = likely[np.bitwise_count(differing[likely]) <= distance]
            if len(near):
                found.append(left[near])
                reached.extend(left[near])
                left = np.delete(left, near)
        if found:
            yield root, np.concatenate(found)


def connected(links: DataFrame) -> DataFrame:
    """The smallest ``root`` that each linked ``node`` reaches, by alternating large and small stars."""
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """Move the larger (or smaller) neighbours of every node to its smallest one."""
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges.select(
            F.col("b").alias("a"), F.col("a").alias("b"))
        lowest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = sides.join(lowest, "a")
        moved = moved.where("b > a").select("m", "b") if larger else moved.select("m", "b").unionByName(
            lowest.select("m", F.col("a").alias("b"))).distinct()
        return stored(moved.where("m != b").select(F.col("m").alias("a"), "b"), "near-duplicate-links")

    def unsettled(edges: DataFrame) -> bool:
        """Whether any node still has two smaller neighbours, or a smaller and a larger one."""
        ends = edges.select(F.col("b").alias("node"), F.lit(1).alias("n")).unionByName(
            edges.select(F.col("a").alias("node"), F.lit(0).alias("n")))
        held = ends.groupBy("node").agg(F.sum("n").alias("below"), F.min("n").alias("least"))
        return not held.where("below > 1 or below = 1 and least = 0").isEmpty()

    edges = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
                   "near-duplicate-links")
    while unsettled(edges):
        edges = star(star(edges, True), False)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).distinct()


def group_similar(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked within ``distance`` bits.

    Returns ``doc_id``, the row's content hashes, ``print`` and ``group_id`` (the
    smallest id of the group).
    """
    rows = stored(packed(docs).select("doc.doc_id", *ROW_KEY, fingerprints("doc.text", shingle).alias("print")),
                  "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(similar_links(prints, distance))
    placed = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = stored(placed.join(groups, "root").select("print", "group_id"), "near-duplicate-groups")
    return rows.join(named, "print")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``.

    The document with the smallest id stays; among rows with the same id the
    content hash decides.  Groups without any id keep one row as well.
    """
    grouped = stored(group_similar(docs, shingle, distance), "near-duplicate-members")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY)
    # Groups without an id share a null name, so their fingerprint tells them apart.
    label = F.struct("group_id", F.when(F.col("group_id").isNull(), F.col("print")).alias("print"))
    first = grouped.groupBy(label.alias("label")).agg(F.min(order).alias("first")).select(*[f"first.{k}" for k in ROW_KEY])
    kept = stored(packed(docs).join(first, ROW_KEY, "left_semi"), "near-duplicate-survivors")
    repeated = kept.groupBy(*ROW_KEY).count().where("count > 1").select(*ROW_KEY)
    single = kept.join(repeated, ROW_KEY, "left_anti")
    copies = kept.join(repeated, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
    return single.unionByName(copies).select("doc.*")
