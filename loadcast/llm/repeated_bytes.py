"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if a string of ``size`` bytes that covers it also starts anywhere
else, in the same document or another.  Strings are judged on the input.

Hashing the string at every byte would move several times the corpus through
shuffles.  Instead each start is owned by an anchor: the place of the smallest
hashed byte group in the first half of its string.  Equal strings have equal
anchors, and one anchor owns about a hundred starts in a row.  So work is done
per anchor first, and narrows in exact steps:

1. The half string at an anchor is common to all its strings.  If it occurs
   once, none of them is repeated.
2. If the whole stretch that an anchor's strings cover occurs again, all of them
   are repeated.
3. Where neither holds, at the edges of repeated passages, the same two tests
   are made for blocks of sixteen starts, and then for single strings.  Each
   distinct stretch is looked at once.

Null texts are empty.  Repeated rows count as further occurrences and each keep
their own row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import ROW_KEY, packed, stored, texts
from loadcast.llm.piece_lattice import BASE

GROUP = 8
BLOCK = 16
#: Starts ``start`` to ``stop - 1`` of an anchor at ``anchor``: hashes of what their strings share and of all they cover.
STRETCH = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("anchor", pa.int64()), ("inner", pa.int64()),
                     ("whole", pa.binary())])
STRETCH_SQL = "array<struct<start:bigint,stop:bigint,anchor:bigint,inner:bigint,whole:binary>>"


def anchors(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, each with the first start it owns and the one after its last."""
    starts = len(text) - size + 1
    if starts < 1:
        return (np.empty(0, np.int64),) * 3
    groups = np.ndarray((len(text) - GROUP + 1,), "<u8", text, strides=(1,))
    lowest = (groups * BASE) & np.uint64(0xFFFFFFFF << 32) | np.arange(len(groups), dtype=np.uint64)
    span, width = size // 2, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    rest = span - width
    lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])[:starts]
    owner = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
    return owner[first], first, np.append(first[1:], starts)


def drop_repeated_bytes(docs: DataFrame, size: int = 400) -> DataFrame:
    """Remove all bytes covered by a repeated string of ``size`` bytes (at least 16).

    Returns the columns of ``docs`` as struct ``doc`` with ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining
    bytes.
    """
    if size < 2 * GROUP:
        raise ValueError(f"strings need at least {2 * GROUP} bytes")

    @arrow_udf("array<bigint>")
    def halves(column: pa.Array) -> pa.Array:
        return pa.array([[_signed(t[a:a + size // 2]) for a in anchors(t, size)[0].tolist()] for t in texts(column)],
                        pa.list_(pa.int64()))

    @arrow_udf(STRETCH_SQL)
    def stretches(column: pa.Array) -> pa.Array:
        return _stretches(
            [(first, stop, at, _signed(text[at:at + size // 2]), xxhash.xxh3_128_digest(text[first:stop - 1 + size]))
             for at, first, stop in zip(*(x.tolist() for x in anchors(text, size)))] for text in texts(column))

    @arrow_udf("array<struct<start:bigint,stop:bigint,anchor:bigint,body:binary>>")
    def bodies(column: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([[e | {"body": text[e["start"]:e["stop"] - 1 + size]} for e in edges]
                         for text, edges in zip(texts(column), found.to_pylist())],
                        pa.list_(pa.struct([*list(STRETCH)[:3], ("body", pa.binary())])))

    @arrow_udf(STRETCH_SQL)
    def blocks(start: pa.Array, stop: pa.Array, anchor: pa.Array, body: pa.Array) -> pa.Array:
        """Blocks are aligned to the anchor, as equal stretches may be cut off at different ends."""
        def cut(start: int, stop: int, anchor: int, body: bytes):
            for low in range(start - (start - anchor) % BLOCK, stop, BLOCK):
                first, end = max(low, start), min(low + BLOCK, stop)
                yield (first, end, anchor, _signed(body[max(low + BLOCK - 1 - start, 0):low + size - start]),
                       xxhash.xxh3_128_digest(body[first - start:end - 1 + size - start]))
        return _stretches(map(cut, *(x.to_pylist() for x in (start, stop, anchor, body))))

    @arrow_udf("array<struct<start:bigint,string:binary>>")
    def strings(start: pa.Array, body: pa.Array, found: pa.Array) -> pa.Array:
        out = [[{"start": s, "string": xxhash.xxh3_128_digest(text[s - at:s - at + size])}
                for edge in edges for s in range(edge["start"], edge["stop"])]
               for at, text, edges in zip(start.to_pylist(), body.to_pylist(), found.to_pylist())]
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("string", pa.binary())])))

    @arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def without(column: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts(column), repeated.to_pylist()):
            kept, at, spans = [], 0, 0
            for start, stop in sorted((r["start"], r["stop"]) for r in found or ()):
                if start > at or not spans:
                    kept.append(text[at:start])
                    spans += 1
                at = max(at, stop - 1 + size)
            kept.append(text[at:])
            rest = b"".join(kept)
            out.append({"n_bytes": len(text), "n_removed": len(text) - len(rest), "n_spans": spans, "kept": rest})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                        ("kept", pa.binary())]))

    rows = packed(docs)
    common = stored(rows.select(F.explode(halves("doc.text")).alias("inner")).groupBy("inner").count()
                    .where("count > 1").select("inner"), "repeated-halves")
    live = stored(rows.select(*ROW_KEY, F.explode(stretches("doc.text")).alias("s")).select(*ROW_KEY, "s.*")
                  .join(common, "inner", "left_semi"), "anchored-stretches")
    whole, edges = _compared(live)
    wanted = edges.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "stop", "anchor")).alias("edges"))
    bodied = stored(rows.join(wanted, ROW_KEY).select(*ROW_KEY, F.explode(bodies("doc.text", "edges")).alias("s"))
                    .select(*ROW_KEY, "s.*"), "edge-stretches")
    parts = stored(bodied.select(*ROW_KEY, F.explode(blocks("start", "stop", "anchor", "body")).alias("s"))
                   .select(*ROW_KEY, "s.*"), "edge-blocks")
    whole_parts, edges = _compared(parts)
    wanted = edges.groupBy(*ROW_KEY, "anchor").agg(F.collect_list(F.struct("start", "stop")).alias("edges"))
    single = stored(bodied.join(wanted, [*ROW_KEY, "anchor"])
                    .select(*ROW_KEY, F.explode(strings(bodied["start"], "body", "edges")).alias("s"))
                    .select(*ROW_KEY, "s.*"), "edge-strings")
    twice = stored(single.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    repeated = (whole.unionByName(whole_parts)
                .unionByName(single.join(twice, "string", "left_semi").select(
                    *ROW_KEY, "start", (F.col("start") + 1).alias("stop")))
                .groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "stop")).alias("repeated")))
    return (rows.join(repeated, ROW_KEY, "left").select("doc", without("doc.text", "repeated").alias("out"))
            .select("doc", "out.*"))


def _signed(part: bytes) -> int:
    return xxhash.xxh3_64_intdigest(part) - (1 << 63)


def _stretches(per_row) -> pa.Array:
    """Lists of ``STRETCH`` from tuples in its order."""
    offsets, rows = [0], []
    for found in per_row:
        rows.extend(found)
        offsets.append(len(rows))
    columns = zip(*rows) if rows else [()] * len(STRETCH)
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, STRETCH)], fields=list(STRETCH))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _compared(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches that occur again as a whole, and those that only share their inner part with others.

    Of the latter, each distinct stretch has one place, and stretches whose
    inner part belongs only to whole repeats are left out.
    """
    place = F.struct(*ROW_KEY, "start", "stop", "anchor")
    distinct = stored(live.groupBy("inner", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")),
                      "distinct-stretches")
    mixed = stored(distinct.groupBy("inner").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
                   .where("kinds > 1 and least = 1").select("inner"), "mixed-stretches")
    again = live.join(distinct.where("n > 1").select("inner", "whole"), ["inner", "whole"], "left_semi")
    return again.select(*ROW_KEY, "start", "stop"), distinct.join(mixed, "inner", "left_semi").select("at.*")
