"""Probability of texts by a lattice of words and subwords, learned from a corpus.

All ways to cut a text into pieces count: a forward recursion in log space sums them,
which gives the text's marginal probability without choosing one segmentation.  No piece
spans two words.

The pieces are those of an existing vocabulary, with weights refitted to the distinct
training words, and the training words themselves, each one whole.  With ``c`` occurrences
among ``n`` training tokens and ``v`` distinct ones, a word is taken whole with probability
``c / (n + v)`` and put together from smaller pieces with the remaining ``v / (n + v)``, so its
probability is ``(c + v * lattice) / (n + v)``.  Each text ends with an end token.  A
second score uses the vocabulary's own weights alone and learns nothing.

Counts of the most frequent words (at most ``head_words``) go to every task.  All
other words of a document are joined with the full table of counts.

Null texts are empty and hold only the end token.  Repeated rows each keep their
own row.  Without any training text all words are unseen.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import per_batch, stored, texts
from loadcast.llm.piece_lattice import PieceLattice, normalised

END = b""
UNSEEN = 0.1
RARE = pa.struct([("word", pa.binary()), ("n", pa.int64()), ("lattice", pa.float64())])


def word_counts(training: DataFrame) -> DataFrame:
    """Occurrences of every distinct token of ``text``; the end token is the empty word."""
    def count(batch: pa.RecordBatch) -> dict:
        found = Counter()
        for text in texts(batch.column(0)):
            found.update(text.lower().split())
        found[END] = batch.num_rows
        return {"word": list(found), "n": list(found.values())}

    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])
    counts = training.select("text").mapInArrow(per_batch(count, schema), "word binary, n long")
    return stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def fitted_pieces(counts: DataFrame, lattice: PieceLattice, passes: int = 2) -> np.ndarray:
    """Log piece weights refitted to the distinct words, starting from the vocabulary's scores."""
    weights = lattice.prior[:, None]

    def count(weights: np.ndarray):
        def run(batch: pa.RecordBatch) -> dict:
            words = [w for w in batch.column(0).to_pylist() if w]
            used = lattice.expected_counts(words, np.ones((len(words), 1)), weights)[:, 0] if words else np.zeros(0)
            return {"piece": np.flatnonzero(used), "n": used[used > 0]}
        return run

    schema = pa.schema([("piece", pa.int32()), ("n", pa.float64())])
    for _ in range(passes):
        rows = (counts.select("word").mapInArrow(per_batch(count(weights), schema), "piece int, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
        used = np.zeros_like(weights)
        used[rows["piece"].to_numpy(), 0] = rows["n"].to_numpy()
        weights = normalised(used)
    return weights


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The words above the lowest count (on a grid of quarter powers of two) that at most ``most`` words reach."""
    level = F.floor(4 * F.log2("n")).cast("int")
    total, lowest = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        lowest = row.level
    if lowest is None:
        return {}
    head = counts.where(level >= lowest).select("word", "n").toArrow()
    return dict(zip(head["word"].to_pylist(), head["n"].to_pylist()))


def score_texts(docs: DataFrame, train: Column, lattice: PieceLattice, head_words: int = 200_000) -> DataFrame:
    """Score all texts with a model learned from the rows where ``train`` is true.

    Returns ``doc_id``, ``trained`` (the row's ``train``), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    with every unseen word counted as 0.1), ``score`` (the learned model's log10 probability
    of the whole text) and ``vocabulary_score`` (that of the vocabulary's own weights).
    """
    docs = docs.select("doc_id", "text", train.alias("trained"))
    counts = word_counts(docs.where("trained"))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    ends = counts.where(F.col("word") == F.lit(bytearray(END))).first()
    n, v, weights = size.n, size.v, np.hstack([fitted_pieces(counts, lattice), lattice.prior[:, None]])
    end_share = ends.n / n if ends else 0.5
    base_total, total = np.log10(n + UNSEEN * (v + 1)), np.log10(n + max(v, 1))

    head = frequent_words(counts, head_words)
    number = {word: i for i, word in enumerate(head)}
    seen = np.array(list(head.values()), float)

    def lattice_log10(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of tokens by refitted pieces, end token included, and by the vocabulary's own scores."""
        refitted, own = np.full(len(words), np.log10(end_share)), np.zeros(len(words))
        real = [i for i, w in enumerate(words) if w]
        logs = lattice.log_probabilities([words[i] for i in real], weights) / np.log(10)
        refitted[real] = logs[:, 0] + np.log10(max(1 - end_share, 1e-9))
        own[real] = logs[:, 1]
        return refitted, own

    head_base = np.log10(seen + UNSEEN) - base_total
    head_lattice, head_own = lattice_log10(list(head))
    head_score = np.log10(seen + v * 10.0 ** head_lattice) - total

    @arrow_udf("struct<n_tokens:bigint,n_known:bigint,base:double,score:double,vocabulary_score:double,"
               "rare:array<struct<word:binary,n:bigint,lattice:double>>>")
    def scan(column: pa.Array) -> pa.Array:
        tokens, known, base, score, own, offsets = [], [], [], [], [], [0]
        words, times = [], []
        for text in texts(column):
            found = text.lower().split()
            found.append(END)
            ids = [number[w] for w in found if w in number]
            if len(ids) < len(found):
                rare = Counter(w for w in found if w not in number)
                words.extend(rare)
                times.extend(rare.values())
            tokens.append(len(found))
            known.append(len(ids))
            base.append(head_base[ids].sum() if ids else 0.0)
            score.append(head_score[ids].sum() if ids else 0.0)
            own.append(head_own[ids].sum() if ids else 0.0)
            offsets.append(len(words))
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        place = np.array([distinct[w] for w in words], np.int64)
        logs, rare_own = (x[place] for x in lattice_log10(list(distinct)))
        added = np.concatenate([[0.0], np.cumsum(rare_own * np.array(times, float))])
        own = np.array(own) + added[offsets[1:]] - added[offsets[:-1]]
        pairs = pa.StructArray.from_arrays(
            [pa.array(words, pa.binary()), pa.array(times, pa.int64()), pa.array(logs)], fields=list(RARE))
        return pa.StructArray.from_arrays(
            [pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
             pa.array(score, pa.float64()), pa.array(own, pa.float64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
            names=["n_tokens", "n_known", "base", "score", "vocabulary_score", "rare"])

    row = ["row", "doc_id", "trained", "n_tokens", "n_known", "base", "score", "vocabulary_score"]
    scanned = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "trained", scan("text").alias("s"))
    pairs = scanned.select("row", "doc_id", "trained", "s.*").select(*row, F.explode_outer("rare").alias("rare"))
    pairs = pairs.select(*row, "rare.word", F.col("rare.n").alias("times"), "rare.lattice")
    c = F.coalesce("seen", F.lit(0))
    model = F.when(c > 0, F.log10(c + v * F.pow(F.lit(10.0), F.col("lattice")))).otherwise(
        F.lit(float(np.log10(max(v, 1)))) + F.col("lattice"))
    add = lambda value: F.coalesce(F.sum(F.col("times") * value), F.lit(0.0))
    return (pairs.join(counts.withColumnRenamed("n", "seen"), "word", "left").groupBy(*row)
            .agg(add((c > 0).cast("long")).cast("long").alias("more_known"),
                 add(F.log10(c + UNSEEN) - float(base_total)).alias("more_base"),
                 add(model - float(total)).alias("more_score"))
            .select("doc_id", "trained", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"), (F.col("base") + F.col("more_base")).alias("base_score"),
                    (F.col("score") + F.col("more_score")).alias("score"), "vocabulary_score"))
