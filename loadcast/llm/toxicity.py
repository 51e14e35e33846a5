"""Severity of toxic language by cumulative-link ordinal regression.

The model predicts ordered grades, 0 for harmless.  One set of word weights is
shared by all grades; only the thresholds between them differ, so that
``P(grade > k) = sigmoid(w . x - t_k)``.  The features are sparse: the log counts
of the words whose presence raises the share of graded texts beyond chance,
scaled to unit length so that a single such word already counts in full.  A text's
expected severity is the sum of these probabilities over ``k``.

The model is fitted on a bounded sample of the labelled texts; every text is
scored whole.  Null and wordless texts have no features and get the severity of
an empty text.  Repeated rows each get the same result.  Without graded texts of
both kinds there is nothing to learn, and every severity is 0.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import per_batch, texts
from loadcast.llm.decontamination import words_of


def unit_length(counts) -> np.ndarray:
    """Log counts scaled to length one."""
    logs = np.log1p(np.fromiter(counts, float))
    return logs / max(np.linalg.norm(logs), 1e-9)


@dataclass
class SeverityModel:
    """Word weights shared by all grades, and the rising thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def chances(self, text: bytes) -> np.ndarray:
        """``P(grade > k)`` for every threshold."""
        counts = Counter(w for w in words_of(text) if w in self.weights)
        pull = sum(self.weights[w] * x for w, x in zip(counts, unit_length(counts.values())))
        return 1 / (1 + np.exp(np.clip(self.thresholds - pull, -500, 500)))


def telling_words(sample: DataFrame, least_z: float = 4.0, least_texts: int = 5) -> list[bytes]:
    """All words that graded texts hold clearly more often than harmless ones, in byte order.

    Copies of a text count once, with their highest grade.  A word must be in
    ``least_texts`` graded texts and in more graded than harmless ones.  Both
    keep chance words out and let words of rarer languages pass, whatever
    their share of all graded texts.
    """
    def count(batch: pa.RecordBatch) -> dict:
        found = [Counter(), Counter()]
        for text, grade in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
            found[grade > 0].update({*words_of(text), b""})
        words = list(found[0] | found[1])
        return {"word": words, "harmless": [found[0][w] for w in words], "graded": [found[1][w] for w in words]}

    schema = pa.schema([("word", pa.binary()), ("harmless", pa.int64()), ("graded", pa.int64())])
    distinct = sample.groupBy("text").agg(F.max("grade").alias("grade"))
    held = (distinct.mapInArrow(per_batch(count, schema), "word binary, harmless long, graded long")
            .groupBy("word").agg(F.sum("harmless").alias("harmless"), F.sum("graded").alias("graded")))
    texts_of = held.where(F.length("word") == 0).first()  # every text counts once for the empty word
    if texts_of is None or not texts_of.harmless or not texts_of.graded:
        return []
    n0, n1 = float(texts_of.harmless), float(texts_of.graded)
    pooled = (F.col("harmless") + F.col("graded")) / (n0 + n1)
    z = (F.col("graded") / n1 - F.col("harmless") / n0) / F.sqrt(pooled * (1 - pooled) * (1 / n0 + 1 / n1))
    often = (F.col("graded") >= least_texts) & (F.col("graded") > F.col("harmless"))
    rows = held.where((F.length("word") > 0) & (pooled < 1) & often & (z > least_z)).select("word").collect()
    return sorted(bytes(r.word) for r in rows)


def fit_severity(labelled: DataFrame, penalty: float = 1e-5, steps: int = 400) -> SeverityModel:
    """Fit the model to ``text`` and ``grade`` of a sample whose size the caller has bounded."""
    words = telling_words(labelled)
    if not words:
        return SeverityModel({}, np.array([np.inf]))
    column = {w: i for i, w in enumerate(words)}

    def features(batch: pa.RecordBatch) -> dict:
        found = [Counter(column[w] for w in words_of(t) if w in column) for t in texts(batch.column(0))]
        return {"word": [list(c) for c in found], "n": [list(c.values()) for c in found], "grade": batch.column(1)}

    schema = pa.schema([("word", pa.list_(pa.int32())), ("n", pa.list_(pa.int32())), ("grade", pa.int32())])
    rows = labelled.select("text", F.col("grade").cast("int")).mapInArrow(
        per_batch(features, schema), "word array<int>, n array<int>, grade int").collect()
    entries = (np.repeat(np.arange(len(rows)), [len(r.word) for r in rows]),
               np.concatenate([np.array(r.word, np.int64) for r in rows]),
               np.concatenate([unit_length(r.n) for r in rows]))
    weights, thresholds = _ordinal_fit(entries, len(words), np.array([r.grade for r in rows]), penalty, steps)
    return SeverityModel(dict(zip(words, weights.tolist())), thresholds)


def _ordinal_fit(entries: tuple[np.ndarray, np.ndarray, np.ndarray], w: int, grade: np.ndarray, penalty: float,
                 steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by Adam steps; the thresholds are a start and positive gaps, so they stay in order.

    ``entries`` are the text, word and value of every non-zero feature of ``w`` words.
    """
    text, word, value = entries
    shares = np.array([(grade > k).mean() for k in range(grade.max())])
    first = np.log((1 - shares) / shares)
    params = np.concatenate([np.zeros(w), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    sigmoid = lambda v: 1 / (1 + np.exp(-np.clip(v, -30, 30)))
    for step in range(1, steps + 1):
        limits = params[w] + np.concatenate([[0.0], np.cumsum(np.exp(params[w + 1:]))])
        edges = np.concatenate([[-np.inf], limits, [np.inf]])
        pull = np.bincount(text, value * params[word], len(grade))
        above, below = sigmoid(edges[grade + 1] - pull), sigmoid(edges[grade] - pull)
        above, below = np.where(grade == len(limits), 1.0, above), np.where(grade == 0, 0.0, below)
        chance = np.maximum(above - below, 1e-12)
        up, down = above * (1 - above) / chance, below * (1 - below) / chance
        by_limit = np.array([(down[grade == k + 1].sum() - up[grade == k].sum()) / len(grade) for k in range(len(limits))])
        gaps = np.cumsum(by_limit[::-1])[::-1][1:] * np.exp(params[w + 1:])
        by_word = np.bincount(word, value * (up - down)[text], w) / len(grade)
        slope = np.concatenate([by_word + penalty * params[:w], [by_limit.sum()], gaps])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        params[:w] = np.maximum(params[:w], 0.0)  # every chosen word speaks for a higher grade
    return params[:w], params[w] + np.concatenate([[0.0], np.cumsum(np.exp(params[w + 1:]))])


def labelled_sample(docs: DataFrame, grades: DataFrame, most: int = 20_000) -> DataFrame:
    """``text`` and ``grade`` of at most ``most`` documents; ``grades`` has ``doc_id`` and ``grade``.

    Documents are picked by the hash of their id.  A document with several
    grades has its highest.
    """
    picked = (grades.where("doc_id is not null and grade is not null").groupBy("doc_id")
              .agg(F.max("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "grade")


def severity(model: SeverityModel, text: str = "text") -> Column:
    """Column ``struct<severity, toxic>``: the expected grade, and whether any grade above 0 is likelier than none."""
    @arrow_udf("struct<severity:double,toxic:boolean>")
    def run(column: pa.Array) -> pa.Array:
        found = [model.chances(t) for t in texts(column)]
        return pa.array([{"severity": float(c.sum()), "toxic": bool(c[0] > 0.5)} for c in found],
                        pa.struct([("severity", pa.float64()), ("toxic", pa.bool_())]))

    return run(F.col(text))
