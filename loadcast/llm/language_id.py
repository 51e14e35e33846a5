"""Language identification by piece probabilities summed over all segmentations.

Every language gets its own unigram probabilities over one fixed public piece
vocabulary.  They are the expected piece counts over all labelled texts, where a
word's segmentations share its count by their probability.  A text is scored by
the forward algorithm, which sums over all segmentations of its words.

Texts that are null or have no letter are ``und`` with score 0, as is every text
when no labelled text exists.  Repeated rows each get the same result.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import per_batch, texts
from loadcast.llm.piece_lattice import PieceLattice, normalised

UNKNOWN = "und"
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def learn_languages(labelled: DataFrame, lattice: PieceLattice, passes: int = 1) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (columns ``text`` and ``lang``) and their log piece weights, one column each.

    The table has one row per piece and one column per language, whatever the
    size of the corpus.
    """
    labelled = labelled.where("lang is not null").select("text", "lang")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    column = {lang: i for i, lang in enumerate(languages)}
    weights = np.repeat(lattice.prior[:, None], max(1, len(languages)), axis=1)

    def count(weights: np.ndarray):
        def run(batch: pa.RecordBatch) -> dict:
            known: dict[bytes, int] = {}
            ids: dict[int, list[np.ndarray]] = defaultdict(list)
            for text, lang in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
                ids[column[lang]].append(_numbered(text, known))
            counts = np.zeros((len(known), len(languages)))
            for lang, found in ids.items():
                counts[:, lang] = np.bincount(np.concatenate(found), minlength=len(known))
            used = lattice.expected_counts(list(known), counts, weights)
            piece, lang = np.nonzero(used)
            return {"piece": piece, "lang": lang, "n": used[piece, lang]}
        return run

    schema = pa.schema([("piece", pa.int32()), ("lang", pa.int32()), ("n", pa.float64())])
    for _ in range(passes if languages else 0):
        rows = (labelled.mapInArrow(per_batch(count(weights), schema), "piece int, lang int, n double")
                .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow())
        counts = np.zeros_like(weights)
        counts[rows["piece"].to_numpy(), rows["lang"].to_numpy()] = rows["n"].to_numpy()
        weights = normalised(counts)
    return languages, weights


def _numbered(text: bytes, known: dict[bytes, int]) -> np.ndarray:
    """The text's words as numbers; words not in ``known`` get the next ones."""
    return np.array([known.setdefault(w, len(known)) for w in text.lower().split()], np.int64)


def detect(languages: list[str], weights: np.ndarray, lattice: PieceLattice, text: str = "text") -> Column:
    """Column ``struct<lang, score>``: the likeliest language and its posterior under equal priors."""
    @arrow_udf("struct<lang:string,score:double>")
    def run(column: pa.Array) -> pa.Array:
        known: dict[bytes, int] = {}
        bodies = [t if has_letter(t) else b"" for t in texts(column)]
        ids = [_numbered(t, known) for t in bodies]
        logs = lattice.log_probabilities(list(known), weights)
        out = []
        for found in ids:
            if not len(found) or not languages:
                out.append({"lang": UNKNOWN, "score": 0.0})
                continue
            total = logs[found].sum(axis=0)
            best = int(total.argmax())
            out.append({"lang": languages[best], "score": float(1 / np.exp(total - total[best]).sum())})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return run(F.col(text))
