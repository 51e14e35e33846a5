"""Corpus jobs and the corpus pipeline on small made-up tables, with their own parameters."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcast.llm import jobs
from loadcast.llm.centroid_clusters import CentroidSearch
from loadcast.llm.fill_in_middle import UnitIndex
from loadcast.llm.repeated_passages import PassageAutomaton, drop_earlier_passages
from tests.llm import plain

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
needs_pieces = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def made_up_texts() -> dict:
    """Random words with copies, shared passages and lines, markers, and odd texts."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = text(130), text(500)
    texts = {i: f"{text(rng.randint(1, 80))}\nshared line\n{text(40)}" for i in range(30)}
    texts |= {30 + i: base for i in range(4)}
    texts |= {40 + i: base.replace(vocabulary[i], "changed") for i in range(6)}
    texts |= {50: f"{text(60)} {passage} {text(60)}", 51: passage, 52: f"{passage} {passage}", 53: f"{text(5)} {passage[40:]}"}
    texts |= {60: None, 61: "", 62: " \t\n", 63: "a", 64: "ab " * 3000, 65: "text with <S> inside", 66: "<<S <P", 67: "É😀 ß\u0085x",
              68: text(20_000), 69: " ".join(["same"] * 49), 70: " ".join(["same"] * 51), 71: " ".join(["same"] * 60)}
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder with small tables."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en", f"source{i % 3}", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(docs, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    benchmark = [(1, TEXTS[51][:300]), (2, "not in there"), (3, None)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i in (40, 41))) for i in TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    """The same tables without rows."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("documents", DOCUMENTS), ("embeddings", "vec_id long, embedding array<float>, label int")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_earlier_passages(spark, stored):
    assert rows(jobs.remove_repeated_passages(spark, stored)) == plain.earlier_passages_removed(TEXTS, 50)


@pytest.mark.parametrize("size", [2, 7])
def test_earlier_passages_of_other_lengths_with_clashing_columns_and_repeated_rows(spark, size):
    texts = {i: TEXTS[i] for i in (30, 31, 40, 50, 51, 60, 63, 70)}
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in texts.items()] * 2,
                                 "doc_id long, text string, anchor string, row_hash int")
    got = drop_earlier_passages(docs, size).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256)).collect()
    expected = plain.earlier_passages_removed(texts, size)
    assert sorted(map(tuple, got)) == sorted((i, *row) for i, row in expected.items() for _ in range(2))


def test_automaton_names_the_earliest_document():
    automaton = PassageAutomaton()
    automaton.add(b"a b c d".split(), 7)
    automaton.add(b"b c d e".split(), 3)
    assert list(automaton.earliest(b"a b c d e x b c".split(), 3)) == [(0, 1, 7), (1, 3, 3)]


def test_middles(spark, stored):
    assert rows(jobs.move_middles(spark, stored)) == {i: plain.middle_moved(i, t) for i, t in TEXTS.items()}


@pytest.mark.parametrize("block", [1, 3, 64])
def test_units_are_found_for_any_block_size(block):
    text = "ab, é😀 word  Xy1z"
    index = UnitIndex(text.encode(), block)
    starts = [0, 2, 3, 4, 5, 6, 7, 11, 12, 13, 15, 16, 17]
    assert [index.character(i) for i in range(index.n_units + 1)] == starts


def test_clusters_with_odd_vectors(spark, stored):
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.normal(size=64) + i % 5).tolist()) for i in range(150)]
    vectors += [(200, vectors[0][1]), (200, vectors[0][1]), (None, vectors[1][1]), (201, None), (202, [1.0] * 63),
                (203, [None] + [0.0] * 63), (204, [float("nan")] * 64), (205, [float("inf")] * 64), (206, [0.0] * 64)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3).write.parquet(
        f"{stored}/embeddings.parquet")
    order = lambda rs: sorted(map(tuple, rs), key=str)
    assert order(jobs.cluster_embeddings(spark, stored).collect()) == order(plain.clustered(vectors, 40, 64, 5))


def test_nearest_centroid_takes_the_smaller_number_on_ties():
    centroids = np.array([[4, 0], [0, 4], [4, 0], [-9, 9]])
    found, distance = CentroidSearch(centroids).nearest(np.array([[0, 0], [4, 1], [-9, 8]]))
    assert found.tolist() == [0, 0, 3] and distance.tolist() == [16, 1, 1]


def test_new_jobs_on_empty_tables(spark, empty):
    for job in (jobs.remove_repeated_passages, jobs.move_middles, jobs.cluster_embeddings):
        assert job(spark, empty).collect() == []


def test_lines_bytes_benchmark_and_quality(spark, stored):
    assert rows(jobs.deduplicate_lines(spark, stored)) == plain.common_lines_removed(TEXTS, 10)
    assert rows(jobs.remove_repeated_bytes(spark, stored)) == plain.repeats_removed(TEXTS, 400)
    items = {1: TEXTS[51][:300], 2: "not in there", 3: None}
    hits = plain.benchmark_hits(TEXTS, items, 10)
    assert rows(jobs.find_benchmark_passages(spark, stored)) == {
        i: (n, hit, len(found), plain.sha(",".join(found)), hit > 0) for i, (n, hit, found) in hits.items()}
    counts = {i: r[:5] for i, r in rows(jobs.judge_quality(spark, stored)).items()}
    assert counts == {i: plain.quality_counts(t) for i, t in TEXTS.items()}


def test_fingerprints(spark, stored):
    got = rows(jobs.group_near_duplicates(spark, stored))
    assert {i: r[0] for i, r in got.items()} == {i: f"{plain.simhash(t):016x}" for i, t in TEXTS.items()}
    assert {got[i][1] for i in range(30, 34)} == {30}


@needs_pieces
def test_pipeline_stages(spark, stored):
    docs = spark.read.parquet(f"{stored}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    lines = stages["line dedup"](spark, docs, stored)
    assert lines.columns == docs.columns and lines.where("text like '%shared line%'").isEmpty()
    single = {r.doc_id for r in stages["near-duplicates"](spark, docs, stored).collect()}
    assert single & {30, 31, 32, 33} == {30} and set(range(30)) <= single
    clean = {r.doc_id for r in stages["benchmark decontamination"](spark, docs, stored).collect()}
    assert clean == set(TEXTS) - {50, 51, 52} - ({53} if plain.benchmark_hits(TEXTS, {1: TEXTS[51][:300]}, 10)[53][1] else set())
    out = corpus_pipeline.run(spark, stored)
    assert out.columns == [*docs.columns, "token_ids"] and set(range(30)) <= {r.doc_id for r in out.collect()}
