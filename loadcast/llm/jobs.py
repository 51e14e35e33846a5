"""Corpus jobs over the stored tables: each applies one operator to a whole table.

Every job takes ``(spark, data_dir)`` and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.llm.centroid_clusters import cluster_vectors
from loadcast.llm.common import bucket
from loadcast.llm.decontamination import mark_benchmark_words
from loadcast.llm.fill_in_middle import fill_in_middle, restore
from loadcast.llm.language_id import detect, learn_languages
from loadcast.llm.line_dedup import drop_common_lines
from loadcast.llm.lm_scoring import score_texts
from loadcast.llm.near_duplicates import group_similar
from loadcast.llm.piece_lattice import PieceLattice, default_model
from loadcast.llm.quality_rules import judge_documents
from loadcast.llm.repeated_bytes import drop_repeated_bytes
from loadcast.llm.repeated_passages import drop_earlier_passages
from loadcast.llm.sentencepiece_codec import build_tokenizer, encode_and_verify
from loadcast.llm.toxicity import SeverityModel, fit_severity, labelled_sample, severity
from loadcast.llm.url_filter import judge_pages
from loadcast.sources.tables import read_table

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after lines shared by ten or more documents are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs, min_docs=10, min_chars=1).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside ten-word passages of benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_benchmark_words(docs, read_table(spark, data_dir, "benchmark"), window=10)
    return marked.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rule, and by its host's links where no rule fits."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return judge_pages(pages, rules).select("page.page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document with its own and its source's verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return judge_documents(docs, F.col("source")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failed")


def identify_languages(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = bucket(F.col("doc_id"), 4) == 2
    lattice = PieceLattice.from_model(model or default_model())
    languages, weights = learn_languages(docs.where(~held_out), lattice)
    return docs.select("doc_id", held_out.alias("held_out"), detect(languages, weights, lattice).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def score_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, bucket(F.col("doc_id"), 10) != 0, PieceLattice.from_model(model or default_model()))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "vocabulary_score")


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = severity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", severity(model).alias("s")).select("doc_id", "s.severity", "s.toxic")


def severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learn three grades from two labels: harmless, toxic, and toxic in a text that is also of poor quality."""
    grade = F.when(F.col("toxic") == 0, 0).when((F.col("toxic") == 1) & (F.col("quality") == 0), 2).when(
        F.col("toxic") == 1, 1)
    return fit_severity(labelled_sample(docs, labels.select("doc_id", grade.alias("grade"))))


def encode_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its exact text."""
    tokenizer = build_tokenizer(model or default_model())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", encode_and_verify(tokenizer).alias("e")).select(
        "doc_id", F.size("e.ids").cast("long").alias("n_tokens"), "e.ids", "e.round_trip")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id that near-duplicate links reach."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_similar(docs, shingle=3, distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("group_id").alias("component_id"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after strings of 400 bytes that occur twice are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_bytes(docs, size=400).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after passages of 50 words that an earlier one has are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_earlier_passages(docs, size=50).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def move_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's fill-in-the-middle form, and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    changed = docs.select("doc_id", fill_in_middle(F.col("text"), F.concat(F.lit("1:"), "doc_id")).alias("f"))
    return changed.select("doc_id", "f.n", "f.form", "f.prefix_chars", "f.middle_chars",
                          F.sha2("f.output", 256).alias("output_sha256"),
                          F.sha2(restore(F.col("f.output"), F.col("f.form")), 256).alias("restored_sha256"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding with 64 finite components."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    start = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return cluster_vectors(vectors, "embedding", start, k=40, size=64, rounds=5).select(
        "row.vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
