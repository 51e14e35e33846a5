"""Turn raw documents into training tokens, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)``, works on every row that the stage
before it kept, and returns a DataFrame.  :func:`run` writes each stage's result
as Parquet and reads it back as the next one's documents, so a lost executor
never sends the work back past the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.llm.common import stored
from loadcast.llm.decontamination import mark_benchmark_words
from loadcast.llm.jobs import severity_model
from loadcast.llm.line_dedup import drop_common_lines
from loadcast.llm.near_duplicates import keep_one_per_group
from loadcast.llm.piece_lattice import default_model
from loadcast.llm.sentencepiece_codec import build_tokenizer, encode
from loadcast.llm.toxicity import severity
from loadcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely harmless than toxic."""
    model = severity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(~severity(model)["toxic"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of all documents that ten or more of them share."""
    return drop_common_lines(docs, min_docs=10).select(
        *[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a ten-word passage of a benchmark item."""
    marked = mark_benchmark_words(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    return marked.where("n_hit = 0").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every document as ``token_ids``."""
    return docs.withColumn("token_ids", encode(build_tokenizer(default_model())))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
