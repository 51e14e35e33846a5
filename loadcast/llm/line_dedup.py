"""Removal of lines that many documents share.

Counts of line hashes live in levelled sorted runs under one folder.  A batch
of documents merge-anti-joins the runs: lines already known to be common drop
out, the rest add their counts as a new run, which also marks the lines that
have now become common.  When a level is full, its runs are summed into one run
of the next level.  A later batch can reopen the folder and go on counting.

Runs are bucketed by line, so only the new batch is shuffled for the join.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case.  Null or empty texts are one empty line.  Each input row counts as
a document, so a repeated row counts again.  Texts of any length are cut whole;
a table without rows gives no rows.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import ROW_KEY, packed, stored, texts
from loadcast.session import new_run_dir

RUN_SCHEMA = "line binary, n_docs bigint, common boolean"
KEPT_TYPE = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])


def line_hash(line: bytes, min_chars: int = 1) -> bytes | None:
    """128-bit hash of a line's key, or None if the key is shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < min_chars or (min_chars > 1 and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


class LineRuns:
    """Levelled runs of ``(line, n_docs, common)`` under ``path``, bucketed and sorted by line.

    Each batch ends by writing the list of valid runs as a new version, so a
    batch that is cut short leaves the version before it in force.  Runs that
    were summed into a larger one stay on disk, unlisted.
    """

    VERSION = "level int, run string, buckets int, min_docs int"

    def __init__(self, spark: SparkSession, path: str, min_docs: int, fanout: int = 4):
        self.spark, self.path, self.min_docs, self.fanout = spark, path.rstrip("/"), min_docs, fanout
        self.version, self.runs = 0, []
        try:
            versions = spark.read.schema(f"{self.VERSION}, version int").parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        self.version = versions.agg(F.max("version")).first()[0] or 0
        listed = versions.where(F.col("version") == self.version).orderBy("level", "run").collect()
        if any(r.min_docs != min_docs for r in listed):
            raise ValueError(f"the runs in {path} mark lines of {listed[0].min_docs} documents, not {min_docs}")
        self.runs = [(r.level, r.run, r.buckets) for r in listed]

    def common(self) -> DataFrame:
        """Lines counted in at least ``min_docs`` documents so far."""
        return self._rows(self.runs).where("common").select("line")

    def add(self, lines: DataFrame) -> None:
        """Count a batch with one row per document and line."""
        self.runs.append((0, self._write(self._counted(lines)), self._buckets()))
        level = 0
        while len(full := [r for r in self.runs if r[0] == level]) >= self.fanout:
            summed = self._rows(full).groupBy("line").agg(F.sum("n_docs").alias("n_docs"),
                                                          F.max("common").alias("common"))
            self.runs = [r for r in self.runs if r[0] != level]
            level += 1
            self.runs.append((level, self._write(summed), self._buckets()))
        self.version += 1
        self.spark.createDataFrame([(*r, self.min_docs) for r in self.runs], self.VERSION).coalesce(1).write.parquet(
            f"{self.path}/versions/version={self.version}")

    def _counted(self, lines: DataFrame) -> DataFrame:
        """Counts of the batch's lines that no run marks as common yet."""
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs")).withColumn("total", F.col("n_docs"))
        for _, run, buckets in self.runs:
            earlier = self._table(run, buckets).select(
                "line", F.col("n_docs").alias("earlier"), F.col("common").alias("known"))
            counts = (counts.join(earlier, "line", "left").where(~F.coalesce("known", F.lit(False)))
                      .select("line", "n_docs", (F.col("total") + F.coalesce("earlier", F.lit(0))).alias("total")))
        return counts.select("line", "n_docs", (F.col("total") >= self.min_docs).alias("common"))

    def _buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, counts: DataFrame) -> str:
        """Write a run; dropping the table forgets its name only, as the files lie outside the warehouse."""
        run = uuid.uuid4().hex
        name = f"line_run_{run}"
        (counts.write.bucketBy(self._buckets(), "line").sortBy("line").format("parquet")
         .option("path", f"{self.path}/runs/{run}").saveAsTable(name))
        self.spark.sql(f"DROP TABLE {name}")
        return run

    def _table(self, run: str, buckets: int) -> DataFrame:
        """A run with its buckets known to Spark; only a table definition can tell it, and it is needed just once."""
        name = f"line_run_{uuid.uuid4().hex}"
        location = f"{self.path}/runs/{run}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({RUN_SCHEMA}) USING parquet CLUSTERED BY (line) SORTED BY (line) "
                       f"INTO {buckets} BUCKETS LOCATION '{location}'")
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def _rows(self, runs: list[tuple]) -> DataFrame:
        """All rows of some runs, read as plain files."""
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(*[f"{self.path}/runs/{run}" for _, run, _ in runs])


def common_hits(lines: DataFrame, common: DataFrame, most_hot: int = 1000) -> DataFrame:
    """Rows of ``lines`` whose line is common.

    The most frequent lines of a sample, at most ``most_hot``, are matched by
    broadcast, so that a line of every document stays spread over all tasks;
    the others meet their match in a shuffle.  The sample decides only where a
    row is matched, never whether.
    """
    hot = stored(lines.sample(0.01, seed=0).groupBy("line").count().orderBy(F.desc("count"), "line").limit(most_hot)
                 .select("line"), "hot-lines")
    hot_common = stored(common.join(F.broadcast(hot), "line", "left_semi"), "hot-common-lines")
    return (lines.join(F.broadcast(hot_common), "line", "left_semi")
            .unionByName(lines.join(F.broadcast(hot), "line", "left_anti").join(common, "line", "left_semi")))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4,
                      runs_path: str | None = None) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents.

    With ``runs_path``, documents of earlier calls with that folder count too,
    and those of this call will count in later ones.

    Returns the columns of ``docs`` as struct ``doc``, its text before removal
    included, with ``n_lines`` (before), ``n_dropped`` and the remaining
    ``text``.
    """
    @arrow_udf("array<binary>")
    def distinct_lines(column: pa.Array) -> pa.Array:
        return pa.array([list({line_hash(x, min_chars) for x in t.split(b"\n")} - {None}) for t in texts(column)],
                        pa.list_(pa.binary()))

    @arrow_udf("n_lines long, n_dropped long, text string")
    def without(column: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, hashes in zip(texts(column), dropped.to_pylist()):
            lines = text.split(b"\n")
            gone = set(hashes or ())
            kept = [x for x in lines if line_hash(x, min_chars) not in gone] if gone else lines
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8", "replace")))
        return pa.array([dict(zip(("n_lines", "n_dropped", "text"), row)) for row in rows], KEPT_TYPE)

    rows = packed(docs)
    lines = stored(
        rows.select(*ROW_KEY, F.explode(distinct_lines("doc.text")).alias("line"))
        .withColumn("batch", F.pmod("row_hash", F.lit(batches)).cast("int")),
        "lines", partition_by="batch")
    runs = LineRuns(docs.sparkSession, runs_path or new_run_dir(docs.sparkSession, "line-runs"), min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("line"))
    dropped = (common_hits(lines, runs.common())
               .groupBy(*ROW_KEY).agg(F.collect_set("line").alias("dropped")))
    return (rows.join(dropped, ROW_KEY, "left")
            .select("doc", without("doc.text", "dropped").alias("out")).select("doc", "out.*"))
