"""Quality rules for documents and for the hosts that serve them.

Each document is measured and held against fixed rules.  The failures of a rule
are then counted per host.  A host with few documents says little, so its
failure rate is shrunk towards the rate of all hosts with a beta prior whose
two parameters are fitted to the hosts' own rates by the method of moments.  A
host whose shrunk rate passes a limit is rejected with all its documents.

Everything is built from DataFrame functions.  Null texts have no words.  A
null host is no host: such documents are judged alone.  Repeated rows count
again and each keep their own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loadcast.llm.common import stored

SPACE = r"[\x09-\x0D ]+"
WINDOW = 8
RULES = ("too_short", "repetitive", "symbols", "repeated_lines")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``m`` of counts that the rules use to every row."""
    body = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x09-\x0D ]")
    words = F.filter(F.split(body, SPACE, -1), lambda w: w != "")
    lines = F.filter(F.split(body, "\n", -1), has_word)
    split = docs.select(F.struct("*").alias("doc"), words.alias("words"), lines.alias("lines"),
                        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).alias("symbols"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
        lambda at: F.xxhash64(F.slice("words", at, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    # Windows sorted by hash put equal ones side by side; most texts have none and skip the sort.
    ordered = hashed.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, at: F.struct(h.alias("h"), at.alias("at"))))))
    beside = lambda x, at: (F.get("windows", at - 1)["h"] == x["h"]) | (F.get("windows", at + 1)["h"] == x["h"])
    found = ordered.withColumn("windows", F.sort_array(F.transform(
        F.filter("windows", lambda x, at: F.coalesce(beside(x, at), F.lit(False))), lambda x: x["at"])))
    covered = F.aggregate(
        "windows", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda state, at: F.struct(at.alias("last"), (state["n"] + F.least(F.lit(WINDOW), at - state["last"])).alias("n")),
        lambda state: state["n"].cast("long"))
    return found.select("doc", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words")).alias("m"))


def rule_failures(m: Column, min_words: int = 20, max_repeat_percent: int = 30, max_symbols_per_word: float = 0.5,
                  max_dup_lines: int = 20) -> dict[str, Column]:
    """One condition per rule of ``RULES``; true where the document fails it."""
    return dict(zip(RULES, (
        m["n_words"] < min_words,
        100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"],
        m["n_symbols"] > max_symbols_per_word * m["n_words"],
        m["n_dup_lines"] > max_dup_lines)))


def host_rates(failures: DataFrame) -> DataFrame:
    """Shrunk failure rate of every host and rule, from rows of ``host`` and the rules' booleans."""
    hosts = stored(
        failures.where("host is not null").groupBy("host").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES]),
        "host-failures")
    moments = hosts.agg(*[f(F.col(r) / F.col("n")).alias(f"{r}_{k}") for r in RULES
                          for k, f in (("mean", F.avg), ("var", F.var_samp))]).first()
    rates = []
    for rule in RULES:
        mean, var = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_var"] or 0.0
        # No spread between hosts, or no failures at all, leaves the widest prior around the mean.
        strength = max(1.0, mean * (1 - mean) / var - 1) if var > 0 else 1.0
        rates.append(((F.col(rule) + mean * strength) / (F.col("n") + strength)).alias(rule))
    return hosts.select("host", *rates)


def judge_documents(docs: DataFrame, host: Column, max_rate: float = 0.8) -> DataFrame:
    """Measure every document and judge it by its own rules and by its host.

    Returns the columns of ``docs`` without its text as struct ``doc``, the
    counts, ``base_failed`` (the document is too short or repeats itself),
    ``host_failed`` (a rule's shrunk rate on its host passes ``max_rate``) and
    ``kept`` (neither).
    """
    measured = text_measures(docs.withColumn("judged_host", host))
    failed = rule_failures(F.col("m"))
    rows = stored(measured.select(F.col("doc").dropFields("text", "judged_host").alias("doc"),
                                  F.col("doc.judged_host").cast("string").alias("host"), "m",
                                  *[c.alias(r) for r, c in failed.items()]), "document-measures")
    rejected = (host_rates(rows).where(F.greatest(*RULES) > max_rate)
                .select("host", F.lit(True).alias("host_failed")))
    base = F.col("too_short") | F.col("repetitive")
    bad_host = F.coalesce("host_failed", F.lit(False))
    return rows.join(rejected, "host", "left").select(
        "doc", "m.*", base.alias("base_failed"), bad_host.alias("host_failed"), (~base & ~bad_host).alias("kept"))
