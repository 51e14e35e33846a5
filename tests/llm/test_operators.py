"""Corpus operators against direct versions on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.llm.decontamination import mark_benchmark_words
from loadcast.llm.language_id import UNKNOWN, detect, learn_languages
from loadcast.llm.line_dedup import LineRuns, common_hits, drop_common_lines
from loadcast.llm.lm_scoring import score_texts
from loadcast.llm.near_duplicates import connected, group_similar, keep_one_per_group, similar_links
from loadcast.llm.piece_lattice import PieceLattice, default_model, normalised
from loadcast.llm.quality_rules import judge_documents
from loadcast.llm.repeated_bytes import drop_repeated_bytes
from loadcast.llm.sentencepiece_codec import build_tokenizer, decode, encode, encode_and_verify
from loadcast.llm.toxicity import fit_severity, severity
from loadcast.llm.url_filter import judge_pages, walked
from tests.llm import plain

SCHEMA = "doc_id long, text string, n_words string, row_hash int"
needs_pieces = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def made_up_texts() -> dict:
    """Random words with copies, near copies, shared lines and passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = text(120), text(400)
    texts = {i: f"{text(rng.randint(1, 60))}\n Shared LINE {i % 3}\t\n{text(30)}" for i in range(40)}
    texts |= {40 + i: base for i in range(3)}
    texts |= {50 + i: base.replace(" ", "  ", i).replace(vocabulary[i], "x", 1) for i in range(6)}
    texts |= {60: text(50) + passage + text(50), 61: passage + "!", 62: text(9) + passage * 2}
    texts |= {70: None, 71: "", 72: " \t\n\n", 73: "a", 74: "a" * 3000, 75: "# $ %\n#\n#\n" * 30, 76: base + " " + text(20000),
              77: " É ß\u0085", 78: "Ab ab AB " * 200}
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Texts beside two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "own", 1) for k, t in TEXTS.items()], SCHEMA).repartition(3)


def rows(df, *columns) -> dict:
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.select("doc.doc_id", *columns).collect()}


def test_common_lines(docs):
    got = drop_common_lines(docs, min_docs=10).withColumn("sha", F.sha2("text", 256))
    assert rows(got, "n_lines", "n_dropped", "sha") == plain.common_lines_removed(TEXTS, 10)


def test_line_runs_go_on_counting_when_reopened(spark, tmp_path):
    """Seven made-up batches, each counted by a new store object, give the counts of one pass."""
    rng = random.Random(3)
    batches = [[f"line {min(rng.randrange(40), rng.randrange(40))}".encode() for _ in range(30)] for _ in range(7)]
    path = str(tmp_path / "it's shared")
    seen = []
    for batch in batches:
        runs = LineRuns(spark, path, min_docs=6, fanout=3)
        runs.add(spark.createDataFrame([(line,) for line in batch], "line binary"))
        seen += batch
        got = [bytes(r.line) for r in LineRuns(spark, path, min_docs=6).common().collect()]
        assert sorted(got) == sorted({line for line in seen if seen.count(line) >= 6})
    assert {level for level, _, _ in runs.runs} == {0, 1}
    with pytest.raises(ValueError, match="6 documents"):
        LineRuns(spark, path, min_docs=7)


def test_only_the_new_batch_is_shuffled_to_meet_the_runs(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), min_docs=2)
    batch = spark.range(50).select(F.col("id").cast("string").cast("binary").alias("line"))
    runs.add(batch)
    runs.add(batch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = runs._counted(batch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1


@pytest.mark.parametrize("most_hot", [1000, 1])
def test_common_hits_keep_every_row_of_a_frequent_line(spark, most_hot):
    lines = spark.range(20000).select("id", F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 500)
                                      .cast("string").cast("binary").alias("line"))
    common = spark.createDataFrame([(b"0",), (b"7",), (b"absent",)], "line binary")
    got = sorted(r.id for r in common_hits(lines, common, most_hot).collect())
    assert got == [i for i in range(20000) if i % 3 == 0 or i % 500 in (0, 7)]


def test_later_documents_lose_lines_that_earlier_ones_made_common(spark, tmp_path):
    first = spark.createDataFrame([(i, "shared\nown %d" % i) for i in range(3)], "doc_id long, text string")
    later = spark.createDataFrame([(9, "new\nSHARED ")], "doc_id long, text string")
    assert {r.text for r in drop_common_lines(first, 3, runs_path=str(tmp_path)).collect()} == {"own 0", "own 1", "own 2"}
    assert [r.text for r in drop_common_lines(later, 3, runs_path=str(tmp_path)).collect()] == ["new"]
    assert [r.text for r in drop_common_lines(later, 3).collect()] == ["new\nSHARED "]


@pytest.mark.parametrize("blocks", [100_000, 20])
def test_benchmark_words_in_any_number_of_blocks(spark, docs, blocks):
    items = {1: TEXTS[61][30:200], 2: "a", 3: "AB ab, ab!", 10: TEXTS[61][100:160], 4: None, 5: "not in there"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = rows(mark_benchmark_words(docs, benchmark, block_windows=blocks), "n_words", "n_hit", "items")
    assert got == plain.benchmark_hits(TEXTS, items, 10)


def test_repeated_bytes(docs):
    got = rows(drop_repeated_bytes(docs, 100).withColumn("sha", F.sha2("kept", 256)),
               "n_bytes", "n_removed", "n_spans", "sha")
    assert got == plain.repeats_removed(TEXTS, 100)


def test_quality_counts_and_hosts(spark, docs):
    host = F.when(F.col("doc_id") < 40, "good").when(F.col("doc_id") == 70, None).otherwise("mixed")
    got = judge_documents(docs, host)
    assert rows(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == {
        k: plain.quality_counts(t) for k, t in TEXTS.items()}
    many = spark.createDataFrame([(i, "too short" if i < 50 else "w%d " % i * 1 + " ".join(map(str, range(30))), "a" if i < 51 else "b")
                                  for i in range(100)], "doc_id long, text string, source string")
    verdicts = rows(judge_documents(many, F.col("source")), "base_failed", "kept")
    assert verdicts[50] == (False, False) and verdicts[60] == (False, True) and verdicts[0] == (True, False)


def test_near_duplicate_groups(docs):
    got = {r.doc_id: (r["print"] % 2**64, r.group_id) for r in group_similar(docs).collect()}
    prints = {k: plain.simhash(t) for k, t in TEXTS.items()}
    groups = plain.near_groups(prints, 3)
    assert got == {k: (prints[k], groups[k]) for k in TEXTS}
    assert {r.doc_id for r in keep_one_per_group(docs.unionByName(docs)).collect()} == set(groups.values())
    assert keep_one_per_group(docs.unionByName(docs)).count() == len(set(groups.values()))


@pytest.mark.parametrize("block", [8192, 4])
def test_links_join_chains_of_fingerprints(spark, block):
    """Random fingerprints and chains whose neighbours differ in at most three bits."""
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for start in range(0, 60, 20):
        value = prints[start]
        for _ in range(15):
            for bit in rng.sample(range(64), 3):
                value ^= 1 << bit
            prints.append(value)
    prints = dict(enumerate(dict.fromkeys(prints)))
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints.values()], "print long")
    roots = {r.node % 2**64: r.root % 2**64 for r in connected(similar_links(table, 3, block)).collect()}
    groups = plain.near_groups(prints, 3)
    same = lambda of: {frozenset(p for p in prints.values() if of[p] == root) for root in set(of.values())}
    assert same({p: roots.get(p, p) for p in prints.values()}) == same({prints[k]: g for k, g in groups.items()})


def test_page_rules_and_links(spark):
    link = '<a href="//{}/x">'.format
    pages = spark.createDataFrame([
        (1, "http://A.net", ""), (2, "http://a.net/x?y", ""), (3, "https://w.example.net/en/1", ""), (4, None, None),
        (5, "no scheme", ""), (6, "http://farm.com/1", link("spam.bad.net")), (7, "http://ok.com/", link("w.example.net")),
        (8, "http://spam.bad.net/", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_pages(pages, rules).select(
        "page.page_id", "host", "path", "rule", "verdict").collect()}
    assert got[1][:3] == ("a.net", "", None) and got[2] == ("a.net", "/x", "net/", "block")
    assert got[3] == ("w.example.net", "/en/1", "example.net/en/", "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[7][3] == "allow" and got[6][3] == "block"


@pytest.mark.parametrize("blocked", [20, 200])
def test_hosts_are_judged_by_links_for_any_number_of_blocked_hosts(spark, blocked):
    """Farms link only to blocked hosts, gates only to farms, the other hosts to one blocked host among four."""
    rng = random.Random(8)
    bad, good = [f"b{i}.net" for i in range(blocked)], [f"www.g{i}.org" for i in range(200)]
    page = lambda *hosts: " ".join(f'<a href="http://{h}/">' for h in hosts)
    made = [(f"http://www.farm{i}.com/", page(*rng.sample(bad, 1 + i % 3))) for i in range(20)]
    made += [(f"http://www.gate{i}.com/", page(f"www.farm{i}.com")) for i in range(5)]
    made += [(f"http://{h}/", page(rng.choice(bad), *rng.sample(good, 3))) for h in good + bad]
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    got = judge_pages(spark.createDataFrame(made, "url string, html string"), rules).select("host", "verdict").collect()
    assert {r.host for r in got if r.verdict == "block"} == {
        *bad, *(f"www.farm{i}.com" for i in range(20)), *(f"www.gate{i}.com" for i in range(5))}


def test_chances_on_a_long_chain_are_precise_for_every_host(spark):
    edges = [("distrust", f"h{i}", f"h{i - 1}", False) for i in range(1, 13)]
    marks = spark.createDataFrame([("distrust", "h0", 1.0)], "kind string, host string, share double")
    met = walked(spark.createDataFrame(edges, "kind string, host string, next string, family boolean"), marks).collect()
    assert {r.host: r.met for r in met} == pytest.approx({f"h{i}": 0.55 ** (i - 1) for i in range(1, 13)}, abs=1e-4)


@needs_pieces
def test_pieces_equal_the_original_library_and_decode_back(docs):
    from sentencepiece import SentencePieceProcessor

    tokenizer, original = build_tokenizer(default_model()), SentencePieceProcessor(model_file=default_model())
    got = docs.withColumn("ids", encode(tokenizer)).withColumn("back", decode(tokenizer)).withColumn(
        "verified", encode_and_verify(tokenizer)).collect()
    for row in got:
        assert row.ids == original.encode(row.text or "") and row.back == (row.text or "")
        assert row.verified.ids == row.ids and row.verified.round_trip


@needs_pieces
def test_word_probability_sums_all_segmentations():
    lattice = PieceLattice([b" ", b" a", b"a", b"b", b"ab", b" ab"], np.log([1.0, 2, 3, 4, 5, 6]))
    p = np.array([1, 2, 3, 4, 5, 6]) / 21
    total = p[0] * (p[2] * p[3] + p[4]) + p[1] * p[3] + p[5]
    assert np.allclose(lattice.log_probabilities([b"ab"], lattice.prior[:, None]), np.log(total))
    used = lattice.expected_counts([b"ab"], np.array([[3.0]]), lattice.prior[:, None])[:, 0]
    assert np.isclose(used[5], 3 * p[5] / total) and np.isclose(used @ [1, 2, 1, 1, 2, 3], 9)


@needs_pieces
def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    words = {"en": "the and house with water light over", "de": "der und haus mit wasser licht über"}
    made = [(i, lang, " ".join(rng.choices(words[lang].split(), k=12))) for i in range(60) for lang in words]
    table = spark.createDataFrame(made, "doc_id long, lang string, text string")
    lattice = PieceLattice.from_model(default_model())
    languages, weights = learn_languages(table.where("doc_id < 40"), lattice)
    found = table.where("doc_id >= 40").select("lang", detect(languages, weights, lattice).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) > 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(detect(languages, weights, lattice).alias("f"))
    assert {r.f.lang for r in odd.collect()} == {UNKNOWN}
    assert learn_languages(table.where("false"), lattice)[0] == []


@needs_pieces
@pytest.mark.parametrize("head", [100_000, 10])
def test_base_scores_for_any_number_of_frequent_words(docs, head):
    from collections import Counter
    from math import log10

    tokens = {k: [w.lower() for w in (t or "").encode().split()] + [b""] for k, t in TEXTS.items()}
    counts = Counter(w for k, ws in tokens.items() if k % 4 for w in ws)
    n, v = sum(counts.values()), len(counts)
    lattice = PieceLattice.from_model(default_model())
    distinct = sorted({w for ws in tokens.values() for w in ws if w})
    alone = dict(zip(distinct, lattice.log_probabilities(distinct, lattice.prior[:, None])[:, 0] / np.log(10)))
    weights, learned = lattice.prior[:, None], sorted(w for w in counts if w)
    for _ in range(2):
        weights = normalised(lattice.expected_counts(learned, np.ones((len(learned), 1)), weights))
    ends = counts[b""] / n
    pieced = (1 - ends) * np.exp(lattice.log_probabilities(distinct, weights)[:, 0])
    model = {w: log10((counts[w] + v * p) / (n + v)) for w, p in [*zip(distinct, pieced), (b"", ends)]}
    scored = score_texts(docs, F.col("doc_id") % 4 != 0, lattice, head)
    for row in scored.collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert np.isclose(row.base_score, sum(log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert np.isclose(row.vocabulary_score, sum(alone[w] for w in own if w))
        assert np.isclose(row.score, sum(model[w] for w in own))


@needs_pieces
def test_held_out_texts_of_known_words_score_like_the_corpus(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(50)]
    made = [(i, " ".join(rng.choices(words, k=40))) for i in range(200)]
    scored = score_texts(spark.createDataFrame(made, "doc_id long, text string"), F.col("doc_id") % 10 != 0,
                         PieceLattice.from_model(default_model()))
    held_out = scored.where("not trained").collect()
    assert len(held_out) == 20 and all(1.05 * r.base_score < r.score < 0 for r in held_out)


def test_severity_of_held_out_texts(spark):
    """Invented insults stand for toxic words."""
    rng = random.Random(4)
    plain_words, insults = [f"word{i}" for i in range(50)], ["zonk", "blarg", "fwip"]
    text = lambda grade: " ".join(rng.choices(plain_words, k=30) + rng.choices(insults, k=3 * grade))
    made = [(text(g), g) for g in [0] * 300 + [1] * 60 + [2] * 40]
    model = fit_severity(spark.createDataFrame(made, "text string, grade int"))
    assert set(model.weights) == {w.encode() for w in insults} and list(model.thresholds) == sorted(model.thresholds)
    tests = [("word1 word2", False), ("word3 zonk word4", True), ("Fwip! blarg", True), (None, False), ("", False)]
    got = spark.createDataFrame(tests, "text string, toxic boolean").select("toxic", severity(model).alias("s")).collect()
    assert [r.toxic for r in got] == [r.s.toxic for r in got]
    assert not fit_severity(spark.createDataFrame(made[:5], "text string, grade int")).weights


def test_toxic_words_of_a_rare_language(spark):
    """Invented insults stand for toxic words; one of them is in 1% of the toxic texts."""
    rng = random.Random(6)
    text = lambda *insults: " ".join([*rng.choices([f"word{i}" for i in range(50)], k=20), *insults])
    long_text = " ".join(f"chance{i}" for i in range(600))
    made = [(text(), 0) for _ in range(3000)] + [(text("zonk"), 1) for _ in range(792)]
    made += [(text("blargo"), 1) for _ in range(8)] + [(long_text, 1)] * 40
    model = fit_severity(spark.createDataFrame(made, "text string, grade int"))
    assert set(model.weights) == {b"zonk", b"blargo"}


def test_every_toxic_word_counts(spark):
    """Invented insults stand for toxic words: one beside 600 clearer ones that share long texts."""
    rng = random.Random(7)
    text = lambda *insults: " ".join([*rng.choices([f"word{i}" for i in range(50)], k=20), *insults])
    many = [f"zonk{i}" for i in range(600)]
    made = [(text(), 0) for _ in range(900)] + [(text(*many), 1) for _ in range(60)] + [(text("blargo"), 1) for _ in range(20)]
    model = fit_severity(spark.createDataFrame(made, "text string, grade int"))
    assert set(model.weights) == {w.encode() for w in [*many, "blargo"]}
    found = spark.createDataFrame([("word1 blargo",)], "text string").select(severity(model)["toxic"]).first()
    assert found[0]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert drop_common_lines(none).count() == drop_repeated_bytes(none).count() == keep_one_per_group(none).count() == 0
    assert judge_documents(none, F.lit("x")).count() == mark_benchmark_words(none, items).count() == 0
    assert mark_benchmark_words(docs, items).where("n_hit > 0").count() == 0
