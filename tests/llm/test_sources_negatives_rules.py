"""Source divergence, hard negatives and quality rules against plain Python, on small and odd rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundsift.llm import boosted_rules, divergence, hard_negatives

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_divergence(rows, least_docs, most_terms):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()

    def shares(counts, kept):
        total = sum(counts[t] for t in kept)
        return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

    def ranked(lang, source, part, values):
        order = sorted(values, key=lambda item: (-values[item], item.encode()))
        return {(lang, source, part, item, values[item], rank) for rank, item in enumerate(order, 1)}

    for lang in {lang for lang, _ in uses}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {source: shares(counts, kept) for (of, source), counts in uses.items() if of == lang}
        whole = shares(sum((uses[lang, s] for s in own), Counter()), kept)
        for s, p in own.items():
            pairs = {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in own.items() if o != s}
            above = {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept if uses[lang, s][t] and p[t] > whole[t]}
            found |= ranked(lang, s, "pair", pairs)
            found |= {row for row in ranked(lang, s, "term", above) if row[-1] <= most_terms}
    return found


def test_divergence_equals_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(divergence, "MOST_ENTRIES", 50)
    rng = np.random.default_rng(11)
    words = ["the", "The", "ÉTÉ", "été", "x1y", "don't", "漢字", "b", "c", "d", "zz", "q"]
    rows = [(f"l{i % 2}", f"s{i % 5}", " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(150)]
    rows += [(None, None, None), (None, "", "the the"), ("l0", "silent", "12 !"), ("lone", "a", "once"), ("lone", "b", ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit("x"), "value": F.lit(1)})
    found = {tuple(r) for r in divergence.source_divergence(docs, most_terms=4).collect()}
    assert found == plain_divergence(rows, 3, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def plain_negatives(rows, anchors, most):
    usable = {i: (label, np.floor(256 * np.array(v))) for i, label, v in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor in (i for i in usable if i in anchors):
        label, at = usable[anchor]
        score = {i: int(sum(a * b for a, b in zip(v, at))) for i, (_, v) in usable.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if usable[i][0] == label][:most]:
            top = score[positive]
            others = [i for i in order if usable[i][0] != label and 80 * top <= 100 * score[i] <= 100 * top]
            found |= {(anchor, positive, k, i, top, score[i]) for k, i in enumerate(others[:most], 1)}
    return found


@pytest.mark.parametrize("in_tree", [3, 1_000])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, in_tree):
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_TREE", in_tree)
    monkeypatch.setattr(hard_negatives, "BYTES_AT_ONCE", 10_000)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 64)
    rng = np.random.default_rng(13)
    centres = rng.normal(size=(6, 8))
    # Close groups, in which the tree's edges are short, with equal rows among them.
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 6] + rng.normal(size=8) / 50).tolist()) for i in range(300)]
    rows += [(300 + i, 1, rows[i][2]) for i in range(30)]
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [None] * 8), (403, 2, [float("nan")] * 8), (None, 1, rows[0][2]), (404, 2, [1.0, 2.0]), (405, 1, [])]
    frame = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumn("score", F.lit("x"))
    found = hard_negatives.hard_negatives(frame.repartition(3), F.col("vec_id") % 9 == 0)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, set(range(0, 410, 9)), 5)
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_bounds_leave_rows_out():
    rng = np.random.default_rng(17)
    x = rng.normal(size=(500, 16))
    tree = {"edge": np.array([np.inf, 0.01]), "parent": np.array([0, 0]), "vector": np.stack([x[0], x[0] + 0.0025])}
    exact, low = tree["vector"] @ x.T, np.full(2, 8.0)
    scores = hard_negatives.bounded_scores(x, tree, low, np.full(2, np.inf))
    within = exact >= 8
    assert np.allclose(scores[within], exact[within]) and (scores[~within] < 8).all() and (scores[1] != exact[1]).sum() > 300


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_rule_counts_and_limits(spark):
    texts = [
        None, "", "a", "a a a a", "é😀 # x\né😀 # x\n \n \n", "a b c a b c d", "one\x0btwo three", "w " * 30_000,
        " ".join(f"w{i}" for i in range(49)), " ".join(f"w{i}" for i in range(50)),
    ]
    rows = list(enumerate(texts)) + [(9, texts[9]), (None, texts[9])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"rules": F.lit("x"), "kept": F.lit("y")})
    none = spark.createDataFrame([(None, 1), (3, None)], "doc_id bigint, quality int")
    found = boosted_rules.with_quality_rules(docs, none).select("text", "kept", "rules.*", F.col("rules.kept").alias("stays")).collect()
    assert len(found) == len(rows)
    for row in found:
        counts = plain_counts(row.text)
        assert tuple(row[c] for c in boosted_rules.COUNTS) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and row.stays == (not row.base_failed)
    assert boosted_rules.with_quality_rules(docs.limit(0), none).count() == 0


def test_trees_keep_to_their_directions():
    rng = np.random.default_rng(19)
    x = rng.uniform(size=(3_000, 3))
    kept = ((x[:, 0] < 0.5) ^ (rng.uniform(size=3_000) < 0.1) | (np.abs(x[:, 1] - 0.5) < 0.1)).astype(float)
    trees = boosted_rules.fit_trees(x, kept, np.array([-1, 0, 1]))
    steps = np.linspace(0, 1, 101)
    for base in rng.uniform(size=(50, 3)):
        for column, sign in ((0, -1), (2, 1)):
            along = np.repeat(base[None], len(steps), axis=0)
            along[:, column] = steps
            assert (np.diff(trees.chance(along)) * sign >= -1e-12).all()
    assert ((trees.chance(x) >= 0.5) == kept).mean() > 0.9


def test_rules_find_held_out_faults(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = boosted_rules.with_quality_rules(docs, labels.filter("doc_id % 2 = 0")).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    judged = found.filter("not rules.base_failed").select("quality", F.col("rules.kept").cast("int").alias("kept")).collect()
    assert len(judged) > 50 and np.mean([r.quality == r.kept for r in judged]) > 0.95
