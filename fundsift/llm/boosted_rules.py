"""Quality rules for documents: fixed limits first, then boosted decision trees over text statistics.

The trees are fitted to a bounded sample of labelled documents.  Some statistics, such as the share
of repeated words, may only ever lower a document's chance to be kept: no split on them may turn out
the other way round, whatever the sample says.  The fitted trees are plain arrays with one entry for
each node, so a whole batch of documents goes down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Most labelled documents that the trees are fitted to.
TRAINING_DOCS = 10_000

# Texts of fewer words fail, and so do texts with a larger percentage of repeated words.
LEAST_WORDS = 50
MOST_REPEATED = 50

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first
CAPITALS, DIGITS = bytes(range(65, 91)), b"0123456789"
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
SENTENCE_ENDS = (b". ", b".\n", b"! ", b"? ")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Every statistic, and whether more of it may only lower the chance to be kept (-1) or may do either (0).
STATISTICS = {
    "symbols": -1, "dup_lines": -1, "repeated": -1, "stutter": -1, "capitals": -1, "marks": -1,
    "digits": 0, "word_length": 0, "distinct": 0, "sentences": 0, "line_words": 0, "words": 0,
}


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the values of ``STATISTICS`` for a text."""
    words = text.split()
    n = len(words)
    chars = len(text.translate(None, SPACES + CONTINUED))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    size, count = max(1, n), lambda those: len(text) - len(text.translate(None, those))
    shares = [
        symbols / size, dup_lines / max(1, len(lines)), repeated / size, sum(map(bytes.__eq__, words, words[1:])) / size,
        count(CAPITALS) / max(1, chars), count(MARKS) / size, count(DIGITS) / max(1, chars), chars / size,
        len(set(words)) / size, sum(map(text.count, SENTENCE_ENDS)) / size, n / max(1, len(lines)), float(np.log1p(n)),
    ]
    return [n, chars, symbols, dup_lines, repeated], shares


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of three which the text has twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    found = Counter(runs)
    if len(found) == len(runs):
        return 0
    again = np.fromiter((found[run] > 1 for run in runs), bool, len(runs))
    within = np.zeros(len(words), bool)
    for step in range(3):
        within[step : step + len(runs)] |= again
    return int(within.sum())


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth: each row of the arrays is a tree, with the children of node i at 2i+1 and 2i+2."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def chance(self, x: np.ndarray) -> np.ndarray:
        """For each row of ``x``, the chance to be kept."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), np.int64)
        row = np.arange(len(x))[:, None]
        while node.size and node[0, 0] < self.feature.shape[1]:
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        total = self.start + self.leaf[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total.clip(-30, 30)))


def fit_trees(x: np.ndarray, kept: np.ndarray, direction: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Trees for rows of statistics and whether each is kept (0 or 1), fitted by gradient boosting.

    ``direction`` is -1 for statistics that may only lower the chance, 1 for those that may only raise it, else 0.
    """
    share = (kept.sum() + 1) / (len(kept) + 2)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature, limit, leaf = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(x) else np.empty(0) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    score = np.full(len(x), start)
    for t in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = kept - chance, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            low, high = bounds[k]
            best = best_split(binned[:, rows], slope[rows], curve[rows], direction, low, high, bins)
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            if best is None:  # all rows go left
                node[rows] = 2 * k + 1
                continue
            f, cut, middle = best
            feature[t, k], limit[t, k] = f, edges[f][cut]
            node[rows] = 2 * k + 1 + (binned[f, rows] > cut)
            if direction[f]:
                down, up = (low, middle), (middle, high)
                bounds[2 * k + 1], bounds[2 * k + 2] = (down, up) if direction[f] > 0 else (up, down)
        for k in range(inner + 1):
            rows = node == inner + k
            leaf[t, k] = rate * np.clip(value_of(slope[rows].sum(), curve[rows].sum()), *bounds[inner + k])
        score += leaf[t, node - inner]
    return Trees(feature, limit, leaf, start)


def value_of(slope, curve):
    """What a leaf adds to the score, held back where few rows speak for it."""
    return slope / (curve + 1.0)


def best_split(binned, slope, curve, direction, low, high, bins):
    """(statistic, last bin on the left, value between both sides) of the most telling split that keeps to the directions."""
    best, found = 1e-3, None
    total = slope.sum(), curve.sum()
    for f, column in enumerate(binned):
        left = [np.bincount(column, part, bins).cumsum()[:-1] for part in (slope, curve)]
        right = [whole - part for whole, part in zip(total, left)]
        a, b = (np.clip(value_of(*side), low, high) for side in (left, right))
        gain = sum(v * s - v * v * (c + 1.0) / 2 for v, (s, c) in ((a, left), (b, right)))
        gain -= value_of(*total) * total[0] / 2
        rows = np.bincount(column, minlength=bins).cumsum()[:-1]
        gain[(rows < 5) | (rows > len(column) - 5) | ((b - a) * direction[f] < 0)] = -np.inf
        cut = int(gain.argmax())
        if gain[cut] > best:
            best, found = gain[cut], (f, cut, (a[cut] + b[cut]) / 2)
    return found


def as_bytes(batch: pa.Array) -> list[bytes]:
    return batch.cast(pa.binary()).to_pylist()


@F.arrow_udf(ArrayType(DoubleType()))
def statistics_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([statistics(text)[1] for text in as_bytes(batch)], pa.list_(pa.float64()))


def labelled_statistics(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``most`` labelled documents, picked by a hash of their ids."""
    known = labels.filter(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    known = known.select(F.col(doc_id).cast("string").alias("id"), F.col(label).cast("int").alias("kept")).groupBy("id").agg(F.min("kept").alias("kept"))
    picked = known.orderBy(F.xxhash64("id"), "id").limit(most)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.col(doc_id).cast("string").alias("id"), whole.alias("text")).join(F.broadcast(picked), "id")
    rows = texts.select("id", "kept", statistics_of("text").alias("x")).groupBy("id", "kept").agg(F.min("x").alias("x")).orderBy("id").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    return x, rows["kept"].to_numpy().astype(np.float64)


def with_quality_rules(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", training_docs: int = TRAINING_DOCS
) -> DataFrame:
    """``docs`` with ``rules``: the counts of ``COUNTS``, ``base_failed``, ``chance`` and ``kept``.

    Words are separated by ASCII white space.  ``word_chars`` counts their characters, ``n_dup_lines`` the
    lines with words that an earlier line equals, and ``n_repeat_words`` the words in runs of three that the
    text has twice or more.  A text fails at once with under ``LEAST_WORDS`` words or over ``MOST_REPEATED``
    percent repeated ones.  The others are kept if the trees give them a chance of one half or more.

    ``labels`` has 1 for good documents and 0 for others; at most ``training_docs`` of them are used.  Without
    any, all texts that don't fail are kept.  A null text has no words.  Rows are kept as they are, repeated
    ones too; a column named ``rules`` is replaced.
    """
    x, good = labelled_statistics(docs, labels, doc_id, text, label, training_docs)
    trees = fit_trees(x, good, np.array(list(STATISTICS.values())))

    @F.arrow_udf(", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, chance double, kept boolean")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [statistics(text) for text in as_bytes(batch)]
            counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
            chance = trees.chance(np.array([s for _, s in found]).reshape(-1, len(STATISTICS)))
            words, repeated = counts[:, 0], counts[:, -1]
            failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words)
            columns = [*counts.T, failed, chance, ~failed & (chance >= 0.5)]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], [*COUNTS, "base_failed", "chance", "kept"])

    return docs.withColumn("rules", judge(F.coalesce(F.col(text).cast("string"), F.lit(""))))
