"""Toxic documents: insults found despite misspellings, weighed by the words around them.

Terms come from a short list of insults and from labelled documents: word beginnings that
toxic documents use far more often than others.  They form a trie.  For a word of a text, a
Levenshtein automaton follows the trie's branches as long as they can still end with at most
one typing error, so one walk compares the word with all terms.

Every find gets a score from its context window: other finds and direct address raise it,
quotation marks and words of reporting lower it.  A logistic regression over a document's
finds gives its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log1p
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from fundsift.llm.linear import fit_logistic, scores

# Common insults, to start from.
INSULTS = "clown disgusting dumbass idiot imbecile loser moron pathetic retard scum scumbag stupid trash vermin worthless"

GIVEN = frozenset(INSULTS.split())

# Words around a find that speak to someone, and that report what someone said.
ADDRESS = frozenset("you your youre u du dein deine tu ton ta toi te tus usted vous votre".split())
REPORTING = frozenset(
    "said says say called calls wrote writes quote quoted quotes quoting word term insult slur tweeted posted replied "
    "sagte nannte schrieb dit appelle dijo llamó escribió".split()
)
QUOTES = frozenset("\"“”„«»‘’'")

CONTEXT_WORDS = 8

# Labelled documents of each label that terms and weights are learned from, at most.
TRAINING_DOCS = 4_000

# A learned beginning has a length in this range, and occurs in at least so many toxic documents
# and such a share of them, and so many times as often there as elsewhere.
SHORTEST_STEM, LONGEST_STEM = 4, 12
LEAST_DOCS, LEAST_SHARE, LEAST_RATIO = 5, 0.01, 20.0

# Terms from this length on are also found with one error; given ones then also in forms of up to so many more letters.
MISSPELT_FROM = 5
MORE_LETTERS = 3

WORD_ENDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Lexicon:
    """A trie of terms; a term also stands for the words that begin with it."""

    def __init__(self, terms: list[str]):
        self.root: dict = {}
        self.known: dict[bytes, float] = {}
        self.edges: set[bytes] = set()
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            longer = MORE_LETTERS if term in GIVEN else 0
            node[""] = longer if len(term) >= MISSPELT_FROM else -1
            # One error leaves one of the term's ends as it is. Words are compared as bytes, and so are the ends.
            self.edges |= {term.encode()[:2], term.encode()[-2:]}

    def distance(self, word: str) -> int | None:
        """0 if the word begins with a term, 1 if it is one, or a form of a given one, but for one error, else None.

        A state of the automaton is the number of letters read and of errors made.
        """
        best = None
        states = [(self.root, 0, 0)]
        while states:
            node, read, errors = states.pop()
            rest = len(word) - read
            if "" in node:
                if not errors:
                    return 0
                if rest <= node[""]:
                    best = 1
            if rest and word[read] in node:
                states.append((node[word[read]], read + 1, errors))
            if not errors:
                if rest:
                    states.append((node, read + 1, 1))  # a letter too many
                if rest > 1 and word[read] != word[read + 1] and word[read] in (swapped := node.get(word[read + 1], {})):
                    states.append((swapped[word[read]], read + 2, 1))  # two letters swapped
                for letter, child in node.items():
                    if letter:
                        states.append((child, read, 1))  # a letter left out
                        if rest and letter != word[read]:
                            states.append((child, read + 1, 1))  # another letter
        return best

    def strength(self, word: bytes) -> float:
        """1 for a word that begins with a term, less for a misspelt term, 0 for other words."""
        found = self.known.get(word)
        if found is None:
            errors = self.distance(word.decode())
            found = 0.0 if errors is None else 1 - 0.3 * errors
            if len(self.known) < 500_000:
                self.known[word] = found
        return found

    def finds(self, words: list[bytes]) -> dict[bytes, float]:
        """The strengths of the distinct words that match."""
        edges = self.edges
        likely = [w for w in set(words) if len(w) > 3 and (w[:2] in edges or w[-2:] in edges)]
        return {w: s for w in likely if (s := self.strength(w))}


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(WORD_ENDS).split()


def context_scores(text: str, finds: dict[bytes, float]) -> list[float]:
    """A score for each place where a find stands, by the words and quotation marks around it."""
    words = text.lower().split()
    plain = [w.encode().translate(WORD_ENDS).split() for w in words]
    strength = [max((finds.get(part, 0.0) for part in parts), default=0.0) for parts in plain]
    at = [i for i, s in enumerate(strength) if s]
    found = []
    for i in at:
        near = range(max(0, i - CONTEXT_WORDS), min(len(words), i + CONTEXT_WORDS + 1))
        around = {part.decode() for j in near if j != i for part in plain[j]}
        others = sum(strength[j] for j in near if j != i)
        before = any(words[j][0] in QUOTES for j in near if j <= i)
        after = any(not QUOTES.isdisjoint(words[j][-2:]) for j in near if j >= i)
        quoted = (before and after) + (not REPORTING.isdisjoint(around))
        found.append(strength[i] + 0.5 * min(2.0, others) + 0.5 * (not ADDRESS.isdisjoint(around)) - 0.5 * quoted)
    return found


def features(text: str, lexicon: Lexicon) -> list[float]:
    """What a document's finds amount to: kinds, places, density, context."""
    words = words_of(text)
    finds = lexicon.finds(words)
    if not finds:
        return [0.0] * 7
    context = context_scores(text, finds)
    sure = sum(s == 1 for s in finds.values())
    return [
        1.0, log1p(sure), log1p(len(finds) - sure), log1p(len(context)), log1p(100 * len(context) / len(words)),
        max(context, default=0.0), sum(context) / max(1, len(context)),
    ]


@F.arrow_udf(StructType().add("alike", LongType()).add("stems", ArrayType(StringType())))
def stems_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Distinct word beginnings of each text, and a number that its near copies mostly have too: the smallest word hash."""
    kind = pa.struct({"alike": pa.int64(), "stems": pa.list_(pa.string())})
    lengths = range(SHORTEST_STEM, LONGEST_STEM + 1)
    for batch in batches:
        texts = [set(words_of(text.as_py())) for text in batch]
        yield pa.array([{
            "alike": min(map(crc32, words), default=0),
            "stems": list({w[:n] for w in (word.decode() for word in words) for n in lengths if len(w) >= n}),
        } for words in texts], kind)


def learned_terms(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    """Word beginnings that mark toxic documents; of nested ones the longest that loses no document.

    Near copies count as one document, or whatever words they share would look telling.
    """
    found = sample.select("label", stems_of("text").alias("found")).select("label", "found.alike", F.explode("found.stems").alias("stem"))
    stems = found.distinct().groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = (F.col("toxic") / F.lit(max(1, toxic))) / ((F.col("clean") + 1) / F.lit(max(1, clean)))
    rows = stems.filter((F.col("toxic") >= max(LEAST_DOCS, LEAST_SHARE * toxic)) & (ratio >= LEAST_RATIO)).collect()
    support = {r["stem"]: r["toxic"] for r in rows}
    longer = {stem[:-1] for stem, n in support.items() if support.get(stem[:-1]) == n}
    chosen: set[str] = set()
    for stem in sorted(set(support) - longer, key=len):
        if not any(stem[:n] in chosen for n in range(SHORTEST_STEM, len(stem))):
            chosen.add(stem)
    return sorted(chosen)


def _features_of(terms: Broadcast):
    @F.arrow_udf("array<double>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms.value)
        for batch in batches:
            yield pa.array([features(text.as_py(), lexicon) for text in batch], pa.list_(pa.float64()))

    return find


def with_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    training_docs: int = TRAINING_DOCS,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from 0.5 on).

    Terms and weights are learned from the documents that ``labels`` names, at most
    ``training_docs`` of each label, picked by a hash of the id; no other column takes part.
    Null and empty texts get the score of a text without finds, as do all texts if there are
    no labels.  Labels that are null, or whose document is missing, are left out.  Rows are
    kept as they are, repeated ones too; columns of the two names are replaced.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    given = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna().distinct()
    order = F.xxhash64(F.col("id").cast("string"), F.lit("toxicity"))
    picked = [given.filter(F.col("label") == value).orderBy(order, "id").limit(training_docs) for value in (0, 1)]
    # At most two small lists of ids: bounded, so they can be sent to every worker.
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    sample = docs.select(F.col(doc_id).alias("id"), whole.alias("text")).join(chosen, "id").select("label", "text").checkpoint()
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    terms = sorted({*INSULTS.split(), *learned_terms(sample, counts.get(1, 0), counts.get(0, 0))})
    find = _features_of(spark.sparkContext.broadcast(terms))
    rows = sample.select("label", find("text").alias("found")).collect()
    x = np.array([r["found"] for r in rows], np.float64).reshape(-1, 7)
    weights, intercept = fit_logistic(x, np.array([r["label"] for r in rows], np.float64))
    if not rows:
        weights, intercept = np.eye(7)[0] * 4, -2.0  # without labels, a find decides

    total = F.lit(intercept)
    for k, weight in enumerate(weights):
        total = total + F.col("_found")[k] * F.lit(float(weight))
    scored = docs.withColumn("_found", find(whole)).withColumn("score", 1 / (1 + F.exp(-total))).drop("_found")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
