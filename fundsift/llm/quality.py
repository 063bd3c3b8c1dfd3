"""A text quality classifier that learns from rules of thumb instead of labels.

Several simple labellers look at each text and vote good, bad or nothing.  None is reliable
alone, but how often they agree over the whole corpus tells how accurate each one is:
expectation-maximisation finds the accuracies and the share of good texts that explain the
counts of all vote patterns best.  The resulting probabilities label a sample of texts, and
these labels train a linear scorer over hashed features, which then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from fundsift.llm.linear import fit_logistic, scores

# About so many texts train the scorer.
TRAINING_TEXTS = 8_000

FEATURES = 1024

# What the labellers are taken to be worth before the corpus has been seen, and how many texts that counts for.
# Faults are rare in good texts, and a bad text has some of them, not all.
PRIOR_IF_GOOD, PRIOR_IF_BAD, PRIOR_SHARE, PRIOR_TEXTS = 0.98, 0.7, 0.8, 20.0

LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalpha())
CAPITALS = bytes(range(65, 91))
DOUBLED = [2 * bytes([mark]) for mark in b"!#$%&*+-./:=?@^_|~"]
SPACES = b" \t\n\r\x0b\x0c"
PLAIN = LETTERS + SPACES + b"0123456789.,"


GOOD, BAD, NONE = 1, 0, 2


def vote(value: float, good_to: float, bad_from: float) -> int:
    return GOOD if value <= good_to else BAD if value >= bad_from else NONE


def measures(text: bytes) -> dict[str, float]:
    """Shares, from 0 to about 1, that are high in poor text."""
    words = text.split()
    n = max(1, len(words))
    marks = len(text.translate(None, PLAIN))
    letters = max(1, len(text) - len(text.translate(None, LETTERS)))
    thirds = list(zip(words[::3], words[1::3], words[2::3]))
    lines = [line for line in text.split(b"\n") if line.strip()]
    ends = sum(text.count(mark) for mark in (b". ", b".\n", b"! ", b"? ", b"\xe3\x80\x82")) + text.endswith((b".", b"!", b"?"))
    return {
        "marks": min(1.0, marks / max(n, 10)),
        "doubled": min(1.0, sum(map(text.count, DOUBLED)) / n),
        "capitals": (len(text) - len(text.translate(None, CAPITALS))) / letters,
        "stutter": sum(map(eq, words, islice(words, 1, None))) / n,
        "thirds": 1 - len(set(thirds)) / max(1, len(thirds)),
        "lines": 1 - len(set(lines)) / max(1, len(lines)),
        "bars": min(1.0, (text.count(b"|") + text.count(b"\t") + text.count(b"\xe2\x80\xa2")) / n),
        "no_sentences": max(0.0, 1 - 40 * ends / n) if n >= 20 else 0.0,
        "word_length": min(1.0, abs(letters / n - 6) / 12),
        "empty": float(not words),
    }


# Labeller: the measure it looks at, good up to, bad from.
LABELLERS = {
    "marks": (0.2, 0.4), "doubled": (0.05, 0.3), "capitals": (0.15, 0.5), "stutter": (0.02, 0.2), "thirds": (0.1, 0.4),
    "lines": (0.1, 0.5), "bars": (0.02, 0.2), "no_sentences": (0.2, 0.9), "word_length": (0.4, 0.9),
    "empty": (0.0, 1.0),
}


def votes(text: bytes) -> int:
    """The votes of all labellers as one number, two bits each."""
    found = measures(text)
    return sum(vote(found[name], *limits) << 2 * k for k, (name, limits) in enumerate(LABELLERS.items()))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """(chance of a good vote for good texts, and for bad ones, by labeller; share of good texts)."""
    cast = patterns[:, None] >> 2 * np.arange(len(LABELLERS)) & 3
    good_vote, bad_vote = cast == GOOD, cast == BAD
    if_good, if_bad = np.full(len(LABELLERS), PRIOR_IF_GOOD), np.full(len(LABELLERS), PRIOR_IF_BAD)
    share = PRIOR_SHARE
    for _ in range(rounds):
        good = posterior(patterns, if_good, if_bad, share)
        for chance, weight, prior in ((if_good, counts * good, PRIOR_IF_GOOD), (if_bad, counts * (1 - good), PRIOR_IF_BAD)):
            voted = weight @ (good_vote | bad_vote) + PRIOR_TEXTS
            chance[:] = (weight @ good_vote + PRIOR_TEXTS * prior) / voted
        share = (counts @ good + PRIOR_TEXTS * PRIOR_SHARE) / (counts.sum() + PRIOR_TEXTS)
    return if_good, if_bad, share


def posterior(patterns: np.ndarray, if_good: np.ndarray, if_bad: np.ndarray, share: float) -> np.ndarray:
    """Chance that a text with each vote pattern is good."""
    cast = patterns[:, None] >> 2 * np.arange(len(LABELLERS)) & 3
    odds = np.log(share / (1 - share)) + (cast == GOOD) @ np.log(if_good / if_bad)
    odds = odds + (cast == BAD) @ np.log((1 - if_good) / (1 - if_bad))
    return 1 / (1 + np.exp(-odds.clip(-30, 30)))


# Kinds of characters for the hashed features: letters, capitals, digits and spaces; other ASCII stands for itself.
KINDS = bytes(
    1 if b >= 128 or chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 4 if b == 32 else b
    for b in range(256)
)


def features(text: bytes) -> np.ndarray:
    """Hashed shares of three-part character shapes, such as word, comma, space, and the steps of each measure."""
    kinds = np.frombuffer(text.translate(KINDS), np.uint8)
    kinds = kinds[np.append(True, kinds[1:] != kinds[:-1])[: len(kinds)]].astype(np.uint32)
    half = FEATURES // 2
    shapes = (kinds[:-2] * 16129 + kinds[1:-1] * 127 + kinds[2:]) * np.uint32(2654435761) >> np.uint32(16)
    found = np.sqrt(np.bincount(shapes % half, minlength=half) / (len(shapes) + 20))  # a few shapes say little
    steps = np.zeros(half)
    for k, value in enumerate(measures(text).values()):
        steps[(k * 40503 + int(value * 10) * 2057) % half] = 1
        steps[(k * 40503 + 31) % half] += value
    return np.concatenate([found, steps]).astype(np.float32)


def as_bytes(batch: pa.Array) -> list[bytes]:
    return batch.cast(pa.binary()).to_pylist()


@F.arrow_udf(LongType())
def votes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([votes(text) for text in as_bytes(batch)], pa.int64())


@F.arrow_udf(StructType().add("votes", LongType()).add("features", BinaryType()))
def training_row(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct({"votes": pa.int64(), "features": pa.binary()})
    for batch in batches:
        yield pa.array([{"votes": votes(t), "features": features(t).tobytes()} for t in as_bytes(batch)], kind)


def with_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1, higher is better) and ``accepted`` (0.5 or more).

    The labellers' accuracies come from the votes on all texts.  The scorer is fitted to about
    ``training_texts`` of them, and never to more than twice as many, picked by a hash of id and text;
    without ids the texts alone decide.  A null text counts as empty, and empty texts
    are scored like others (the labellers call them bad).  Rows are kept as they
    are, repeated ones too; columns of the two names are replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    patterns = docs.select(votes_of(whole).alias("votes")).groupBy("votes").count().collect()
    kinds = np.array([r["votes"] for r in patterns], np.int64)
    counts = np.array([r["count"] for r in patterns], np.float64)
    labellers = fit_labellers(kinds, counts)
    share = min(1.0, training_texts / max(1.0, counts.sum()))
    draw = F.xxhash64(F.col(doc_id).cast("string"), whole, F.lit("quality"))

    def drawn(share: float) -> pa.Table:
        picked = docs.filter(F.pmod(draw, F.lit(1_000_000)) < share * 1_000_000)
        rows = picked.select(draw.alias("draw"), training_row(whole).alias("row"))
        return rows.orderBy("draw").limit(2 * training_texts).select("row.*").toArrow()

    sample = drawn(share)
    if not sample.num_rows and len(counts):  # few different rows, none of them drawn
        sample = drawn(1.0)
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    weights, intercept = fit_logistic(x, posterior(sample["votes"].to_numpy(), *labellers))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (scores(features(text), weights, intercept) for text in as_bytes(batch))
            yield pa.array([float(row) for row in rows], pa.float64())

    return docs.withColumn("quality", score(whole)).withColumn("accepted", F.col("quality") >= 0.5)
