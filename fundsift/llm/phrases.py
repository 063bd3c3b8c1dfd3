"""Document fingerprints from locally consistent parsing.

A text is cut into short phrases, these into phrases of phrases, and so on.  Where to cut
depends only on a few neighbouring symbols: deterministic coin tossing gives every symbol a
small label from the lowest bit in which it differs from the one before, twice over, and a
phrase begins at each peak of the labels.  Equal substrings are therefore cut alike except
near their ends, wherever they stand in a text, and their phrases get equal names.

A fingerprint keeps, for two levels of the hierarchy, a sketch of the set of phrase names:
64 slots, each with part of the smallest name that falls into it.  The share of equal slots
estimates how much two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 64

# Levels of the hierarchy in a fingerprint: phrases of roughly 8 and 60 bytes.
FINE, COARSE = 2, 4

# Slots that must be filled for the coarse level to decide.
ENOUGH_SLOTS = 16

# Bytes of text parsed together.
CHUNK_BYTES = 1 << 20

POWER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def toss(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Deterministic coin tossing: twice the lowest differing bit, plus that bit; 0 for equal neighbours."""
    differ = symbols ^ before
    lowest = differ & (~differ + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1)).astype(np.uint8)
    label = 2 * place + ((symbols & lowest) != 0) + 1
    return np.where(differ == 0, 0, label).astype(np.uint8)


# The toss for bytes, by the symbol before and the symbol.
RETOSS = toss(np.arange(256, dtype=np.uint8)[None, :].repeat(256, 0), np.arange(256, dtype=np.uint8)[:, None].repeat(256, 1))


def cuts(symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where phrases begin in texts laid end to end, ``firsts`` being where texts begin.

    No text sees its neighbours: its first symbols are compared with a fixed one.
    """
    labels = np.empty(len(symbols), np.uint8)
    if symbols.dtype == np.uint8:
        labels[1:] = RETOSS[symbols[:-1], symbols[1:]]
    else:
        labels[1:] = toss(symbols[1:], symbols[:-1])
    labels[firsts] = 255
    again = np.empty_like(labels)
    again[1:] = RETOSS[labels[:-1], labels[1:]]
    again[firsts] = 255
    peaks = np.zeros(len(symbols), bool)
    peaks[1:-1] = (again[1:-1] > again[:-2]) & (again[1:-1] >= again[2:])
    last = np.append(firsts[1:], len(symbols)) - 1
    peaks[last] = False  # what follows a text must not matter
    peaks[firsts] = True
    return np.flatnonzero(peaks)


def names(symbols: np.ndarray, begins: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    """A name for each phrase: the same for the same symbols, wherever the phrase stands."""
    sums = np.add.reduceat((symbols.astype(np.uint64) + np.uint64(1)) * powers[: len(symbols)], begins)
    return mixed(sums * inverses[begins])


def sketches(texts: list[bytes]) -> np.ndarray:
    """One row of 2 x SLOTS bytes for each text: the fine and the coarse level; 0 marks an empty slot."""
    found = np.zeros((len(texts), 2 * SLOTS), np.uint8)
    owners = np.array([i for i, text in enumerate(texts) if text], np.int64)
    if not len(owners):
        return found
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    firsts = np.cumsum([0] + [len(text) for text in texts if text])[:-1]
    powers = np.cumprod(np.full(len(symbols), POWER), dtype=np.uint64)
    inverses = np.cumprod(np.full(len(symbols), INVERSE), dtype=np.uint64)
    for level in range(1, COARSE + 1):
        begins = cuts(symbols, firsts)
        symbols = names(symbols, begins, powers, inverses)
        firsts = np.searchsorted(begins, firsts)
        if level in (FINE, COARSE):
            sizes = np.diff(np.append(firsts, len(symbols)))
            slot = np.repeat(owners, sizes) * SLOTS + (symbols & np.uint64(SLOTS - 1)).astype(np.int64)
            order = np.lexsort([symbols, slot])
            least = order[np.append(True, slot[order][1:] != slot[order][:-1])]
            part = (symbols[least] >> np.uint64(8)) % np.uint64(255) + np.uint64(1)
            at = SLOTS * (level == COARSE)
            found[slot[least] // SLOTS, at + slot[least] % SLOTS] = part
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, by row: the share of equal slots, on the coarse level where both texts fill enough of it.

    Two texts without phrases are alike.
    """
    fine, coarse = [], []
    for level, at in ((fine, 0), (coarse, SLOTS)):
        x, y = a[:, at : at + SLOTS], b[:, at : at + SLOTS]
        used = ((x > 0) | (y > 0)).sum(axis=1)
        same = ((x == y) & (x > 0)).sum(axis=1)
        level += [np.where(used > 0, same / np.maximum(1, used), 1.0), np.minimum((x > 0).sum(axis=1), (y > 0).sum(axis=1))]
    return np.where(coarse[1] >= ENOUGH_SLOTS, coarse[0], fine[0])


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """The sketches of any number of texts, parsed in chunks of bounded size."""
    parts, chunk, size = [np.zeros((0, 2 * SLOTS), np.uint8)], [], 0
    for text in texts:
        chunk.append((text or "").encode())
        size += len(chunk[-1])
        if size > CHUNK_BYTES:
            parts.append(sketches(chunk))
            chunk, size = [], 0
    return np.concatenate([*parts, sketches(chunk)])


def as_text(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, 256 hex digits.  Equal texts have equal ones; null counts as empty."""

    @F.arrow_udf("string")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield as_text(fingerprints(batch.to_pylist()))

    return docs.withColumn("fingerprint", parse(F.col(text).cast("string")))


def likeness_of(a: str | Column, b: str | Column) -> Column:
    """The likeness, from 0 to 1, of two fingerprint columns."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = [np.frombuffer(bytes.fromhex("".join(x.to_pylist())), np.uint8).reshape(-1, 2 * SLOTS) for x in (left, right)]
        return pa.array(likeness(*rows))

    return compare(a, b)
