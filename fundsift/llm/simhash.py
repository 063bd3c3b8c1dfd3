"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of the
document's word shingles.  Documents link when their fingerprints differ in few bits.  To
find such pairs without comparing all, fingerprints are cut into three segments.  If two
fingerprints differ in at most four bits, two of the three segments together differ in at
most two.  The word halfway between them is then one bit away from both, so the codeword
indices of the two segments, taken for the fingerprint and for each single flipped bit,
give both documents a common key (see ``golay``).  Documents that share a key are compared
in full.

Equal fingerprints count once, so a large group of copies costs no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsift.llm.golay import nearest_indices
from fundsift.operators.graph import connected_components
from fundsift.session import scratch_root

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4

# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Hashes are turned into bits this many at a time.
HASHES_AT_ONCE = 1 << 16

# Key groups up to this size are compared pair by pair in one go.
SMALL_GROUP = 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit majority of the hashes of ``text``'s shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    hash_of = partial(xxhash.xxh64_intdigest, seed=SEED)
    hashes = (hash_of(line[a : b - 1]) for a, b in zip(starts, ends[size - 1 :] or ends[-1:]))
    total = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for done in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(HASHES_AT_ONCE, total - done))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints_of(text: str | Column, size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), size) for t in batch], np.uint64).view(np.int64))

    return simhash(text)


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) for every key of every fingerprint, without repeats."""
    indices = [nearest_indices((prints >> np.uint64(at)) & np.uint64((1 << bits) - 1)) for at, bits in SEGMENTS]
    # Flips beyond a segment's width meet no bit that fingerprints have, but are midpoints of none either.
    indices = [x[:, : bits + 1] for x, (_, bits) in zip(indices, SEGMENTS, strict=True)]
    rows, keys = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        both = np.concatenate([indices[a] << 12 | indices[b][:, :1], indices[a][:, :1] << 12 | indices[b][:, 1:]], axis=1)
        both = np.sort(both, axis=1)
        new = np.concatenate([np.ones((len(both), 1), bool), both[:, 1:] != both[:, :-1]], axis=1)
        rows.append(np.nonzero(new)[0])
        keys.append(both[new] | pair << 24)
    return np.concatenate(rows), np.concatenate(keys)


def close(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= bits


def links_within(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows among rows sorted by key: enough links to connect all that link within a key.

    Small groups are compared pair by pair, over all groups at once.  In a larger one, a row
    that has been reached is compared only with the rows not reached yet, so a dense group
    takes about one pass and gives one link for each row.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    left, right = [], []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, min(SMALL_GROUP, len(keys))):
        same = (keys[step:] == keys[:-step]) & small[step:]
        at = np.flatnonzero(same)
        if not len(at):
            break
        at = at[close(prints[at], prints[at + step], bits)]
        left.append(at)
        right.append(at + step)
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        unseen = np.arange(start, start + size)
        reached: list[int] = []
        while len(unseen):
            if not reached:
                reached, unseen = [unseen[0]], unseen[1:]
            here = reached.pop()
            near = close(prints[unseen], prints[here], bits)
            found = unseen[near]
            unseen = unseen[~near]
            reached.extend(found)
            left.append(np.full(len(found), here))
            right.append(found)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 50_000) for i in range(0, batch.num_rows, 50_000)):
            prints = part.column("print").to_numpy(zero_copy_only=False)
            rows, keys = segment_keys(prints.view(np.uint64))
            ids = part.column("id").take(pa.array(rows))
            yield pa.record_batch({"key": pa.array(keys), "print": pa.array(prints[rows]), "id": ids})


def _links(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links between rows that share a key; rows come sorted by key."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if cut or rest and rest[-1].column("key")[-1].as_py() != keys[0]:
            yield _linked([*rest, batch.slice(0, cut)], bits)
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield _linked(rest, bits)


def _linked(batches: list[pa.RecordBatch], bits: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()
    prints = rows.column("print").to_numpy().view(np.uint64)
    left, right = links_within(rows.column("key").to_numpy(), prints, bits)
    ids = rows.column("id").combine_chunks()
    return pa.record_batch({"src": ids.take(pa.array(left)), "dst": ids.take(pa.array(right))})


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, bits: int = MAX_BITS
) -> DataFrame:
    """One row for each document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of ``bits`` (at most 4) or fewer
    differing bits; a document without links has its own.  Texts are lower-cased (A-Z) and
    split at white space; shorter texts than a shingle count as one, and texts without words,
    null ones too, have the fingerprint zero and link like any other.  A row without an id
    takes part with a null id: it keeps its fingerprint and gets the component of the
    documents that it links to, or null.  Repeated rows stay repeated.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the keys find fingerprints up to {MAX_BITS} bits apart, not {bits}")
    scratch_root(docs.sparkSession)
    id_type = docs.select(doc_id).schema[0].dataType
    prints = docs.select(F.col(doc_id).alias("id"), fingerprints_of(F.col(text).cast("string"), size).alias("print")).checkpoint()
    classes = prints.groupBy("print").agg(F.min("id").alias("id")).filter(F.col("id").isNotNull())
    keyed = classes.mapInArrow(_with_keys, f"key bigint, print bigint, id {id_type.simpleString()}")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_links, bits=bits), f"src {id_type.simpleString()}, dst {id_type.simpleString()}"
    )
    components = connected_components(links)
    resolved = classes.join(components, classes["id"] == components["vertex"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(resolved, "print", "left").select(
        F.col("id").alias(doc_id), hexadecimal.alias("fingerprint"), "component_id"
    )
