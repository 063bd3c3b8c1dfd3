"""Documents that contain passages of a test set, found with suffix arrays.

Documents are the training side.  Each worker turns its documents into word numbers and
builds a suffix array over them: the positions where a test passage could begin, sorted by
the words that follow.  Every suffix of every test item is then looked up by binary search,
so a passage that many documents share is found once and its places are read off as one
range.  Places that follow on from each other join into the longest verbatim matches.

Only words of the test set get numbers, and only runs of them long enough to hold a test
passage enter the suffix array, so it stays small next to the text.  The test set travels to
the workers in blocks of bounded size; if it needs several, documents pass them in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsift.session import scratch_root

WINDOW_WORDS = 13

# Most characters of test items sent to the workers at a time.
BLOCK_CHARS = 20_000_000

# A document is contaminated when at least one word in so many is hit.
ONE_WORD_IN = 20

# Words whose suffixes are sorted together.
SHARD_WORDS = 4_000_000

# Bytes that end words: all of ASCII but digits and letters.
WORD_ENDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

MATCHES = "array<struct<start:int,end:int,item:string>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of digits, letters and non-ASCII characters."""
    return (text or "").encode().lower().translate(WORD_ENDS).split()


@dataclass
class TestSuffixes:
    """Suffixes of test items, cut to a window: word numbers, padded with zeros, and the item of each."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]
    least: np.ndarray  # for each word number, the shortest window that begins with it


def test_suffixes(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> TestSuffixes:
    """Every window of ``size`` words of the items; a shorter item is one window."""
    numbers: dict[bytes, int] = {}
    windows, owners = [], []
    for owner, (_, text) in enumerate(items):
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for at in range(max(1, len(ids) - size + 1) if ids else 0):
            window = ids[at : at + size]
            windows.append(window + [0] * (size - len(window)))
            owners.append(owner)
    table = np.array(windows, np.int32).reshape(-1, size)
    lengths = (table > 0).sum(axis=1)
    least = np.full(len(numbers) + 1, np.iinfo(np.int32).max, np.int32)
    np.minimum.at(least, table[:, 0], lengths)
    return TestSuffixes(numbers, table, lengths, np.array(owners, np.int64), [name for name, _ in items], least)


def suffix_array(words: np.ndarray, least: np.ndarray, size: int) -> np.ndarray:
    """Positions of ``words`` where a test window can begin, sorted by the next ``size`` words."""
    gaps = np.flatnonzero(words == 0)
    at = np.flatnonzero(words)
    run = gaps[np.searchsorted(gaps, at)] - at  # known words from here on; a zero ends the shard
    at = at[run >= least[words[at]]]
    return at[np.lexsort([words[np.minimum(at + k, len(words) - 1)] for k in range(size - 1, -1, -1)])]


def first_not_below(words: np.ndarray, suffixes: np.ndarray, tests: TestSuffixes, above: bool) -> np.ndarray:
    """For each test window, by binary search: the first suffix not below it, or above all that begin with it."""
    low = np.zeros(len(tests.windows), np.int64)
    high = np.full(len(tests.windows), len(suffixes), np.int64)
    columns = np.arange(tests.windows.shape[1])
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        places = np.minimum(suffixes[middle][:, None] + columns, len(words) - 1)
        signs = np.sign(words[places] - tests.windows[active]) * (columns < tests.lengths[active][:, None])
        first = (signs != 0).argmax(axis=1)
        sign = signs[np.arange(len(active)), first]
        below = sign <= 0 if above else sign < 0
        low[active[below]] = middle[below] + 1
        high[active[~below]] = middle[~below]
    return low


def longest_matches(words: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, item) of the verbatim matches of test items in a shard, by start."""
    suffixes = suffix_array(words, tests.least, tests.windows.shape[1])
    low = first_not_below(words, suffixes, tests, above=False)
    counts = first_not_below(words, suffixes, tests, above=True) - low
    hit = np.flatnonzero(counts)
    window = np.repeat(hit, counts[hit])
    steps = np.arange(len(window)) - np.repeat(np.cumsum(counts[hit]) - counts[hit], counts[hit])
    start = suffixes[np.repeat(low[hit], counts[hit]) + steps]
    end, item = start + tests.lengths[window], tests.items[window]
    order = np.lexsort([start, start - window, item])  # one match moves on by a word in both texts
    start, end, item, along = start[order], end[order], item[order], (start - window)[order]
    new = np.ones(len(start), bool)
    new[1:] = (item[1:] != item[:-1]) | (along[1:] != along[:-1]) | (start[1:] != start[:-1] + 1)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(start))[: len(firsts)] - 1
    start, end, item = start[firsts], end[lasts], item[firsts]
    order = np.lexsort([item, end, start])
    return start[order], end[order], item[order]


def search_shards(texts: Iterator[str | None], tests: TestSuffixes) -> Iterator[tuple[int, list[dict]]]:
    """(number of words, matches) of each text, in order."""

    def search(shard: list[np.ndarray]) -> Iterator[tuple[int, list[dict]]]:
        starts = np.cumsum([0] + [len(ids) for ids in shard])
        start, end, item = longest_matches(np.concatenate(shard), tests)
        edges = np.searchsorted(start, starts)
        for at, ids, a, b in zip(starts, shard, edges, edges[1:]):
            found = zip((start[a:b] - at).tolist(), (end[a:b] - at).tolist(), item[a:b].tolist())
            yield len(ids) - 1, [{"start": x, "end": y, "item": tests.names[i]} for x, y, i in found]

    shard, size = [], 0
    for text in texts:
        words = words_of(text)
        ids = np.fromiter(map(tests.numbers.get, words, repeat(0)), np.int32, len(words))
        shard.append(np.append(ids, np.int32(0)))
        size += len(words)
        if size > SHARD_WORDS:
            yield from search(shard)
            shard, size = [], 0
    if shard:
        yield from search(shard)


def blocks_of(items: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The test items in blocks of about ``most`` characters, one block at a time on the driver."""
    block: list[tuple[str | None, str | None]] = []
    size = 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size > most:
            yield block
            block, size = [], 0
    yield block


def _search_for(tests: Broadcast):
    kind = pa.struct({
        "n_words": pa.int64(),
        "matches": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "item": pa.string()})),
    })

    @F.arrow_udf(f"struct<n_words:bigint,matches:{MATCHES}>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = search_shards((t.as_py() for t in batch), tests.value)
            yield pa.array([{"n_words": n, "matches": matches} for n, matches in rows], kind)

    return search


def with_matches(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    size: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: word ranges (end exclusive) equal to passages of ``items``.

    A match is a passage of at least ``size`` words, as long as it goes on in both texts, or a
    whole item of fewer words.  Null and empty texts have no words and no matches; an item
    without an id matches with a null ``item``.  Repeated rows and items count as they are; an
    empty test set matches nothing.  Columns of the two names are replaced.
    """
    scratch_root(docs.sparkSession)
    found = docs.withColumn("matches", F.array().cast(MATCHES))
    for number, block in enumerate(blocks_of(items, item_id, item_text, block_chars)):
        if number:
            found = found.checkpoint()
        tests = docs.sparkSession.sparkContext.broadcast(test_suffixes(block, size))

        found = found.withColumn("_found", _search_for(tests)(F.col(text).cast("string"))).withColumns(
            {"n_words": F.col("_found.n_words"), "matches": F.concat("matches", "_found.matches")}
        ).drop("_found")
    return found


def words_hit(matches: str | Column) -> Column:
    """How many words lie in at least one of the matches."""
    empty = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("until"))
    add = lambda so_far, m: F.struct(
        (so_far["hit"] + F.greatest(F.lit(0), m["end"] - F.greatest(so_far["until"], m["start"]))).alias("hit"),
        F.greatest(so_far["until"], m["end"]).alias("until"),
    )
    return F.aggregate(F.array_sort(matches), empty, add, lambda total: total["hit"].cast("bigint"))


def contamination(docs: DataFrame, items: DataFrame, one_word_in: int = ONE_WORD_IN, **names) -> DataFrame:
    """``with_matches`` plus ``n_hit``, the sorted ``item_ids`` that match, and ``contaminated``.

    A document is contaminated when some of its words are hit, and at least one in ``one_word_in``.
    """
    found = with_matches(docs, items, **names)
    ids = F.transform(F.col("matches"), lambda m: m["item"])
    return found.withColumns(
        {"n_hit": words_hit("matches"), "item_ids": F.array_sort(F.array_distinct(F.filter(ids, F.isnotnull)))}
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_word_in >= F.col("n_words")))
