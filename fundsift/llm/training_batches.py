"""The texts of training batches, each batch within a token budget.

Texts longer than a batch are cut into pieces that fit, between words where there are any.  Pieces are
dealt by a hash into cells of a few megabytes, and each cell fills its own batches: longest pieces first,
each into the fullest batch that still has room for it.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.llm.token_counts import load_counter

MAX_TOKENS = 2048

# Text dealt to one cell, on average, with what a row takes besides its text.
CELL_BYTES = 4_000_000
ROW_BYTES = 100

# A long text is measured in parts of about this share of a batch.
PARTS_IN_BATCH = 16

PIECES = "array<struct<text: string, tokens: int>>"
BATCHED_SCHEMA = "batch bigint, place int, doc_id bigint, piece int, text string, tokens int"


def cut_to_fit(text: str, count: Callable[[list[str]], list[int]], most: int) -> list[tuple[str, int]]:
    """``text`` in pieces of at most ``most`` tokens, each with its tokens (at least 1)."""
    [total] = count([text])
    if total <= most:
        return [(text, max(1, total))]
    if len(text) == 1:
        raise ValueError(f"the character {text!r} takes {total} tokens, more than the {most} of a batch")
    size = max(1, len(text) * most // (total * PARTS_IN_BATCH))
    parts = regex.findall(rf"(?s).{{{size},}}?(?=(?<=\S) \S)|.+", text)
    runs: list[list[str]] = []
    room = 0
    for part, tokens in zip(parts, count(parts), strict=True):
        if not runs or tokens > room:
            runs.append([])
            room = most
        runs[-1].append(part)
        room -= tokens
    pieces = ["".join(run) for run in runs]
    if len(pieces) == 1:
        pieces = [text[: len(text) // 2], text[len(text) // 2 :]]
    return [found for piece in pieces for found in cut_to_fit(piece, count, most)]


def fill_batches(sizes: list[int], most: int) -> tuple[list[int], list[int]]:
    """Batch (from 0) and place (from 1) of pieces, given their sizes from large to small."""
    batches, places = [], []
    rooms: list[tuple[int, int]] = []  # what is left in each open batch, and its number
    filled: list[int] = []
    for size in sizes:
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, batch = rooms.pop(at)
        else:
            room, batch = most, len(filled)
            filled.append(0)
        filled[batch] += 1
        batches.append(batch)
        places.append(filled[batch])
        if room > size:
            insort(rooms, (room - size, batch))
    return batches, places


def training_batches(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, special: tuple[str, ...] = ()) -> DataFrame:
    """One row for each piece of text: ``batch``, ``place`` in it from 1, ``doc_id``, ``piece`` from 1, ``text``, ``tokens``.

    The pieces of a document, joined in order, give its text, and a batch's tokens sum to at most
    ``max_tokens``.  Null and empty texts have no pieces.  Repeated rows and rows without an id are
    batched like others; an empty table gives no rows.  Batch numbers are unique but have gaps.  The
    same documents give the same batches.  ``tokenizer_file`` and ``special`` are those of ``with_token_counts``.
    """
    if max_tokens < 1:
        raise ValueError(f"a batch must hold at least one token, not {max_tokens}")
    with open(tokenizer_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast((os.path.basename(tokenizer_file), file.read()))

    @F.arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_counter(*vocabulary.value, special)
        kind = pa.list_(pa.struct([("text", pa.string()), ("tokens", pa.int32())]))
        for batch in batches:
            found = (cut_to_fit(text, count, max_tokens) for text in batch.to_pylist())
            yield pa.array([[{"text": t, "tokens": n} for t, n in pieces] for pieces in found], kind)

    def batched(cell: pa.Table) -> pa.Table:
        ordered = cell.sort_by([("tokens", "descending"), ("order", "ascending"), ("doc_id", "ascending"), ("piece", "ascending"), ("text", "ascending")])
        batches, places = fill_batches(ordered["tokens"].to_pylist(), max_tokens)
        # Cells take turns in numbering batches.
        numbers = [batch * cells + number for batch, number in zip(batches, ordered["cell"].to_pylist(), strict=True)]
        columns = [pa.array(numbers, pa.int64()), pa.array(places, pa.int32()), *[ordered[c] for c in ("doc_id", "piece", "text", "tokens")]]
        return pa.table(columns, names=["batch", "place", "doc_id", "piece", "text", "tokens"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("text != ''")
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint") + ROW_BYTES).alias("bytes")).first()["bytes"] or 0
    cells = size // CELL_BYTES + 1
    pieces = texts.select("doc_id", F.posexplode(cut("text")).alias("at", "found"))
    pieces = pieces.select("doc_id", (F.col("at") + 1).alias("piece"), "found.text", "found.tokens")
    mixed = pieces.withColumn("order", F.xxhash64("doc_id", "piece", "text")).withColumn("cell", F.pmod("order", F.lit(cells)))
    return mixed.groupBy("cell").applyInArrow(batched, BATCHED_SCHEMA)
