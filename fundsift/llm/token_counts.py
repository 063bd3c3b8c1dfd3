"""Counting the tokens of texts without keeping the tokens.

Texts go to the tokenizer in Arrow batches and only lengths come back.  A byte-level
tokenizer always starts a new token at a single space between two visible characters, so
texts of any length are cut there: each piece is encoded on its own and the counts add up
to the count of the whole text.  Pieces repeat a lot, so each worker remembers the counts
of the pieces it has seen, and sends only new ones to the tokenizer, in batches of about
equal bytes.
"""

from __future__ import annotations

import json
import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A single space between two visible characters.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

# How texts are split before byte-level ranks apply.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Most pieces whose counts a worker remembers, and the longest piece it remembers.
MAX_KNOWN_PIECES = 1_000_000
MAX_KNOWN_LENGTH = 64

# Characters sent to the tokenizer at a time.
BATCH_CHARS = 1_000_000


def cuts_are_safe(settings: dict) -> bool:
    """Whether a tokenizer file describes a byte-level tokenizer for which ``SAFE_CUT`` never splits a token."""
    pre = settings.get("pre_tokenizer") or {}
    plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space", True)
    added = settings.get("added_tokens") or []
    return bool(plain and settings.get("normalizer") is None and not any(
        t.get("lstrip") or t.get("rstrip") or t.get("normalized") or " " in t["content"] for t in added
    ))


def balanced(texts: list[str], most: int = BATCH_CHARS) -> Iterator[list[str]]:
    """``texts`` in runs of about ``most`` characters; a longer text is a run of its own."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def piecewise_counter(encode_lengths: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """A function giving the token counts of texts, from one that encodes pieces of them."""
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        totals = []
        for text in texts:
            first, *rest = SAFE_CUT.split(text)
            new = {piece for piece in rest if piece not in known}
            fresh = {}
            for run in balanced([" " + piece for piece in new] + ([first] if first else [])):
                fresh.update(zip(run, encode_lengths(run), strict=True))
            total = fresh.get(first, 0)
            fresh = {piece: fresh[" " + piece] for piece in new}
            total += sum(fresh[piece] if piece in fresh else known[piece] for piece in rest)
            totals.append(total)
            if len(known) < MAX_KNOWN_PIECES:
                known.update((piece, n) for piece, n in fresh.items() if len(piece) <= MAX_KNOWN_LENGTH)
        return totals

    return count


def special_tokens(tokenizer_file: str) -> tuple[str, ...]:
    """The texts that a .json tokenizer file reads as one token wherever they stand."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return tuple(token["content"] for token in json.load(file).get("added_tokens") or [])


def load_counter(name: str, content: bytes, special: tuple[str, ...] = ()) -> Callable[[list[str]], list[int]]:
    """A token counter from the name and content of a tokenizer file (.json, .model or .tiktoken).

    Rank files don't name their special tokens, so these are given apart.
    """
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for run in balanced(texts) for ids in pieces.encode(run, num_threads=1)]
    if name.endswith(".tiktoken"):
        from tiktoken import Encoding

        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        known = {token: len(ranks) + k for k, token in enumerate(t for t in special if t.encode() not in ranks)}
        encoding = Encoding(name, pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens=known)
        within = lambda text: any(token in text for token in known)
        tokens = lambda text: encoding.encode(text, allowed_special="all") if within(text) else encoding.encode_ordinary(text)
        return piecewise_counter(lambda texts: [len(tokens(text)) for text in texts])
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_lengths(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if cuts_are_safe(json.loads(content)):
        return piecewise_counter(encode_lengths)
    return lambda texts: [n for run in balanced(texts) for n in encode_lengths(run)]


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text: str = "text", most_tokens: int = 512, special: tuple[str, ...] = ()
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``most_tokens``).

    ``tokenizer_file`` is read once, where the job is started, and sent to the workers; it
    is a vocabulary and does not grow with the data.  No begin, end or padding tokens are
    counted, and nothing is cut off.  ``special`` names the special tokens of a rank file.  A null text counts as empty and has no tokens.  Rows
    are kept as they are, repeated ones too; columns of the three names are replaced.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast((os.path.basename(tokenizer_file), file.read()))

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_counter(*vocabulary.value, special)
        for batch in batches:
            yield pa.array(count(batch.to_pylist()), pa.int64())

    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(whole).cast("bigint"), "n_tokens": count_tokens(whole)})
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)
