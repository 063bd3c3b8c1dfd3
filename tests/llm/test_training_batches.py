"""Training batches: whole texts within the token budget, and few batches."""

import os
import random
from collections import defaultdict

import pytest

from comparing import same_frames
from fundsift.llm import jobs, token_counts, training_batches

SCHEMA = "doc_id bigint, text string, batch string"


@pytest.fixture(scope="module")
def count():
    path = jobs.default_tokenizer()
    with open(path, "rb") as file:
        return token_counts.load_counter(os.path.basename(path), file.read())


def check(rows, texts, most, count):
    joined, batches = defaultdict(list), defaultdict(list)
    for r in rows:
        joined[r.doc_id].append((r.piece, r.text))
        batches[r.batch].append((r.place, r.tokens))
    assert {k: "".join(t for _, t in sorted(v)) for k, v in joined.items()} == {k: t for k, t in texts.items() if t}
    assert all([n for n, _ in sorted(v)] == list(range(1, len(v) + 1)) for v in [*joined.values(), *batches.values()])
    assert all(sum(n for _, n in v) <= most for v in batches.values())
    assert [r.tokens for r in rows] == [max(1, n) for n in count([r.text for r in rows])]
    total = sum(r.tokens for r in rows)
    assert len(batches) == 1 or 2 * total >= most * len(batches)


@pytest.mark.parametrize("most", [8, 100, 2048])
def test_pieces_give_the_texts_back_and_batches_fit(spark, count, most):
    texts = {
        1: None, 2: "", 3: " \n\t ", 4: "Word", 5: "Word", 6: "several words " * 3_000, 7: "漢字かな交じり文" * 700, 8: " " * 3_000,
        9: "é😀 ß é \r\n" * 400, 10: "a<|endoftext|>b " * 200, 11: "x" * 9_000, 12: "A line.\n\nAnother  one. " * 300,
    }
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], SCHEMA)
    path, special = jobs.default_ranks()
    found = training_batches.training_batches(docs, path, most, special)
    check(found.collect(), texts, most, count)
    assert same_frames(found, training_batches.training_batches(docs.repartition(5), path, most, special))


def test_many_cells_number_their_batches_apart(spark, count, monkeypatch):
    monkeypatch.setattr(training_batches, "CELL_BYTES", 20_000)
    texts = {k: f"Document {k} says something. " * (k % 60 + 1) for k in range(300)}
    docs = spark.createDataFrame([(k, t, "") for k, t in texts.items()], SCHEMA)
    path, special = jobs.default_ranks()
    rows = training_batches.training_batches(docs, path, 512, special).collect()
    check(rows, texts, 512, count)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    path, special = jobs.default_ranks()
    docs = spark.createDataFrame([(1, "same", ""), (1, "same", ""), (None, "no id", ""), (None, None, "")], SCHEMA)
    rows = training_batches.training_batches(docs, path, special=special).collect()
    assert sorted(r.text for r in rows) == ["no id", "same", "same"] and len({(r.batch, r.place) for r in rows}) == 3
    assert training_batches.training_batches(docs.limit(0), path, special=special).count() == 0


def test_batches_are_filled_as_well_as_pieces_allow():
    rng = random.Random(5)
    for _ in range(50):
        sizes = sorted((rng.randint(1, 100) for _ in range(200)), reverse=True)
        batches, places = training_batches.fill_batches(sizes, 100)
        sums = defaultdict(int)
        for batch, size in zip(batches, sizes):
            sums[batch] += size
        assert max(sums.values()) <= 100 and len(set(zip(batches, places))) == len(sizes)
        # Best fit from large to small needs at most 11/9 of the fewest batches, and 6/9 more.
        assert len(sums) <= 11 / 9 * max(-(-sum(sizes) // 100), sum(s > 50 for s in sizes)) + 1


def test_a_character_larger_than_a_batch_is_refused(count):
    with pytest.raises(ValueError, match="character"):
        training_batches.cut_to_fit("ab\U0001f9ff", count, 1)
