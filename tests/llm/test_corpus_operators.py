"""The corpus operators against brute force, exact results and odd rows."""

import os
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fundsift.llm import decontaminate, golay, licenses, main_text, packing, phrases, quality, secrets, simhash, token_counts, toxicity

SCHEMA = "doc_id bigint, text string, source string"
TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and very long rows, and columns named like the results."""
    texts = [None, "", " \n\t ", "Word", "same text here for all of us", "same text here for all of us", "ab cd " * 40_000, "é😀 ß"]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(4, texts[4], "s"), (None, "no id at all", None)]
    clash = {c: F.lit("x") for c in ("n_tokens", "quality", "score", "matches", "secrets", "licenses", "fingerprint", "bucket")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(clash)


def operators(docs):
    items = docs.select(F.lit("i").alias("item_id"), F.lit("same text here").alias("text")).limit(1)
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return {
        "text": main_text.with_main_text(docs, "text"),
        "tokens": token_counts.with_token_counts(docs, tokenizer),
        "groups": simhash.near_duplicates(docs),
        "phrases": phrases.with_fingerprints(docs),
        "licenses": licenses.with_licenses(docs),
        "matches": decontaminate.contamination(docs, items),
        "quality": quality.with_quality(docs),
        "secrets": secrets.with_secrets(docs),
        "packing": packing.packed(docs.withColumn("n_tokens", F.length("text"))),
        "toxicity": toxicity.with_toxicity(docs, labels),
    }


def test_odd_rows_all_come_back(odd):
    for name, found in operators(odd).items():
        ids = sorted((r.doc_id is None, r.doc_id or 0) for r in found.collect())
        assert ids == sorted((r.doc_id is None, r.doc_id or 0) for r in odd.collect()), name


def test_empty_tables_give_empty_results(odd):
    for name, found in operators(odd.limit(0)).items():
        assert found.count() == 0, name


def test_golay_words_two_bits_apart_share_an_index():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 2_000)
    for bits in product(range(0, 23, 5), range(1, 23, 7)):
        near = words ^ (1 << bits[0]) ^ (1 << bits[1])
        pairs = zip(golay.nearest_indices(words), golay.nearest_indices(near))
        assert all(set(a) & set(b) for a, b in pairs)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    # Made-up texts: groups of near copies that differ in a few words.
    rng = np.random.default_rng(5)
    rows = []
    for group in range(30):
        words = [f"w{n}" for n in rng.integers(0, 900, 150)]
        for copy in range(4):
            words[int(rng.integers(0, 150))] = f"new{copy}"
            rows.append((len(rows), " ".join(words), "s"))
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a, b in product(prints, prints) if (prints[a] ^ prints[b]).bit_count() <= 4]
    component = {i: i for i in prints}
    for _ in prints:  # the smallest id moves on by a link at least in each pass
        for a, b in links:
            component[a] = min(component[a], component[b])
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_large_key_groups_are_connected_without_all_pairs():
    prints = np.array([1 << a | 1 << b for a in range(64) for b in range(a)], np.uint64)
    left, right = simhash.links_within(np.zeros(len(prints), np.int64), prints, 4)
    assert len(left) == len(prints) - 1 and len({*left.tolist(), *right.tolist()}) == len(prints)


def test_token_counts_equal_encoding_whole_texts(spark, mid_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    whole = Tokenizer.from_file(path)
    extra = ["a  b   c\n d", " lead", "trail ", "x<|endoftext|> y <|endoftext|>z", "don't    stop\t\tnow", "½ 3 ☃ 漢字 かな"]
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("text").limit(200)
    docs = docs.unionByName(spark.createDataFrame([(t,) for t in extra], "text string"))
    for row in token_counts.with_token_counts(docs, path).collect():
        assert row.n_tokens == len(whole.encode(row.text, add_special_tokens=False).ids), row.text[:50]
    plain = docs.filter(~F.col("text").contains("<|"))
    for row in token_counts.with_token_counts(plain, path.replace(".json", ".tiktoken")).collect():
        assert row.n_tokens == len(whole.encode(row.text, add_special_tokens=False).ids), row.text[:50]


def test_passages_equal_a_scan_for_all_windows(spark):
    rng = np.random.default_rng(7)
    words = [f"w{n}" for n in range(40)]
    text = lambda n: " ".join(rng.choice(words, n))
    items = [(str(i), text(int(n))) for i, n in enumerate(rng.integers(13, 40, 12))] + [("short", "w1 w2"), ("none", None), (None, "w3 w4 w5")]
    docs = [(i, text(30) + "! " + (items[i % 12][1] or "")[: 20 * i] + "; " + text(20), "s") for i in range(60)]
    windows = {}
    for name, passage in items:
        own = re.findall(r"\w+", passage or "")
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(name)
    for block_chars in (10_000, 200):  # in one block, and in several
        found = decontaminate.contamination(
            spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id string, text string"), block_chars=block_chars
        )
        for row in found.collect():
            own, hit, names = re.findall(r"\w+", row.text), set(), set()
            for window, owners in windows.items():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        names |= owners
            assert (row.n_words, row.n_hit) == (len(own), len(hit))
            assert row.item_ids == sorted(names - {None})


def test_secret_places_examples_and_redaction(spark):
    # Made-up credentials.
    key = "AKIA" + "Z" * 16
    rows = [(i, f"é {key} and token: abc", f"owner{i}") for i in range(5)] + [(9, 'secret=token:abcdef password = "hunter22" end', "me")]
    found = secrets.with_secrets(spark.createDataFrame(rows, SCHEMA)).withColumns(
        {"spans": secrets.listed("secrets"), "clean": secrets.without_live_secrets("text")}
    )
    by_id = {r.doc_id: r for r in found.collect()}
    assert by_id[0].spans == "access:2:22" and not by_id[0].secrets[0].live and by_id[0].clean == rows[0][1]
    assert by_id[9].spans == "assign:20:40" and by_id[9].clean == 'secret=token:abcdef password = "[secret]" end'


def test_boundaries_need_the_least_padding():
    rng = np.random.default_rng(11)
    lengths, counts = np.unique(rng.integers(1, 30, 9), return_counts=True)
    padded = lambda bounds: sum(c * min((b for b in bounds if b >= n), default=10**9) for n, c in zip(lengths, counts))
    from itertools import combinations

    best = min(padded(bounds) for k in (1, 2, 3) for bounds in combinations(lengths.tolist(), k))
    assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_keep_every_row_within_budget(spark):
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), (F.col("id") % 700).alias("n_tokens"))
    rows = packing.packed(docs, batch_tokens=4_096).collect()
    assert sorted(r.doc_id for r in rows) == list(range(5_000)) and all(r.n_tokens <= r.padded_length for r in rows)
    batches = {}
    for r in rows:
        batches.setdefault((r.bucket, r.batch), []).append(r)
    for own in batches.values():
        assert sorted(r.place for r in own) == list(range(len(own))) and len(own) * own[0].padded_length <= 4_096
    full = {b: max(k for bucket, k in batches if bucket == b) for b, _ in batches}
    assert all(len(own) == 4_096 // max(1, own[0].padded_length) for (b, k), own in batches.items() if k < full[b])


def test_rows_are_padded_to_the_longest_of_their_bucket(spark):
    docs = spark.range(6).select(F.col("id").alias("doc_id"), F.lit(5_461).alias("n_tokens"))
    rows = packing.packed(docs, batch_tokens=16_384).collect()
    assert {r.padded_length for r in rows} == {5_461} and sorted(r.batch for r in rows) == [0, 0, 0, 1, 1, 1]


def test_quality_and_toxicity_on_labelled_documents(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.with_quality(docs).select("doc_id", "accepted").join(labels, "doc_id").collect()
    assert sum(r.accepted != (r.quality == 1) for r in judged) <= 0.02 * len(judged)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    judged = toxicity.with_toxicity(docs, labels.filter(~held_out)).filter(held_out).select("doc_id", "predicted").join(labels, "doc_id")
    assert sum(r.predicted != r.toxic for r in judged.collect()) <= 0.05 * judged.count()


def test_misspelt_terms_and_quotations():
    lexicon = toxicity.Lexicon(["idiot", "scum"])
    assert [lexicon.distance(w) for w in ("idiot", "idiots", "idi0t", "idot", "iddiot", "scun", "video")] == [0, 0, 1, 1, 1, None, None]
    accented = toxicity.Lexicon(["débile", "écœurant"])
    assert set(accented.finds(toxicity.words_of("Débiles, dÉbilement, debile, écœurants, écœurnt et début"))) == {
        w.encode() for w in ("débiles", "débilement", "debile", "écœurants", "écœurnt")
    }
    finds = {b"idiot": 1.0}
    abuse, quote = (max(toxicity.context_scores(t, finds)) for t in ("you are an idiot", 'he said the word "idiot" twice'))
    assert abuse > 1 > quote


def test_equal_texts_and_shifted_texts_in_phrases():
    text = " ".join(f"w{n * n % 977}" for n in range(600))
    alone, shifted, other = phrases.fingerprints([text, "And before it. " + text, text[::-1]])
    again = phrases.fingerprints(["something else", text])[1]
    assert (alone == again).all()
    assert phrases.likeness(alone[None], shifted[None])[0] > 0.8 > 0.2 > phrases.likeness(alone[None], other[None])[0]


def test_license_wording():
    known = licenses.Templates(licenses.TEMPLATES)
    found = {t: [notice["license"] for notice in known.find(t)] for t in (
        "Released under the MIT License.", "Licensed under CC BY-SA 4.0", "a license to kill",
        "This work is licensed under the GNU General Public License, version 2.", "Licensed under the Apache License, Version 1.1.",
    )}
    assert list(found.values()) == [["MIT"], ["CC-BY-SA-4.0"], [], ["GPL-2.0"], []]


def test_license_notices_wrapped_over_lines():
    known = licenses.Templates(licenses.TEMPLATES)
    mit = """MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    gnu = """# This {} is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    cases = [
        (mit, ["MIT", "MIT"]), (bsd, ["BSD"]), ("He read the MIT License twice.", []),
        (gnu.format("program", "General Public License", 3), ["GPL-3.0"]),
        (gnu.format("program", "General Public License", 2).replace("\n# ", " "), ["GPL-2.0"]),
        (gnu.format("library", "Lesser General Public License", 2.1), ["LGPL-2.1"]),
        (gnu.format("program", "Affero General Public License", 3), ["AGPL-3.0"]),
    ]
    for text, expected in cases:
        assert [notice["license"] for notice in known.find(text)] == expected, text
    place = known.find("é\n" + bsd)[0]
    assert ("é\n" + bsd)[place["start"] : place["end"]] == bsd[3:-1]


def test_several_license_notices_on_one_line():
    known = licenses.Templates(licenses.TEMPLATES)
    both = "The code is released under the MIT License. The data is licensed under the Apache License, Version 2.0, as is the rest."
    assert [both[n["start"] : n["end"]] for n in known.find(both)] == [
        "released under the MIT License", "licensed under the Apache License, Version 2.0"
    ]
    reworded = "In this text " + "and so on " * 50 + "our work is licensed under the GNU General Public License, version 3."
    assert [(n["license"], n["differences"]) for n in known.find(reworded)] == [("GPL-3.0", ["-this"])]


def test_page_text():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><header>Site</header>
    <nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>bold</b>.<p>Short.<div class="ad">Buy</div><p>End&copy;</article>
    <section id="comments"><p>Nice article, thank you very much for writing all of this down for us.</p></section><footer>(c)</footer>"""
    assert main_text.main_text(page) == "A & B\n\nOne two bold.\n\nShort.\n\nEnd©"
    assert main_text.main_text("<p>Never closed. <a href='x") == "Never closed."


def test_names_do_not_exclude_the_article_itself():
    body = "<h1>Title</h1><p>The article says this.</p>"
    comments = "<section id='comments'>" + "<article class='comment'><p>I read it and liked it very much.</p></article>" * 5 + "</section>"
    for page in (
        f"<article class='post category-social tag-search'>{body}</article>{comments}",
        f"<article class='post sponsored'>{body}</article>{comments}",
        f"<div class='right-sidebar'><article>{body}</article><div class='sidebar'>Latest posts</div>{comments}</div>",
        f"<div class='sidebar-left'><div class='content'>{body}</div><div class='ad'>Buy</div></div>",
    ):
        assert main_text.main_text(page) == "Title\n\nThe article says this.", page
    assert main_text.main_text(comments) == main_text.main_text("<div class='cookie-notice'><p>We use cookies.</p></div>") == ""


def test_all_blocks_between_surge_and_dive_are_kept():
    long = "Whisk the eggs, add the flour and the milk, and leave the batter to rest for half an hour before you fry it."
    advert = "<div class='ad'>Buy now</div>" * 4
    menu = "".join(f"<div><a href='/{n}'>Page {n}</a></div>" for n in range(4))
    cases = {
        "<p>Hello world</p>": ["Hello world"],
        f"{menu}<h1><a href='/x'>Pancakes</a></h1><p>{long}</p><ul><li>Two eggs<li>Flour</ul>{menu}": ["Pancakes", long, "Two eggs", "Flour"],
        f"<p>{long}</p>{advert}<p>Enjoy</p>": [long, "Enjoy"],
        f"<p>{long}</p><div><a href='/x'>Batter</a></div><p>Enjoy</p>": [long, "Batter", "Enjoy"],
    }
    for page, blocks in cases.items():
        assert main_text.main_text(page).split("\n\n") == blocks, page
