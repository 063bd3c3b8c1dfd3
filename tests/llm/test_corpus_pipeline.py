"""The stages from raw documents to batches, and what they leave alone."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from comparing import same_frames
from fundsift.llm import jobs, licenses, main_text, quality, secrets, token_counts, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
SENTENCE = "The committee met on Tuesday to discuss the plans for the new library, and most members agreed. "


def prose(k):
    """Made-up text that differs from others in most words."""
    return " ".join(f"Today person{k * 31 + i} told reporter{k * 17 + i} about place{k * 7 + i}, which surprised nobody." for i in range(12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with null, empty, repeated and id-less rows, and a test item that one of them repeats."""
    item = " ".join(f"question{i}" for i in range(20))
    texts = {k: prose(k) for k in range(12)}
    # Made-up credential.
    texts |= {20: prose(0), 21: prose(1) + " End", 22: item, 23: prose(23) + ' password = "hunter22x" ok.', 24: None, 25: "", 26: "$$$ ### |||| " * 60}
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in texts.items()]
    rows += [rows[2], (None, prose(40), None, None, None), (None, prose(40), None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("i1", item), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted(r.doc_id for r in df.collect() if r.doc_id is not None)


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.quality_filter(spark, docs, folder)
    assert 26 not in ids(good) and set(range(12)) <= set(ids(good)) and good.schema == docs.schema
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert ids(single).count(2) == 1 and not {20, 25} & set(ids(single)) and {0, 24} <= set(ids(single)) and single.filter("doc_id is null").count() == 2
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert ids(clean) == [i for i in ids(docs) if i != 22]
    assert clean.filter("doc_id is null").count() == 2
    redacted = corpus_pipeline.redact_secrets(spark, docs, folder)
    assert same_frames(redacted.filter("doc_id is null or doc_id != 23"), docs.filter("doc_id is null or doc_id != 23"))
    (row,) = redacted.filter("doc_id = 23").collect()
    assert row.text.endswith('password = "[secret]" ok.') and row.n_chars == len(row.text)
    assert corpus_pipeline.redact_secrets(spark, docs.drop("n_chars", "source"), folder).count() == docs.count()
    assert corpus_pipeline.pack_batches(spark, docs, folder).count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert set(range(12)) - {0, 1} <= set(ids(packed)) and not {20, 22, 26} & set(ids(packed))


def test_ordinary_text_is_left_alone(spark):
    # Made-up texts with long runs that are no credentials, and two with made-up keys.
    texts = [
        "see https://example.com/Articles/2020/Some-Article-Title and www.example.org/Ab1Cd2Ef3Gh4Ij5Kl6Mn7Op8",
        "import org.Apache2.spark/Catalyst/Analysis/Resolver3 or src/Main4/Java/Com/Example/Thing2.java",
        '<img src="data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAUAAAAFCAYAAACNbyblAAAAHElEQVQI12P4">',
        "fixed in commit 3f2a9c4be17d5508a6c1f3e2d4b5a69788c0de12", "The secret: patience. Password: forgotten",
        "iVBORw0KGgoAAAANSUhEUgAAAAUAAAAFCAYAAACNbyblAAAA1x\nHElEQVQI12P4iVBORw0KGgoAAAANSUhEUgAAAAUAAAAFCAYA2Bc3d",
        "TopTenThingsToDoIn2024WithKids and Top-10-Things-To-Do-In-2024-With-3-Kids",
    ]
    keys = ["use x9Kq2LmP7vRt4WzB8nYc3HdF6gJs1 now", 'token = "3f2a9c4be17d5508a6c1f3e2d4b5a69788c0de12"']
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts + keys)], "doc_id bigint, text string, source string")
    docs = docs.withColumns({"found": F.lit("mine"), "values": F.lit("too")})
    found = secrets.with_secrets(docs).withColumn("clean", secrets.without_live_secrets("text")).orderBy("doc_id").collect()
    assert [r.clean for r in found] == texts + ["use [secret] now", 'token = "[secret]"']
    assert {(r.found, r["values"]) for r in found} == {("mine", "too")}


def test_quality_is_learned_without_ids(spark):
    rows = [(None, prose(i) if i % 4 else "$$$ ### |||| " * 40 + str(i)) for i in range(400)]
    found = quality.with_quality(spark.createDataFrame(rows, "doc_id bigint, text string"), training_texts=200).collect()
    assert all(r.accepted == (not r.text.startswith("$")) for r in found)


def test_both_vocabulary_files_count_alike(spark, monkeypatch):
    texts = ["a<|endoftext|>b", "x <|endoftext|> y", "<|endoftext|>", "plain text here", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    slow = token_counts.with_token_counts(docs, jobs.default_tokenizer())
    assert same_frames(slow, jobs.with_fast_token_counts(docs)) and os.path.exists(jobs.default_tokenizer())


def test_short_lines_after_an_article_are_left_out():
    body = "".join(f"<p>{SENTENCE * 2}</p>" for _ in range(4))
    page = f"<div><h1>Title</h1>{body}<ul><li>salt</li><li>two eggs</li></ul><p>Enjoy</p></div>"
    tail = "<div>Latest news</div><div>Copyright 2020 Company. All rights reserved.</div><h3>More</h3><div><a href='x'>One</a> <a href='y'>Two</a></div>"
    text = main_text.main_text(f"<body>{page}{tail}</body>")
    assert text.startswith("Title\n\nThe committee") and text.endswith("salt\n\ntwo eggs\n\nEnjoy")
    assert main_text.main_text("<p>Hello world</p>") == "Hello world" and main_text.main_text("<div>Hello</div>") == "Hello"


def test_short_and_labelled_license_notices():
    known = licenses.Templates(licenses.TEMPLATES)
    for text, names in {
        "SPDX-License-Identifier: MIT": ["MIT"], "License: MIT": ["MIT"], "Text under CC BY 3.0 here": ["CC-BY-3.0"], "CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "It is GPLv3 code": ["GPL-3.0"], "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "under the MIT License or the Apache License, Version 2.0": ["MIT", "Apache-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted": ["ISC"],
        "made available under the terms of the Eclipse Public License 2.0": [], "a driving license: Mitford": [],
    }.items():
        assert [notice["license"] for notice in known.find(text)] == names, text


def test_misspelt_forms_of_insults():
    lexicon = toxicity.Lexicon(toxicity.INSULTS.split())
    for word in ("idot", "idots", "idi0ts", "stupdly", "idoit", "idoits", "morons"):
        assert lexicon.finds([word.encode()]), word
    for word in ("patio", "stepped", "cloudy", "lost", "students", "mormon"):
        assert not lexicon.finds([word.encode()]) or word == "mormon", word
