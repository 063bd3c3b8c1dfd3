"""How the sources of a corpus differ in the words they use, language by language.

Every text goes through one byte table, which lowers capitals and blanks everything between
words, and is then split and counted.  Counts are summed up for each batch before Spark sums
them over the corpus.  Each source's smoothed share of every term is then compared with the
other sources' and with the whole language's.  All sums are over integers, so results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsift.session import checkpointed

# Letters stay, capitals become small, bytes of other alphabets stay; all else is a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# Shares are counted in billionths.
WHOLE = 1_000_000_000

# Entries that a task counts before it passes sums on, and cells that it compares at a time.
MOST_ENTRIES = 2_000_000
MOST_CELLS = 1_000_000

# Most sources of all languages whose totals are sent to every task.
SOURCES_TO_SEND = 100_000

COUNTS_SCHEMA = "lang string, source string, term binary, uses bigint, docs bigint"
SUMS_SCHEMA = "lang string, source string, item string, value bigint"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents with it, by language and source."""
    groups: dict[tuple[str, str], int] = {}
    group_of: list[int] = []
    sizes: list[int] = []
    terms: list[bytes] = []
    uses: list[int] = []

    def summed() -> pa.RecordBatch:
        entries = pa.table({"group": np.repeat(np.array(group_of, np.int64), sizes), "term": pa.array(terms, pa.binary()), "uses": uses})
        sums = entries.group_by(["group", "term"]).aggregate([("uses", "sum"), ("uses", "count")]).combine_chunks()
        names = list(groups)
        place = sums["group"].combine_chunks()
        lang, source = (pa.array([name[k] for name in names], pa.string()).take(place) for k in (0, 1))
        columns = [lang, source, *(sums[c].combine_chunks() for c in ("term", "uses_sum", "uses_count"))]
        for entry in (group_of, sizes, terms, uses):
            entry.clear()
        return pa.record_batch(columns, ["lang", "source", "term", "uses", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            found = Counter(text.translate(WORD_BYTES).split())
            group_of.append(groups.setdefault((lang, source), len(groups)))
            sizes.append(len(found))
            terms.extend(found)
            uses.extend(found.values())
            if len(terms) >= MOST_ENTRIES:
                yield summed()
    if terms:
        yield summed()


def share(uses: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term with so many ``uses`` among ``total``, in billionths, never 0."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", wide(uses + 1) * F.lit(WHOLE), wide(total + n_terms))


def departure(own: Column, other: Column) -> Column:
    """By how much a share departs from another, weighted as in a chi-square statistic."""
    return F.call_function("div", (own - other) * (own - other), other)


def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Departures of all sources of a language from one another, summed over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    sources: dict[str, list[str]] = {}
    for batch in batches:
        rows = [*zip(*(batch[c].to_pylist() for c in ("lang", "places", "shares")))]
        unused = dict(zip(batch["lang"].to_pylist(), range(batch.num_rows)))
        for lang, row in unused.items():
            names = sources.setdefault(lang, batch["sources"][row].as_py())
            least = np.array(batch["least"][row].as_py(), np.int64)
            total = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
            own = [(places, shares) for name, places, shares in rows if name == lang]
            step = max(1, MOST_CELLS // len(names))
            for start in range(0, len(own), step):
                part = own[start : start + step]
                p = np.repeat(least[None], len(part), axis=0)
                at = np.repeat(np.arange(len(part)), [len(places) for places, _ in part])
                p[at, np.concatenate([places for places, _ in part])] = np.concatenate([shares for _, shares in part])
                for other in range(len(names)):
                    q = p[:, other : other + 1]
                    total[:, other] += ((p - q) ** 2 // q).sum(axis=0)
    for lang, total in sums.items():
        names = sources[lang]
        yield pa.record_batch({
            "lang": pa.array([lang] * total.size), "source": pa.array(np.repeat(names, len(names)).tolist(), pa.string()),
            "item": pa.array(names * len(names), pa.string()), "value": pa.array(total.ravel()),
        })


def source_divergence(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 3, most_terms: int = 200
) -> DataFrame:
    """How far each source departs from the others of its language, and by which terms.

    Terms are runs of letters, with A to Z lowered, that occur in ``least_docs`` or more documents
    of a language.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1
    for the largest value; ties go by item.  Part ``pair`` has every other source of the language,
    part ``term`` the ``most_terms`` terms that the source uses most above the language's share.

    Null texts, languages and sources count as empty, and repeated rows count each time.  A source
    without terms is compared too; without any kept term all values are 0.  An empty table gives an
    empty result.  Each task holds one number for each pair of sources, as the result does.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(filled(lang).alias("lang"), filled(source).alias("source"), filled(text).cast("binary").alias("text"))
    counts = rows.mapInArrow(count_terms, COUNTS_SCHEMA).groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "uses")).alias("by_source"), F.sum("docs").alias("docs"))
    terms = checkpointed(terms.filter(F.col("docs") >= least_docs).select("lang", F.col("term").cast("string").alias("term"), "by_source"))

    # One row for each language: its kept terms, and its sources with the uses they have of them.
    used = terms.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    totals = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0, ["total"])
    listed = F.array_sort(F.collect_list(F.struct("source", "total")))
    langs = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"), listed.alias("totals"))
    langs = langs.join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang", "left").fillna(0, ["n_terms"])
    langs = checkpointed(langs.withColumn("sources", F.col("totals.source")))
    # A language can hold most terms: its terms only stay spread out if the totals come to them.
    few = (langs.agg(F.sum(F.size("sources"))).first()[0] or 0) <= SOURCES_TO_SEND

    n_terms = F.col("n_terms")
    placed = F.transform("by_source", lambda u: F.struct((F.array_position("sources", u["source"]) - 1).cast("int").alias("place"), u["uses"].alias("uses")))
    kept = terms.join(F.broadcast(langs) if few else langs, "lang").withColumn("placed", placed)
    shares = F.transform("placed", lambda u: share(u["uses"], F.get("totals", u["place"])["total"], n_terms))
    least = F.transform("totals", lambda t: share(F.lit(0), t["total"], n_terms))
    compared = kept.select("lang", "sources", least.alias("least"), F.col("placed.place").alias("places"), shares.alias("shares"))
    sums = compared.mapInArrow(compare_sources, SUMS_SCHEMA).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = langs.select("lang", "sources", F.explode("sources").alias("source")).select("lang", "source", F.explode("sources").alias("item"))
    pairs = pairs.filter("source != item").join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])

    everywhere = F.aggregate("by_source", F.lit(0).cast("bigint"), lambda n, u: n + u["uses"])
    standing = kept.select("lang", "term", share(everywhere, F.col("lang_total"), n_terms).alias("q"), F.explode(F.arrays_zip(
        F.col("by_source.source").alias("source"), shares.alias("p"))).alias("own"))
    standing = standing.filter("own.p > q").select("lang", "own.source", F.col("term").alias("item"), departure(F.col("own.p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, found: found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).unionByName(ranked("term", standing).filter(F.col("rank") <= most_terms))
