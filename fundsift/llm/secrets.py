"""Credentials in documents, told from widely copied examples by who else has them.

Three patterns find credentials: values assigned to a name such as ``password``, access key
ids, and long hexadecimal runs.  A fourth collects other long runs of letters and digits that look
random and aren't part of an address, a path or encoded data.  How far a value has spread over the
corpus then decides what it is.  A value that many owners have is an example from a manual or a
template; one that few have looks like a live credential of theirs, unless the value itself looks
like an ordinary word, a checksum or a commit id.

Everything is a SQL expression, an aggregation or a join.  Only documents with candidates
are set aside and shuffled, and values travel as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsift.session import scratch_root

# A value that at least so many owners have, in as many places, is an example.
COPIED_OWNERS = 5

VALUE = "[A-Za-z0-9+/_.=-]+"
# Kind, pattern, shortest value, group of the value.
BASE_KINDS = (
    ("assign", rf"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?({VALUE})", 6, 2),
    ("access", "(AKIA[A-Z0-9]+)", 20, 1),
    ("hex", "([0-9a-f]{24,})", 24, 1),
)
# A run of at least 20 with a digit, a capital and a small letter.  Addresses and embedded data are matched
# first and have no value, so that no part of them counts.  Lines of encoded data follow one another.
RUN = "[A-Za-z0-9+/_-]"
LONG_RUN = (
    "key", rf"(?:[A-Za-z][A-Za-z0-9+]*://|www\.|data:)[^\s\"'<>]*+"
    rf"|(?<![A-Za-z0-9+/_.:@%&#~\\-])(?<![A-Za-z0-9+/=]{{20}}\r?\n)(?!sha[0-9]+-)"
    rf"((?={RUN}*[0-9])(?={RUN}*[A-Z])(?={RUN}*[a-z]){RUN}{{20,200}}+)(?!=*\r?\n[A-Za-z0-9+/=]{{20}})(?![.:@%/]?[A-Za-z0-9])", 20, 1
)
# Lengths of common checksums in hexadecimal digits; commit ids have them too.
CHECKSUM_LENGTHS = (32, 40, 56, 64, 96, 128)
KIND_ORDER = [kind for kind, *_ in BASE_KINDS] + [LONG_RUN[0]]

SPANS = "array<struct<start:int,kind:int,end:int,value_start:int,value:bigint,telling:boolean>>"
SECRETS = "array<struct<kind:string,start:int,end:int,value_start:int,live:boolean>>"


def looks_random(value: Column) -> Column:
    """Whether digits, capitals and small letters are mixed as in a generated key, not as in names and paths."""
    without = lambda pattern, put="": F.length(F.regexp_replace(value, pattern, put))
    groups_of_digits = F.regexp_count(value, F.lit("[0-9]+"))
    marks = F.length(value) - without("[^A-Za-z0-9]")
    changes = without("[a-z]+|[A-Z]+|[0-9]+", ".")
    return (groups_of_digits >= F.greatest(F.lit(2), F.length(value) / 16)) & (10 * marks <= F.length(value)) & (10 * changes >= 4 * F.length(value))


def is_telling(value: Column, kind: str) -> Column:
    """Whether a value that nobody else has can be a credential: words, checksums and commit ids can't."""
    if kind == "assign":
        return value.rlike("[0-9]|[a-z][A-Z]|[+/=_]")
    if kind == "hex":
        return ~F.length(value).isin(*CHECKSUM_LENGTHS)
    return F.lit(True)


def spans_of(text: Column, kind: str, pattern: str, shortest: int, group: int) -> Column:
    """Where ``pattern`` matches, in characters: each match starts where the text between it and the last one ends."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    places = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(so_far: Column, place: Column) -> Column:
        begin = so_far["at"] + F.length(place["before"])
        end = begin + F.length(place["match"])
        span = F.struct(
            begin.alias("start"), F.lit(KIND_ORDER.index(kind)).alias("kind"), end.alias("end"),
            (end - F.length(place["value"])).alias("value_start"), F.xxhash64(place["value"]).alias("value"),
            is_telling(place["value"], kind).alias("telling"),
        )
        long_enough = F.length(place["value"]) >= shortest
        if kind == LONG_RUN[0]:
            long_enough &= looks_random(place["value"])
        return F.struct(
            end.alias("at"),
            F.when(long_enough, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"),
        )

    # The last piece has no match after it.
    found = F.aggregate(F.slice(places, 1, F.size(matches)), start, add, lambda end: end["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def candidates(text: Column) -> Column:
    """All spans of the base kinds, and long runs that overlap none of them, by start and kind."""
    base = F.concat(*[spans_of(text, *kind) for kind in BASE_KINDS])
    apart = lambda run: ~F.exists(base, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))
    found = F.array_sort(F.concat(base, F.filter(spans_of(text, *LONG_RUN), apart)))
    # Cheap tests that every kind passes: most texts end here, before the slower patterns.
    possible = text.rlike("[0-9:=]") | text.contains("AKIA") | text.rlike("[a-f]{24}")
    return F.when(possible, found).otherwise(F.array().cast(SPANS))


def widely_copied(found: DataFrame, owners: int) -> DataFrame:
    """Values of ``found`` that at least ``owners`` owners have in as many repositories."""
    values = found.select("owner", "repository", F.explode("found.value").alias("value"))
    spread = values.groupBy("value").agg(F.count_distinct("owner").alias("o"), F.count_distinct("repository").alias("r"))
    return spread.filter((F.col("o") >= owners) & (F.col("r") >= owners)).select("value")


def with_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id", owners: int = COPIED_OWNERS
) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive) in characters, value_start and ``live``.

    Spans of the base kinds are always listed.  ``live`` is false for values that ``owners`` or more owners
    have in as many repositories, for assigned words, and for hexadecimal runs as long as a checksum or
    commit id; such a run is live where it is assigned to a telling name.  Spans of kind ``key`` are listed
    only if live.  A null or empty text has none.  Null owners and repositories count for nobody, so their
    values look live.  Rows are kept as they are, repeated ones too; a column named ``secrets`` is replaced.
    """
    scratch_root(docs.sparkSession)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), candidates(whole).alias("found"))
    quiet = rows.filter(F.size("found") == 0).select("row", F.array().cast(SECRETS).alias("secrets"))
    found = rows.filter(F.size("found") > 0).withColumn("values", F.array_sort(F.array_distinct(F.col("found.value")))).checkpoint()
    copied = widely_copied(found, owners)
    # Documents with the same values, as copies have, are looked up once.
    lists = found.select("values").distinct().select("values", F.explode("values").alias("value"))
    known = lists.join(copied, "value").groupBy("values").agg(F.collect_list("value").alias("copied"))
    is_live = lambda s: s["telling"] & F.coalesce(~F.array_contains("copied", s["value"]), F.lit(True))
    kinds = F.array(*[F.lit(kind) for kind in KIND_ORDER])
    judged = F.transform("found", lambda s: F.struct(
        kinds[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["value_start"].alias("value_start"), is_live(s).alias("live"),
    ))
    kept = F.filter(judged, lambda s: s["live"] | (s["kind"] != LONG_RUN[0])).cast(SECRETS)
    both = found.join(known, "values", "left").select("row", kept.alias("secrets")).unionByName(quiet)
    return both.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"], "secrets")


def listed(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def without_live_secrets(text: str, secrets: str = "secrets", put: str = "[secret]") -> Column:
    """The text with the values of live secrets replaced; examples stay, and so does a null text."""
    whole = F.col(text).cast("string")
    live = F.array_sort(F.transform(F.filter(secrets, lambda s: s["live"]), lambda s: F.struct(s["value_start"], s["end"])))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def add(so_far: Column, span: Column) -> Column:
        begin, end = span["value_start"], span["end"]
        more = F.concat(so_far["text"], whole.substr(so_far["at"] + 1, begin - so_far["at"]), F.lit(put))
        return F.when(begin >= so_far["at"], F.struct(more.alias("text"), end.alias("at"))).otherwise(
            F.struct(so_far["text"].alias("text"), F.greatest(so_far["at"], end).alias("at"))
        )

    rest = lambda so_far: F.concat(so_far["text"], whole.substr(so_far["at"] + 1, F.length(whole)))
    return F.when(F.size(live) > 0, F.aggregate(live, start, add, rest)).otherwise(whole)
