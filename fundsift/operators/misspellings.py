"""Company names that are one typing error away from a registered name.

Two names that differ by one added, missing, replaced or swapped character become equal once at most
one character is taken out of each.  So names meet in an equi-join on all their shortened forms, and
only those that meet are compared; no name is compared with the whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsift.functions.money import money, money_round
from fundsift.functions.text import normalise_text, title_case


def without_case(name: Column) -> Column:
    # Lower-casing whole strings gives a capital sigma another form at the end of a word.
    return F.lower(F.translate(name, "Σ", "σ"))


def rest(text: Column, start: Column) -> Column:
    return F.substr(text, start, F.length(text))


def shortened(text: Column) -> Column:
    """Hashes of the text and of all texts that lack one of its characters."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(F.concat(F.substr(text, F.lit(1), i - 1), rest(text, i + 1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(text != "", cut).otherwise(F.array().cast("array<bigint>"))))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether two texts are equal, or differ by a character added, missing or replaced, or by two neighbours swapped."""
    swapped = lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), rest(a, i + 2))
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    same_length = F.length(a) == F.length(b)
    return (F.levenshtein(a, b) <= 1) | (same_length & F.exists(places, lambda i: swapped(i) == b))


def registered_names(directory: DataFrame) -> DataFrame:
    """The distinct ``company_name`` values of a directory, cleaned as in the deals."""
    names = directory.select(title_case(normalise_text("company_name")).alias("company_name"))
    return names.filter(F.col("company_name").isNotNull()).distinct()


def company_names(deals: DataFrame) -> DataFrame:
    """Each company name of the deals with its number of deals and exact total."""
    named = deals.filter(F.col("company_name").isNotNull())
    return named.groupBy("company_name").agg(F.count(F.lit(1)).alias("deals"), F.sum(money("funding_amount")).alias("total"))


def likely_names(names: DataFrame, registered: DataFrame) -> DataFrame:
    """Each name that isn't registered, with ``meant``: the registered names one typing error away, if there are any."""
    keyed = lambda df, name: df.select(F.col("company_name").alias(name), without_case(F.col("company_name")).alias(f"{name}_plain")).select(
        "*", F.explode(shortened(F.col(f"{name}_plain"))).alias("key")
    )
    unknown = names.select("company_name").join(registered, "company_name", "left_anti")
    # Every name has many shortened forms, which Spark's size estimate leaves out; unhinted, it may send them all to every task.
    met = keyed(unknown, "typed").join(keyed(registered, "known").hint("merge"), "key").drop("key").distinct()
    close = met.filter(one_error_apart(F.col("typed_plain"), F.col("known_plain")))
    return close.groupBy("typed").agg(F.sort_array(F.collect_set("known")).alias("meant"))


def misspelt_groups(names: DataFrame, registered: DataFrame, likely: DataFrame) -> DataFrame:
    """Per registered name with misspellings: these, and the deals and total of all of them together.

    A name that may mean several registered ones belongs to none.
    """
    clear = likely.filter(F.size("meant") == 1).select(F.col("typed").alias("company_name"), F.col("meant")[0].alias("known"))
    errors = clear.join(names, "company_name").groupBy("known").agg(
        F.sort_array(F.collect_set("company_name")).alias("misspellings"), F.sum("deals").alias("more"), F.sum("total").alias("more_total")
    )
    own = errors.join(names.withColumnRenamed("company_name", "known"), "known", "left").fillna(0, ["deals"])
    total = F.col("more_total") + F.coalesce("total", F.lit(0))
    return own.select(F.col("known").alias("company_name"), "misspellings", (F.col("deals") + F.col("more")).alias("deals"), money_round(total).alias("total_raised"))
