"""Text normalisation as Spark column expressions.

Feeds pad values with every kind of white space and write missing values as tokens
such as ``NA`` or ``null``.  These helpers clean text the way the deal job expects,
without Python UDFs: trimming is Spark's ``btrim`` with an explicit character set, and
title case is a split on word boundaries plus a per-piece upper/lower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a value: the characters Python's str.strip()
# removes, i.e. tab, line feed, vertical tab, form feed, carriage return, U+001C..U+001F,
# space, next line, no-break space, ogham space, U+2000..U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = "".join(chr(cp) for cp in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))

# A Java-regex character class matching exactly the characters of WHITESPACE.
WHITESPACE_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]"

# Text that stands for a missing value in a landed file, compared exactly (before
# trimming, case-sensitive): the null markers common CSV readers recognise.
NULL_TOKENS = (
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters that end a word for title casing: anything that is not a cased letter.
_AFTER_UNCASED = r"(?<=[^\p{Lu}\p{Ll}\p{Lt}])"

# Text of ASCII letters, digits, spaces and common signs that is in title case already.
_TITLE_CASED = r"^[ -@]*(?:[A-Z][a-z]*(?:[ -@]+|$))*+$"

# A private-use character marking word starts inserted for title casing.
_MARK = "\ue000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (see WHITESPACE); inner text is kept.

    A value made only of white space becomes the empty string; null stays null.
    """
    c = _col(c)
    # Most values begin and end with a visible ASCII character, and looking is cheaper than trimming.
    # The last byte is found at once; for the last character, all of them would be counted.
    last = F.substring(c.cast("binary"), -1, 1)
    clean = c.between("!", "~") & last.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def is_null_token(c: Column | str) -> Column:
    """True when the value is exactly one of NULL_TOKENS (no trimming, case-sensitive)."""
    return _col(c).isin(*NULL_TOKENS)


def is_blank(c: Column | str) -> Column:
    """True when the value is empty or white space only."""
    return strip_whitespace(c) == F.lit("")


def blank_to_null(c: Column | str) -> Column:
    """Null for null tokens, empty and white-space-only values; other text kept exactly."""
    c = _col(c)
    return F.when(~is_null_token(c) & ~is_blank(c), c)


def normalise_text(c: Column | str) -> Column:
    """The cleaning's text rule: null tokens become null, the rest is trimmed, and a
    value that trims to nothing becomes null."""
    c = _col(c)
    stripped = strip_whitespace(c)
    return F.when(~is_null_token(c) & (stripped != F.lit("")), stripped)


def _title_case_by_pieces(c: Column) -> Column:
    pieces = F.split(c, _AFTER_UNCASED, -1)
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(capitalised, "")


def title_case(c: Column | str) -> Column:
    """Title case as Python's ``str.title``: a letter is upper-cased when it is first or
    follows a character that is not a cased letter, and lower-cased otherwise.

    ``pre-series a`` -> ``Pre-Series A``, ``o'neil`` -> ``O'Neil``, ``3m co`` -> ``3M Co``,
    ``HealthAI`` -> ``Healthai``.  Spark's ``initcap`` starts words only after a space, so
    a value holding other uncased characters gets a marker and a space after each of them
    first; ``initcap`` then starts a word there and the markers are removed.  Values made
    of cased letters and spaces (most names) go straight to ``initcap``.  A value that
    already holds the marker falls back to splitting and capitalising each piece.  Most
    values are in title case as they come, and stay as they are.
    """
    c = _col(c)
    marked = F.regexp_replace(c, r"([^\p{Lu}\p{Ll}\p{Lt} ])", "$1" + _MARK + " ")
    via_markers = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    return (
        F.when(c.rlike(_TITLE_CASED), c)
        .when(c.rlike(r"^[\p{Lu}\p{Ll}\p{Lt} ]*$"), F.initcap(c))
        .when(c.contains(_MARK), _title_case_by_pieces(c))
        .otherwise(via_markers)
    )


def fold_case_and_spaces(c: Column | str) -> Column:
    """Lower-case a value letter by letter and collapse each run of inner white space to one space."""
    # Lower-casing whole strings gives a capital sigma another form at the end of a word.
    return F.lower(F.translate(F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " "), "Σ", "σ"))
