"""Deal dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundsift.functions.text import normalise_text

# A deal date is a four-digit year, a one- or two-digit month and a one- or two-digit
# day separated by '-', and nothing else.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_deal_date(c: Column | str) -> Column:
    """Date text -> DATE, or null when it is missing, of another shape or not a real day.

    ``2021-08-09`` and ``2021-8-5`` are read; ``09/08/2021``, ``2021-02-30``, a date with a
    time of day, ``Q3 2021`` and a bare year are null.  One fixed shape keeps the result
    independent of row order, unlike format guessing.
    """
    return read_deal_date(normalise_text(c))


def read_deal_date(text: Column | str) -> Column:
    """Like ``parse_deal_date`` for text that is already trimmed, tokens made null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_DATE_SHAPE), t.try_cast("date"))
