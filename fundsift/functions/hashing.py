"""Seeded pseudo-random numbers that depend only on row content.

``rand(seed)`` changes with partitioning; a hash of the seed, a purpose label and key
columns does not, so generated and injected data is the same on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5(seed|purpose|keys)."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    parts += [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
