"""Stable surrogate keys.

A key is the MD5 of the natural key, laid out as a UUID (8-4-4-4-12 hex).
Each part is written as ``<length>:<text>``, or ``N`` for null, before hashing,
so nulls, empty strings and separators inside values can never collide.
Equal natural keys always get equal keys, in any job, partitioning or run, so
facts can compute keys by projection instead of joining the dimensions, and a
recomputed dimension never orphans stored facts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(c: Column) -> Column:
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def _digest(*cols: str | Column) -> Column:
    parts = [_part(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def row_digest(*cols: str | Column) -> Column:
    """16 bytes that are equal for rows with equal ``cols``, null equal to null, and differ for others."""
    return F.unhex(_digest(*cols))


def surrogate_key(*cols: str | Column) -> Column:
    """UUID-shaped MD5 of the natural key made of ``cols``."""
    h = _digest(*cols)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def random_key() -> Column:
    """A random UUID per row: only stable once the dimension is stored and read back."""
    return F.expr("uuid()")
