"""Seeded, partition-independent pseudo-random draws.

``h(seed, salt, key)`` is the first 32 bits of the MD5 of ``"<seed>|<salt>|<key>"``
read as an unsigned integer, and ``u = h / 2**32`` is a uniform draw in [0, 1).
Both depend only on the row's key, so samples, splits and generated values are
the same whatever the partitioning or row order, and an engine with MD5 (such as
DuckDB) can reproduce them.  Use a different salt for every independent draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def hash32(seed: int, salt: str, key: Column) -> Column:
    """Unsigned 32-bit hash of ``"<seed>|<salt>|<key>"`` as a bigint."""
    text = F.concat(F.lit(f"{seed}|{salt}|"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash60(seed: int, salt: str, key: Column) -> Column:
    """Unsigned 60-bit hash of ``"<seed>|<salt>|<key>"``, to draw from more rows than 32 bits can number."""
    text = F.concat(F.lit(f"{seed}|{salt}|"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform(seed: int, salt: str, key: Column) -> Column:
    """Uniform draw in [0, 1) keyed by ``key``."""
    return hash32(seed, salt, key) / F.lit(TWO_POW_32)


def pick(values: list, index: Column) -> Column:
    """Element ``index mod len(values)`` (0-based) of a literal list."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(index, F.lit(len(values))) + 1).cast("int"))


def uuid_from(seed: int, salt: str, key: Column) -> Column:
    """A UUID-shaped string derived from the MD5 of seed, salt and key."""
    digest = F.md5(F.concat(F.lit(f"{seed}|{salt}|"), key.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
