"""Seeded, partition-independent randomness.

``rand(seed)`` depends on how rows are partitioned, so a split or a fold drawn with it
changes when the input is repartitioned.  Instead every random draw is a hash of
``seed:purpose:key``: the first 13 hex digits of its MD5, read as a 52-bit integer.
Different purposes (split, fold, base row, neighbour, interpolation) give independent
streams from the same seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52
HASH_SCALE = float(1 << HASH_BITS)


def seeded_hash(seed: int, purpose: str, key: Column | str) -> Column:
    """A 52-bit non-negative long, uniform over keys, fixed by (seed, purpose, key)."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def seeded_uniform(seed: int, purpose: str, key: Column | str) -> Column:
    """A draw in [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, purpose, key) / F.lit(HASH_SCALE)


def seeded_hash_sql(seed: int, purpose: str, key_sql: str) -> str:
    """The same hash written for DuckDB, used by the SQL cross-checks."""
    return (f"('0x' || substr(md5('{seed}:{purpose}:' || CAST({key_sql} AS VARCHAR)), 1, 13))"
            "::BIGINT")
