"""Deterministic random values derived from a seed and a row key, independent of row order, partitioning and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def seeded_hash(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit integer per key. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom number per key, uniformly distributed over [0, 1)."""
    return shiftrightunsigned(seeded_hash(salt, *keys, seed=seed), 11) / float(1 << 53)
