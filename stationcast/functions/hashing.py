"""Seeded, partition-independent pseudo-random numbers.

``rand()`` depends on how rows are partitioned, so a rerun after a lost
executor, or on a different cluster size, could draw differently. These
helpers derive every draw from a hash of the seed and the row's own key, so a
row always gets the same draw wherever it is computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52
_SCALE = float(1 << _BITS)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) from ``seed``, a purpose tag and key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    return F.pmod(h, F.lit(1 << _BITS)).cast("double") / F.lit(_SCALE)


def uniform_long(seed: int, purpose: str, bound: Column, *keys: Column) -> Column:
    """A uniform whole number in [0, bound) from the seed and keys."""
    return F.floor(uniform(seed, purpose, *keys) * bound.cast("double")).cast("long")
