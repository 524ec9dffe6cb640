"""Deterministic pseudo-random draws computed by hashing a row's key.

Unlike ``rand()``, they do not depend on partitioning, so a retried task or a rerun on
another cluster produces the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike

_MANTISSA_BITS = 52


def uniform(seed: int | str, *key_cols: ColumnLike) -> Column:
    """Draw a uniform value from the open interval (0, 1), determined by the seed and key."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _MANTISSA_BITS)
    return (bits.cast("double") + 0.5) / float(2**_MANTISSA_BITS)


def standard_normal(seed: int | str, *key_cols: ColumnLike) -> Column:
    """Draw a standard normal value with the Box-Muller transform, determined by the seed and key."""
    radius = F.sqrt(-2.0 * F.log(uniform(f"{seed}/radius", *key_cols)))
    return radius * F.cos(math.tau * uniform(f"{seed}/angle", *key_cols))
