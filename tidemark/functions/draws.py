"""Deterministic random values derived from a row key and a seed.

``rand`` and ``randn`` depend on partitioning, so they can vary across clusters and task
retries. Hashing the key gives a row the same value wherever it is computed. Different
``salt`` strings produce independent values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52


def uniform(
    key: Column | str, seed: int, salt: str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Sample from a uniform distribution between ``low`` and ``high``."""
    hashed = F.xxhash64(F.lit(f"{seed}/{salt}"), key)
    unit = (F.shiftrightunsigned(hashed, 64 - _BITS) + 0.5) / float(2**_BITS)
    return unit * (high - low) + low


def normal(
    key: Column | str, seed: int, salt: str, mean: float = 0.0, stddev: float = 1.0
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = F.sqrt(F.log(uniform(key, seed, f"{salt}/radius")) * -2.0)
    angle = uniform(key, seed, f"{salt}/angle", high=math.tau)
    return radius * F.cos(angle) * stddev + mean
