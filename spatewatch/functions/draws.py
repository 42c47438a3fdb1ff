"""Deterministic pseudorandom values derived from row keys.

``rand`` and ``randn`` depend on partitioning and row order, so a rerun or task retry can
produce different values. Hashing the key gives each row the same value in every run.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sin, sqrt, xxhash64

DEFAULT_SEED = 42


def uniform_draw(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform sample in the open interval (0, 1). Different salts give independent samples."""
    hash_bits = shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 12)
    return (hash_bits + 0.5) / 2.0**52


def normal_pair(
    key: Column, salt: str, seed: int = DEFAULT_SEED
) -> tuple[Column, Column]:
    """Return two independent standard normal samples using the Box-Muller transform."""
    radius = sqrt(log(uniform_draw(key, f"{salt} radius", seed)) * -2.0)
    angle = uniform_draw(key, f"{salt} angle", seed) * math.tau
    return radius * cos(angle), radius * sin(angle)
