"""Deterministic random sampling based on a hash of each row's key.

``rand()`` depends on partitioning and row order, so a retried task can change its result. Hashing
the key, the seed and a per-draw salt gives the same value on any cluster, in any order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random generator for rows identified by ``key``. Different salts give independent draws."""

    key: Column
    seed: int | Column
    scope: str = ""

    def within(self, scope: str) -> KeyedRandom:
        """Return a generator in a nested scope, whose draws are independent of this one's even for the same salt."""
        return replace(self, scope=f"{self.scope}{scope}/")

    def bits(self, salt: str) -> Column:
        """Draw a uniform 64-bit integer."""
        return xxhash64(self.key, lit(self.seed).cast("bigint"), lit(self.scope + salt))

    def uniform(self, salt: str) -> Column:
        """Draw a uniform double from the open interval (0, 1)."""
        return (
            shiftrightunsigned(self.bits(salt), 64 - _UNIFORM_BITS) + 0.5
        ) / 2.0**_UNIFORM_BITS

    def chance(self, salt: str, probability: float | Column) -> Column:
        """Draw a Bernoulli sample that is true with the given probability."""
        return self.uniform(salt) < probability

    def normal(self, salt: str, mean: float, stddev: float) -> Column:
        """Draw from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{salt}/radius")))
        return mean + stddev * radius * cos(2 * math.pi * self.uniform(f"{salt}/angle"))

    def choice(
        self, salt: str, probabilities: Mapping[str, float] | Mapping[int, float]
    ) -> Column:
        """Draw from a categorical distribution, given as a mapping from option to probability."""
        draw = self.uniform(salt)
        *upper_bounds, (last_option, _) = zip(
            probabilities, accumulate(probabilities.values())
        )
        return coalesce(
            *(when(draw < bound, option) for option, bound in upper_bounds),
            lit(last_option),
        )

    def poisson(self, salt: str, mean: float) -> Column:
        """Draw from a Poisson distribution. Intended for small means."""
        support = range(math.ceil(mean + 8 * math.sqrt(mean)) + 8)
        return self.choice(
            salt, {k: math.exp(-mean) * mean**k / math.factorial(k) for k in support}
        )
