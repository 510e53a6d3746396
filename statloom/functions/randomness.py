"""Deterministic pseudorandom numbers derived by hashing a seed, a salt and row keys.

Unlike `rand`, results do not depend on row order, partitioning or task retries. The salt keeps
different uses of the same seed independent, such as a data split and the folds within it.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from statloom.functions.expressions import ColumnOrName, case_when, column

# P(X <= k) for X ~ Poisson(1), truncated where the tail falls below double precision.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))


def random_bits(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a pseudorandom signed 64-bit integer."""
    return xxhash64(lit(f"{seed}:{salt}"), *map(column, keys))


def uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniform pseudorandom number in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *keys), 11) * 2.0**-53


def poisson_count(uniform_sample: Column) -> Column:
    """Convert a `uniform` sample to a Poisson(1) count by inverse transform sampling."""
    branches = [
        (uniform_sample < bound, count) for count, bound in enumerate(POISSON_CDF)
    ]
    return case_when(*branches, default=len(POISSON_CDF))
