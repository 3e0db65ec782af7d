"""Deterministic pseudorandom numbers generated by hashing a row's key columns.

Unlike `rand()`, they do not depend on partitioning or row order, so task retries and reruns produce the
same values. Use different `purpose` labels to get independent draws for the same row.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from tallyloom.functions import ColumnOrName

DEFAULT_SEED = 42
_FRACTION_BITS = 53
_XXH_1 = 0x9E3779B185EBCA87
_XXH_2 = 0xC2B2AE3D27D4EB4F
_XXH_3 = 0x165667B19E3779F9
_XXH_5 = 0x27D4EB2F165667C5


def random_key(
    *key_cols: ColumnOrName, purpose: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a pseudorandom 64-bit integer. Sort by it to put rows in random order."""
    return xxhash64(lit(f"{purpose}:{seed}"), *key_cols)


def uniform(*key_cols: ColumnOrName, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = shiftrightunsigned(
        random_key(*key_cols, purpose=purpose, seed=seed), 64 - _FRACTION_BITS
    )
    return bits / float(2**_FRACTION_BITS)


def uniform_from_keys(keys: np.ndarray, draw_index: int) -> np.ndarray:
    """Reproduce `uniform` in NumPy from `random_key` values, with the int `draw_index` as an extra key column.

    This lets a task generate many draws from a single input row. It computes the XXH64 hash of the four bytes
    of `draw_index`, seeded with each key.
    """
    bits = (keys.view(np.uint64) + (_XXH_5 + 4)) ^ (draw_index % 2**32 * _XXH_1 % 2**64)
    bits = ((bits << 23) | (bits >> 41)) * _XXH_2 + _XXH_3
    for shift, factor in (33, _XXH_2), (29, _XXH_3):
        bits ^= bits >> shift
        bits *= factor
    bits ^= bits >> 32
    return (bits >> (64 - _FRACTION_BITS)) * 2.0**-_FRACTION_BITS


def random_int(
    upper_bound: Column | int,
    *key_cols: ColumnOrName,
    purpose: str,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`)."""
    return pmod(random_key(*key_cols, purpose=purpose, seed=seed), lit(upper_bound))
