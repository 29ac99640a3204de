"""Deterministic, hash-based pseudorandom values that depend on row contents and not on partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, pmod, substring, xxhash64

SEED = 42
_FRACTION_STEPS = 1 << 53


def is_held_out(*keys: Column | str, fraction: float = 0.2, seed: int = SEED) -> Column:
    """Flag `fraction` of keys, rounded to a whole percent, as the test set. MD5 makes it portable across engines."""
    digest = md5(concat_ws(":", lit(seed), *keys))
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("long") % 100
    return bucket >= round(100 * (1 - fraction))


def draw(
    upper_bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Hash the keys to a uniform integer in [0, upper_bound). Different salts give independent values."""
    return pmod(xxhash64(lit(f"{seed}:{salt}"), *keys), lit(upper_bound))


def hash_to_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1)."""
    return draw(_FRACTION_STEPS, seed, salt, *keys) / _FRACTION_STEPS
