"""Hashing helpers.

``murmur3_32`` is MurmurHash3 x86 32-bit (Appleby), the function MLlib's feature
hashers apply to UTF-8 bytes with seed 42. It is only used on the driver for
column *names*, which are fixed by the schema; hashing of data values always runs
inside Spark (``FeatureHasher``, ``HashingTF``).

``split_fraction`` maps a key to a uniform number in [0, 1) with Spark's 64-bit
xxHash, so a seeded split depends only on the key, not on partitioning or order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_HASH_SEED = 42

_C1 = 0xCC9E2D51
_C2 = 0x1B873593
_MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _MASK


def murmur3_32(data: bytes, seed: int = FEATURE_HASH_SEED) -> int:
    """Signed 32-bit MurmurHash3 x86 of ``data``."""
    h = seed & _MASK
    full = len(data) // 4 * 4
    for i in range(0, full, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = _rotl((k * _C1) & _MASK, 15) * _C2 & _MASK
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & _MASK
    tail = data[full:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = _rotl((k * _C1) & _MASK, 15) * _C2 & _MASK
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def feature_bucket(term: str, num_features: int, seed: int = FEATURE_HASH_SEED) -> int:
    """Bucket of a term (non-negative modulo), as MLlib's hashers assign it."""
    return murmur3_32(term.encode("utf-8"), seed) % num_features


def split_fraction(seed: int, *keys: Column | str) -> Column:
    """A uniform value in [0, 1) determined by the keys and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
