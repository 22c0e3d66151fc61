"""Deterministic key hashing for splits and samples.

Both depend only on the key and a seed, never on partitioning or row order,
so every executor reaches the same decision for the same review id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_BUCKETS = 10000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_bucket(key: Column | str = "review_id", seed: int = 42) -> Column:
    """First 8 hex digits of MD5('<seed>:<key>') as an integer, modulo 10,000."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % SPLIT_BUCKETS).cast(
        "int"
    )


def split_side(
    key: Column | str = "review_id", seed: int = 42, train_share: float = 0.8
) -> Column:
    """``train`` when the key's bucket is below ``train_share`` of the buckets, else ``test``."""
    cut = int(round(train_share * SPLIT_BUCKETS))
    return F.when(split_bucket(key, seed) < cut, F.lit("train")).otherwise(F.lit("test"))


def uniform_fraction(key: Column | str, seed: int = 42) -> Column:
    """A pseudo-random number in [0, 1) derived from the key and seed."""
    h = F.xxhash64(F.lit(seed), _col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def row_key(*cols: Column | str) -> Column:
    """A 64-bit hash of a whole row, null-aware.

    ``xxhash64`` skips null inputs, so a bit mask of the null columns is
    hashed too; rows that differ only in which column is null get different
    keys.  Used to tell versions of one review apart, where a collision would
    need two versions of the same id to share 64 bits.
    """
    columns = [_col(c) for c in cols]
    mask = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        mask = mask + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return F.xxhash64(mask, *columns)
