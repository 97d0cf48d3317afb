"""The 32-bit MurmurHash2 that log producers use to pick a key's partition.

Spark's built-in ``hash`` is Murmur3, which picks different partitions, so
the default producer partitioner is reproduced here as a small helper that a
vectorized (Arrow-batched) pandas UDF applies once per distinct key of each
batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

SEED = 0x9747B28C
M = 0x5BD1E995
MASK = 0xFFFFFFFF


def murmur2(data: bytes) -> int:
    """Signed 32-bit MurmurHash2 of ``data`` with the producer's seed."""
    n = len(data)
    h = (SEED ^ n) & MASK
    whole = n - n % 4
    for i in range(0, whole, 4):
        k = data[i] | (data[i + 1] << 8) | (data[i + 2] << 16) | (data[i + 3] << 24)
        k = (k * M) & MASK
        k ^= k >> 24
        k = (k * M) & MASK
        h = (h * M) & MASK
        h ^= k
    rest = n % 4
    if rest == 3:
        h ^= data[whole + 2] << 16
    if rest >= 2:
        h ^= data[whole + 1] << 8
    if rest >= 1:
        h ^= data[whole]
        h = (h * M) & MASK
    h ^= h >> 13
    h = (h * M) & MASK
    h ^= h >> 15
    return h - (1 << 32) if h & 0x80000000 else h


def partition_for(key: str, partitions: int) -> int:
    """Partition the default partitioner picks for a non-null text key."""
    return (murmur2(key.encode("utf-8")) & 0x7FFFFFFF) % partitions


@F.pandas_udf(IntegerType())
def _hashes(keys: pd.Series) -> pd.Series:
    table = {k: murmur2(k.encode("utf-8")) & 0x7FFFFFFF for k in keys.dropna().unique()}
    return keys.map(table).astype("Int32")


def key_hash(key) -> Column:
    """Column: the non-negative hash of a text key (null for a null key)."""
    return _hashes(F.col(key) if isinstance(key, str) else key)


def key_partition(key, partitions: int) -> Column:
    """Column: the default-partitioner partition of a text key (null for a null key)."""
    return key_hash(key) % partitions
