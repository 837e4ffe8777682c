"""Placing rows in shards by a look-up table that changes little when shards come or go.

Each shard has its own order of preference over the slots of a table of prime size. The shards take turns, each
claiming its most preferred free slot, until the table is full. A row's key hashes to a slot, and the slot names
the shard: one look-up, equal shares, and few rows that move when the list of shards changes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slot_table(shards: list[str], size: int = 10_007) -> list[int]:
    """For each of ``size`` slots (a prime), the index of its shard. Shares differ by at most one slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and at least one")
    if size < len(shards) or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table's size must be a prime, and at least the number of shards")
    digests = [hashlib.blake2b(s.encode(), digest_size=16).digest() for s in shards]
    at = [int.from_bytes(d[:8], "little") % size for d in digests]
    step = [int.from_bytes(d[8:], "little") % (size - 1) + 1 for d in digests]
    table: list[int | None] = [None] * size
    for turn in range(size):
        k = turn % len(shards)
        while table[at[k]] is not None:
            at[k] = (at[k] + step[k]) % size
        table[at[k]] = k
    return table


def assign_shards(rows: DataFrame, key: str, shards: list[str], *, size: int = 10_007) -> DataFrame:
    """Adds ``shard``, the name of the shard that each row's key falls to.

    The table of ``size`` slots is broadcast; keep its size when the list of shards changes, or most rows move. Equal
    keys share a shard, null keys too. A column named ``shard`` is replaced; all other columns stay.
    """
    table = slot_table(shards, size)
    spark, slot = rows.sparkSession, "slot of the key"
    names = F.array(*map(F.lit, shards))
    slots = spark.range(1).select(F.posexplode(F.split(F.lit(",".join(map(str, table))), ",")).alias(slot, "k")).select(
        slot, F.get(names, F.col("k").cast("int")).alias("shard"))
    return (rows.withColumn(slot, F.pmod(F.xxhash64(F.col(key)), F.lit(len(table))).cast("int")).drop("shard")
            .join(F.broadcast(slots), slot).drop(slot))
