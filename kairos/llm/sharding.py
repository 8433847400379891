"""Placement of records on output shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming its most preferred free slot, until the
table is full.  Shards then own nearly equal numbers of slots, and when a shard is
added or removed most slots keep their owner, so most records stay where they are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A prime well over 100 times the usual number of shards, which keeps their shares within about 1%.
TABLE_SIZE = 65537


def _preference(shard: str, size: int) -> tuple[int, int]:
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner of every slot, as a position in ``shards``.

    Names must be distinct; their order in the list doesn't matter for which shard owns a slot.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("give at least one shard, each under its own name")
    if len(shards) > size or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime not below the number of shards")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at, step = zip(*(_preference(name, size) for name in shards))
    at, owner, free = list(at), [-1] * size, size
    while free:
        for i in turns[:free]:
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            free -= 1
    return owner


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    """The slot of a key.  NULL keys all have the same one."""
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """One row per row of ``docs``: the key, its slot and the shard that owns the slot.

    The lookup table is broadcast; its ``size`` rows don't grow with the data, and no
    row of ``docs`` is shuffled.  Equal keys, NULL included, share a shard; choose a
    key without very frequent values to get shards of equal size.
    """
    owners = docs.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, size))], "slot int, shard string"
    )
    keyed = docs.select(F.col(key).alias("key"), slot_of(F.col(key), size).alias("slot"))
    return keyed.join(F.broadcast(owners), "slot").select(F.col("key").alias(key), "slot", "shard")
