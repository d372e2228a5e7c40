"""Place documents on shards through a lookup table filled by permutations.

Every shard has its own preference order over the slots of a table of prime size. The shards take
turns, each claiming its best slot that is still free, until the table is full; all shards then
own nearly the same number of slots. A document's key hashes to a slot. When a shard joins or
leaves, most slots keep their owner, so few documents move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that owns it. ``size`` must be prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("give at least one shard, each name once, and no more shards than slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"the table size {size} is not prime")
    spots, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        spots.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    owners = [-1] * size
    free = size
    while free:
        for shard in range(min(len(shards), free)):
            spot = spots[shard]
            while owners[spot] >= 0:
                spot = (spot + steps[shard]) % size
            owners[spot] = shard
            spots[shard] = (spot + steps[shard]) % size
            free -= 1
    return owners


def place_on_shards(df: DataFrame, key: Column, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, replacing columns of these names.

    The table has ``size`` rows whatever the data, so it is broadcast. A null key has a slot like
    any other value; equal keys share a shard.
    """
    owners = lookup_table(shards, size)
    table = df.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners)], "slot int, shard string")
    slotted = df.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return slotted.join(F.broadcast(table), "slot").select(*[c for c in slotted.columns if c != "slot"], "slot", "shard")
