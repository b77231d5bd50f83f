"""Placing documents on shards through a lookup table filled by permutations.

Every shard has its own order of preference over the slots of a prime-sized table. The shards take turns, each claiming
the free slot it likes best, until no slot is free. Every shard then owns nearly the same number of slots, and when a
shard is added or removed nearly all other slots keep their owner.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well over 100 times the usual number of shards, so that their shares differ by under one percent.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner of each slot, as a position in `shards`. The work follows `size`, not the data."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("name at least one shard, each once, and at most one for each slot")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be a prime number")
    # Steps of a fixed width from a start of its own lead a shard through all slots of a prime-sized table.
    at = [zlib.crc32(f"start {name}".encode()) % size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    owner, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of `slot` and `shard`."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard")
    )


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def place_on_shards(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add the columns `slot` and `shard` (replacing any of these names) to every row.

    Equal keys share a shard; rows with a null key share one too. The table has `size` rows, so its broadcast does not
    grow with the data, and no row is shuffled. An empty table gives an empty one.
    """
    keyed = rows.drop("slot", "shard").withColumn("slot", slot_of(F.col(key), size))
    return keyed.join(F.broadcast(slot_table(rows.sparkSession, shards, size)), "slot", "left").select(
        *[keyed[c] for c in keyed.columns], "shard"
    )
