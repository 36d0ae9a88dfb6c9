"""Place documents on shards through a lookup table that changes little when shards come or go."""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, and much larger than the number of shards, so that their shares differ by little.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number of each slot.

    Each shard prefers the slots in an order of its own, a permutation that follows from its name.  Shards take
    turns, each claiming the first slot on its list that is still free, until none is.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need different names")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime and no less than the number of shards")
    at = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    table, free = [-1] * slots, slots
    while True:
        for n in range(len(shards)):
            while table[at[n]] >= 0:
                at[n] = (at[n] + step[n]) % slots
            table[at[n]] = n
            free -= 1
            if not free:
                return table


def place(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """doc_id, slot and shard of each row of ``docs`` (doc_id), one row per input row; other columns are not read.

    Rows with equal doc_ids share a shard; a null doc_id has one too.  The table has ``slots`` rows whatever the
    size of ``docs``, so it is broadcast, and no document is shuffled.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[n]) for slot, n in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    placed = docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], slots: int = SLOTS) -> None:
    """Write ``docs`` to the new folder ``path``, a subfolder ``shard=<name>`` for each shard that gets a document."""
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[n]) for slot, n in enumerate(lookup_table(shards, slots))], "`shard slot` int, shard string")
    placed = docs.drop("shard").withColumn("shard slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))
    (placed.join(F.broadcast(table), "shard slot").drop("shard slot").repartition("shard")
     .write.partitionBy("shard").parquet(path))
