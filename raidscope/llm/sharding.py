"""Places documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size is a prime.
The shards take turns, each claiming the free slot it prefers most, until the table is full.
A document's key picks a slot in constant time. Shards get nearly equal shares, and when one
is added or removed, few documents move between the others.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidscope.sources.tables import read_table

SHARDS = 64
TABLE_SIZE = 65_537  # a prime, at least 100 times the number of shards


def lookup_table(shards: int = SHARDS, size: int = TABLE_SIZE) -> list[int]:
    """The shard of every slot."""
    if not 1 <= shards <= size:
        raise ValueError(f"there must be 1 to {size} shards")
    place = [zlib.crc32(b"first slot of shard %d" % s) % size for s in range(shards)]
    step = [zlib.crc32(b"step of shard %d" % s) % (size - 1) + 1 for s in range(shards)]
    table = [-1] * size
    for claim in range(size):
        shard = claim % shards
        while table[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % size
        table[place[shard]] = shard
    return table


def slot_of(doc_id: Column, text: Column, size: int = TABLE_SIZE) -> Column:
    """The slot of a document, by its id, or by its text if the id is null."""
    return F.pmod(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), F.lit(size)).cast("int")


def with_shard(documents: DataFrame, shards: int = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """``documents`` with the column ``shard``, which replaces one of that name.

    Rows that repeat a ``doc_id`` share a shard. The broadcast table has ``size`` rows.
    """
    listed = F.split(F.lit(",".join(map(str, lookup_table(shards, size)))), ",")
    slots = documents.sparkSession.range(1).select(F.posexplode(listed).alias("slot", "shard"))
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "shard"))
    placed = documents.select(row.alias("row"), slot_of(F.col("doc_id"), F.col("text"), size).alias("slot"))
    found = placed.join(F.broadcast(slots), "slot")
    return found.select("row.*", F.col("shard").cast("int").alias("shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, shard`` of every collected document."""
    return with_shard(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "shard")
