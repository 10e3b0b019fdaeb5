"""Spreading documents over shards of equal bytes by way of fixed virtual slots.

Every record hashes into one of a few thousand slots, and never leaves it. A
small table says which shard owns each slot. Balancing edits that table, not the
records: slots that fit stay where they are, and only those beyond a shard's
fair share move. Each edit is a new version of the table, so readers of an older
version still find their records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formatbench.workspace import new_run_dir

SLOTS = 4096


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has only the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a record. The text's checksum spreads records without an id."""
    checksum = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    return F.pmod(F.when(doc_id.isNull(), F.xxhash64(checksum)).otherwise(F.xxhash64(doc_id)), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, also of empty ones. At most one row for each slot and task is shuffled."""
    filled = records.groupBy(F.col(slot).alias("slot")).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(filled, "slot", "left").na.fill(0, ["bytes", "rows"])


def rebalance(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``version, slot, shard`` and the slot's ``bytes`` and ``rows``.

    ``current`` is the map in force; without one, slots start dealt out in turn.
    Slots are visited from the largest down. One stays with its shard while that
    shard is below its fair share, and otherwise goes to the shard with the
    fewest bytes. ``sizes`` has one row a slot, so one fold over all of it is
    bounded by the number of slots.
    """
    if current is None:
        owned = sizes.withColumns({"version": F.lit(0), "shard": F.pmod("slot", F.lit(shards)).cast("int")})
    else:
        owned = sizes.join(current.select("version", "slot", "shard"), "slot")
    slots = F.sort_array(F.collect_list(F.struct("bytes", "slot", "shard", "rows")), asc=False)
    table = owned.agg(slots.alias("slots"), F.ceil(F.sum("bytes") / shards).alias("fair"), F.max("version").alias("was"))

    def place(state: Column, slot: Column) -> Column:
        own = F.get(state["loads"], slot["shard"])
        fits = F.coalesce(own + slot["bytes"] <= F.col("fair"), F.lit(False))
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        shard = F.when(fits, slot["shard"]).otherwise(least)
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == shard, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.array_append(state["shards"], shard).alias("shards"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards")
    )
    placed = table.select("slots", "was", F.aggregate("slots", start, place)["shards"].alias("shards"))
    return placed.select((F.col("was") + 1).alias("version"), F.inline(F.arrays_zip("slots", "shards"))).select(
        "version", "slots.slot", F.col("shards").alias("shard"), "slots.bytes", "slots.rows"
    )


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the column ``shard`` (0 to ``shards - 1``), which replaces one of that name.

    The slot map is kept as a table under the session's checkpoint folder.
    """
    slot = virtual_slot(F.col("doc_id"), F.col("text"), slots)
    sizes = slot_sizes(docs.select(slot.alias("slot"), record_bytes(F.col("text")).alias("size")), "slot", "size", slots)
    path = f"{new_run_dir(docs.sparkSession, 'slot-map')}/version=1"
    rebalance(sizes, shards).drop("version").write.parquet(path)
    owners = docs.sparkSession.read.parquet(path).select(F.col("slot").alias("__slot"), F.col("shard").alias("__shard"))
    placed = docs.withColumn("__slot", slot).join(F.broadcast(owners), "__slot")
    return placed.withColumn("shard", F.col("__shard")).drop("__slot", "__shard")


def shard_positions(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Where each record goes: ``doc_id, size, text_crc32, shard, slot`` and its ``virtual_slot``.

    ``slot`` is the record's place in its shard, from 0 without gaps: first by
    virtual slot, then by id, checksum and size. Records are numbered within
    their virtual slot and shifted by what lies before it, so no task ever sorts
    a whole shard. Null ids come first; rows that are equal take any order.
    """
    run = new_run_dir(docs.sparkSession, "sharding")
    text = F.col("text")
    docs.select(
        "doc_id",
        record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), text, slots).alias("virtual_slot"),
    ).write.parquet(f"{run}/records")
    records = docs.sparkSession.read.parquet(f"{run}/records")
    rebalance(slot_sizes(records, "virtual_slot", "size", slots), shards).write.parquet(f"{run}/slot-map")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    owners = docs.sparkSession.read.parquet(f"{run}/slot-map").select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = records.withColumn("nth", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(owners), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot"), "virtual_slot"
    )
