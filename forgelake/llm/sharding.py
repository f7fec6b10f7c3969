"""Assign documents to size-balanced shards using a fixed number of virtual slots.

Each record hashes to one of a few thousand slots, and a small persisted map assigns each slot to a
shard. When the data or the shard count changes, the map is rebalanced and saved as a new version,
so only records in reassigned slots have to be rewritten. Records are processed with built-in
functions only, and only aggregates such as the bytes per slot are collected to the driver.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    posexplode,
    split,
    when,
    xxhash64,
)

from forgelake.llm.columns import with_group_row_number, stored, text_or_empty
from forgelake.sources.storage import (
    join_path,
    list_complete_dirs,
    new_scratch_path,
    write_folder,
)

NO_SHARD = -1


class SlotMapStore:
    """Versioned slot-to-shard maps, stored as numbered Parquet folders. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> dict[int, str]:
        """Return the folder of each fully written version, keyed by version number."""
        names = list_complete_dirs(self.spark, self.folder)
        return {int(name.split("-")[0]): join_path(self.folder, name) for name in names}

    def read(self, version: int) -> list[int]:
        """Return the shard assignments of the given version, indexed by slot."""
        rows = self.spark.read.parquet(self.versions()[version]).collect()
        return [shard for _, shard in sorted(rows)]

    def write(self, version: int, slot_map: Sequence[int]) -> None:
        """Write a version to a unique folder, so that a failed attempt never blocks a retry."""
        folder = join_path(self.folder, f"{version:06d}-{uuid.uuid4().hex}")
        entries = posexplode(_literal_array(slot_map)).alias("virtual_slot", "shard")
        write_folder(self.spark.range(1, numPartitions=1).select(entries), folder)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    map_folder: str | None = None,
    n_slots: int = 4096,
    tolerance: float = 0.01,
    max_group_share: float = 0.1,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `position` within that shard.

    Also returns `doc_id`, `size` (the text's UTF-8 bytes plus 1), `text_crc32`, `virtual_slot` and
    `map_version`. The latest map in `map_folder` is reused while shard sizes differ by at most
    `tolerance` of their mean; otherwise it is updated by `rebalance_slots` and saved as the next
    version.

    Identical texts share a slot, and therefore a shard. The exception is a text whose copies exceed
    `max_group_share` of all bytes, which is salted with `doc_id`; keep that fraction below
    `1 / n_shards`. Null text is treated as empty. Duplicate rows and rows with a null id each get
    their own position. Empty input produces no rows and an evenly distributed map.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"{n_slots} slots cannot fill {n_shards} shards")
    spark = docs.sparkSession
    records = _with_virtual_slots(docs, n_slots, max_group_share)
    slot_bytes = dict(records.groupBy("virtual_slot").agg(F.sum("size")).collect())

    store = SlotMapStore(spark, map_folder or new_scratch_path(spark, "slot-maps"))
    version = max(store.versions(), default=0)
    previous_map = store.read(version) if version else [NO_SHARD] * n_slots
    if len(previous_map) != n_slots:
        raise ValueError(f"the stored map has {len(previous_map)} slots, not {n_slots}")
    slot_sizes = [slot_bytes.get(slot, 0) for slot in range(n_slots)]
    slot_map = rebalance_slots(previous_map, slot_sizes, n_shards, tolerance)
    if slot_map != previous_map:
        version += 1
        store.write(version, slot_map)

    sharded_df = records.withColumn(
        "shard", _literal_array(slot_map)[col("virtual_slot")]
    )
    numbered_df = with_group_row_number(
        sharded_df, "shard", ["doc_id", "text_hash"], "position"
    )
    columns = ["doc_id", "size", "text_crc32", "virtual_slot", "shard", "position"]
    return numbered_df.select(*columns, lit(version).alias("map_version"))


def rebalance_slots(
    slot_map: Sequence[int], slot_sizes: Sequence[int], n_shards: int, tolerance: float
) -> list[int]:
    """Rebalance a slot-to-shard map by bytes, moving slots only as needed.

    Slots without a valid shard are assigned to the least loaded shard, largest first. Then slots
    move greedily from the most loaded eligible shard to the least loaded one, each chosen to best
    equalize the pair, until the loads are within tolerance or no move helps.
    """
    slots_by_shard = [set() for _ in range(n_shards)]
    loads = [0] * n_shards

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        loads[shard] += slot_sizes[slot]

    unassigned_slots = []
    for slot, shard in enumerate(slot_map):
        if 0 <= shard < n_shards:
            assign_slot(slot, shard)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        assign_slot(
            slot, loads.index(min(loads)) if slot_sizes[slot] else slot % n_shards
        )

    allowed_gap = tolerance * sum(slot_sizes) / n_shards
    source_shards = set(range(n_shards))
    while source_shards:
        source, target = max(sorted(source_shards), key=loads.__getitem__), loads.index(
            min(loads)
        )
        gap = loads[source] - loads[target]
        candidate_slots = [
            slot for slot in slots_by_shard[source] if 0 < slot_sizes[slot] < gap
        ]
        if gap <= allowed_gap or not candidate_slots:
            source_shards.remove(source)
            continue
        slot = min(
            candidate_slots, key=lambda slot: (abs(2 * slot_sizes[slot] - gap), slot)
        )
        slots_by_shard[source].remove(slot)
        loads[source] -= slot_sizes[slot]
        assign_slot(slot, target)
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [shard_by_slot[slot] for slot in range(len(slot_sizes))]


def _with_virtual_slots(
    docs: DataFrame, n_slots: int, max_group_share: float
) -> DataFrame:
    text = text_or_empty()
    records = docs.select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    records = stored(records, "shard-records")
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    groups = records.groupBy("text_hash").agg(F.sum("size").alias("size"))
    # Safe to collect: fewer than 1 / max_group_share groups can be this large.
    hot_keys = [
        row.text_hash
        for row in groups.where(groups.size > total_bytes * max_group_share).collect()
    ]
    salt = when(col("text_hash").isin(hot_keys), col("doc_id"))
    slot = pmod(xxhash64("text_hash", salt), lit(n_slots)).cast("int")
    return records.withColumn("virtual_slot", slot)


def _literal_array(values: Sequence[int]) -> Column:
    """Build an array as a single plan constant; `lit` would create one expression per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")
