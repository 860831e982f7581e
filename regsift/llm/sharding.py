"""Document sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their
next free slot in round-robin order. This distributes slots evenly, and adding or removing a shard
reassigns few slots among the others. The table's size is bounded, so it is broadcast, and assigning
a document takes one hash and one lookup, without a shuffle.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.llm.corpus import pack_row, document_id, unpack_row, sanitized_text

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 22


def _iter_slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Iterate over all slots in a deterministic per-shard order. The size is prime, so any stride visits every slot."""
    stride, offset = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), size
    )
    stride = 1 + stride % (size - 1)
    return ((offset + step * stride) % size for step in range(size))


def assign_slots(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard assigned to each slot."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime up to {MAX_TABLE_SIZE}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(
            "there must be at least one shard, none twice, and no more than slots"
        )
    table = [None] * size
    round_robin = cycle(
        [(shard, _iter_slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    for shard, permutation in islice(round_robin, size):
        table[next(slot for slot in permutation if table[slot] is None)] = shard
    return table


def build_lookup_table(
    spark: SparkSession, shards: Sequence[int], size: int = TABLE_SIZE
) -> DataFrame:
    """Build the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
    shard_by_slot = F.from_json(
        F.lit(json.dumps(assign_slots(shards, size))), "array<int>"
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )


def assign_shards(
    docs: DataFrame, shards: Sequence[int] = range(256), table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, which depend only on the document id and the lookup table.

    Rows with a null id are hashed by text, with null text treated as empty. Duplicate rows go to
    the same shard, and empty input gives an empty result.
    """
    key_hash = F.when(F.isnull("doc_id"), F.xxhash64(sanitized_text())).otherwise(
        F.xxhash64(document_id())
    )
    rows = docs.select(
        pack_row(docs), F.pmod(key_hash, F.lit(table_size)).cast("int").alias("slot")
    )
    lookup_table = build_lookup_table(docs.sparkSession, shards, table_size)
    return unpack_row(rows.join(F.broadcast(lookup_table), "slot"), "slot", "shard")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory partitioned by ``shard``. Large shards are written by multiple tasks."""
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
