from collections import Counter

import pytest
import xxhash

from regsift.llm.sharding import assign_shards, assign_slots, write_shards
from tests.llm.support import make_edge_case_rows, documents, get_executed_plan
from tests.support import to_multiset


def test_slots_are_evenly_distributed_across_shards():
    assert set(Counter(assign_slots(range(100))).values()) == {655, 656}


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = assign_slots(range(50))
    after = assign_slots([shard for shard in range(50) if shard != 7])
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([1], 100), ([], 101), ([1, 1], 101), (range(200), 101)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        assign_slots(shards, size)


def test_rows_are_assigned_and_written_to_shards_by_hash_slot(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    shard_by_slot = assign_slots(range(5), 101)
    sharded = assign_shards(docs, range(5), 101)
    assert to_multiset(sharded.select(*docs.columns)) == to_multiset(docs)
    for row in sharded.collect():
        key = (
            (row.text or "").encode()
            if row.doc_id is None
            else row.doc_id.to_bytes(8, "little", signed=True)
        )
        slot = int.from_bytes(xxhash.xxh64_digest(key, 42), signed=True) % 101
        assert (row.slot, row.shard) == (slot, shard_by_slot[slot])
    write_shards(sharded, str(tmp_path / "shards"))
    assert to_multiset(spark.read.parquet(str(tmp_path / "shards"))) == to_multiset(
        sharded
    )


def test_shard_assignment_avoids_shuffle_and_python_udfs(spark, as_on_a_cluster):
    plan = get_executed_plan(assign_shards(documents(spark, [(1, "a")])))
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in ("hashpartitioning", "Python", "Arrow"))
