import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import parquet

from mapsheaf import runtime
from mapsheaf.llm import queries, sharding
from tests.llm import samples


def jump_consistent_hash(key: int, n_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 100_000))
def test_vectorized_jump_hash_matches_scalar_reference(keys, n_shards):
    assert sharding.jump_hash(np.array(keys, np.uint64), n_shards).tolist() == [
        jump_consistent_hash(key, n_shards) for key in keys
    ]


def test_shard_is_determined_by_id_and_shard_count(spark, folder):
    expected = Counter()
    for doc_id, text in samples.read(folder):
        key = 42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
        content = (text or "").encode()
        expected[
            doc_id,
            len(content) + 8,
            zlib.crc32(content),
            "key",
            jump_consistent_hash(key, 24),
            jump_consistent_hash(key, 25),
        ] += 1
    result_df = queries.shard_assignment(spark, folder)
    assert samples.count_rows(result_df.drop("slot")) == expected
    assert_contiguous_slots(result_df.collect())


def test_adding_shard_rebalances_evenly_into_new_shard_only(spark):
    assignments_df = sharding.with_shard(
        sharding.with_shard(spark.range(20_000), 9, "id"), 10, "id", "grown"
    )
    transitions = samples.count_rows(assignments_df, "shard", "grown")
    assert all(new_shard in (shard, 9) for shard, new_shard in transitions)
    assert all(
        1800 < transitions[shard, shard] < 2200 and 160 < transitions[shard, 9] < 290
        for shard in range(9)
    )


def test_slots_are_contiguous_under_skew_and_any_partitioning(spark):
    sharded_df = sharding.with_shard(
        spark.range(3000).selectExpr("if(id % 3 = 0, 1, id) AS doc_id", "'x' AS slot"),
        3,
    )
    results = [
        sharding.with_slot(sharded_df.repartition(n), size).collect()
        for n, size in ((1, 4), (7, 999))
    ]
    assert len(results[0]) == 3000 and sorted(results[0]) == sorted(results[1])
    assert_contiguous_slots(results[0])


def test_add_shards_writes_only_reassigned_rows(spark, folder, tmp_path):
    docs_df = queries.table(spark, folder, "documents")
    sharding.write_shards(docs_df, str(tmp_path), 2)
    for n_before, n_shards in ((2, 3), (3, 3), (3, 11)):
        existing_files = {
            file: file.read_bytes() for file in tmp_path.rglob("*.parquet")
        }
        sharding.add_shards(spark, str(tmp_path), n_shards)
        expected = samples.count_rows(sharding.with_shard(docs_df, n_shards))
        assert (
            samples.count_rows(sharding.read_shards(spark, str(tmp_path))) == expected
        )

        new_files = set(tmp_path.rglob("*.parquet")) - existing_files.keys()
        n_moved = sum(shard >= n_before for *_, shard in expected.elements())
        assert (
            sum(parquet.read_metadata(file).num_rows for file in new_files) == n_moved
        )
        assert all(
            file.read_bytes() == content for file, content in existing_files.items()
        )


def test_hot_shard_is_written_by_many_tasks_and_read_with_partition_pruning(
    spark, tmp_path
):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS host", "sha1(string(id)) AS v"
    )
    with runtime.defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        sharding.write_shards(skewed_df, str(tmp_path), 4, key="host")
    hot_shard = jump_consistent_hash(xxhash.xxh64_intdigest(b"hot", 42), 4)
    hot_shard_files = set(tmp_path.rglob(f"shard={hot_shard}/*.parquet"))
    assert len(hot_shard_files) >= 4

    # Deliberately corrupt the other shards' files so that the read fails if it opens any of them.
    for file in set(tmp_path.rglob("*.parquet")) - hot_shard_files:
        file.write_bytes(b"damaged")
    actual_df = sharding.read_shards(spark, str(tmp_path)).where(f"shard = {hot_shard}")
    assert samples.count_rows(actual_df) == samples.count_rows(
        sharding.with_shard(skewed_df, 4, "host").where(f"shard = {hot_shard}")
    )


def test_rejects_overwriting_shards_or_reducing_shard_count(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        sharding.read_shards(spark, str(tmp_path))
    sharding.write_shards(spark.range(10), str(tmp_path), 3, "id")
    with pytest.raises(FileExistsError):
        sharding.write_shards(spark.range(10), str(tmp_path), 4, "id")
    with pytest.raises(ValueError, match="has 3 shards"):
        sharding.add_shards(spark, str(tmp_path), 2)
