import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapsheaf.llm import golay, queries, simhash
from tests.llm import by_hand, samples


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def test_groups_match_all_pairs_comparison(spark, folder):
    groups = by_hand.near_duplicate_groups(samples.read(folder))
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    )
    assert samples.count_rows(queries.near_duplicate_groups(spark, folder)) == expected


def test_every_word_has_one_or_six_nearby_codewords():
    n_nearby = (
        golay.nearby_codeword_indices(np.arange(1 << golay.CHECK_BITS)) >= 0
    ).sum(axis=1)
    assert Counter(n_nearby.tolist()) == {1: 1 + 23 + 253, 6: 1771}


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 2**64 - 1))
def test_all_fingerprints_within_two_bits_share_a_key(fingerprint):
    neighbours = [
        fingerprint ^ sum(1 << bit for bit in bits)
        for n in range(3)
        for bits in combinations(range(64), n)
    ]
    keys, source_indices = golay.keys(to_signed_int64(neighbours), 2)
    assert len(set(source_indices[np.isin(keys, keys[source_indices == 0])])) == len(
        neighbours
    )


@settings(deadline=None)
@given(
    st.integers(0, 2**64 - 1),
    st.sets(st.integers(0, 63), max_size=simhash.MAX_HAMMING_DISTANCE),
)
def test_fingerprints_within_max_hamming_distance_share_a_key(
    fingerprint, flipped_bits
):
    keys, source_indices = golay.keys(
        to_signed_int64(
            [fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)]
        ),
        len(flipped_bits),
    )
    assert set(keys[source_indices == 0]) & set(keys[source_indices == 1])


@pytest.mark.parametrize(
    ("max_distance", "most_paired"), [(0, 4), (1, 2), (2, 1), (2, 4), (2, 1000), (3, 8)]
)
def test_hot_keys_preserve_connected_components(spark, max_distance, most_paired):
    rng = random.Random(most_paired)
    centres = [rng.getrandbits(64) for _ in range(4)]
    bit_masks = [1 << bit for bit in range(0, 64, 3)]
    variants = (
        centre ^ sum(rng.sample(bit_masks, n % 5))
        for centre in centres
        for n in range(50)
    )
    fingerprints = set(to_signed_int64(variants).tolist())

    def is_within_distance(left, right):
        return ((left ^ right) % 2**64).bit_count() <= max_distance

    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = set(
        samples.count_rows(simhash.links(fingerprints_df, max_distance, most_paired))
    )
    assert all(is_within_distance(*edge) for edge in edges)
    actual = by_hand.connected_components(
        fingerprints,
        lambda left, right: (left, right) in edges or (right, left) in edges,
    )
    assert actual == by_hand.connected_components(fingerprints, is_within_distance)


def test_near_duplicates_are_grouped_transitively(spark):
    words = samples.make_text(0, 2200).split()
    docs = [(200 - i, " ".join(words[i : 2000 + i])) for i in range(0, 120, 2)]
    groups = by_hand.near_duplicate_groups(docs)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(groups, 2)
    )
    actual_df = simhash.find_near_duplicates(samples.make_documents_df(spark, docs))
    assert samples.count_rows(actual_df, "doc_id", "component_id") == Counter(
        (doc_id, component_id) for doc_id, _, component_id in groups
    )
