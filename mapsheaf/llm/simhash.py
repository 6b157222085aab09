"""Cluster near-duplicate documents by their SimHash fingerprints.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002.

Fingerprints are deduplicated and then self-joined on their Golay keys. Candidate pairs are verified by Hamming
distance, and the connected components of the resulting graph form the clusters. Fingerprints under a hot key skip the
self-join and are linked by another exact method whose cost is linear in their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    row_number,
    shiftleft,
    shiftright,
    struct,
)
from xxhash import xxh64_intdigest

from mapsheaf import runtime
from mapsheaf.llm import documents, golay
from mapsheaf.operators import networks
from mapsheaf.operators.joins import skew_aware_join

SEED = 42
MAX_HAMMING_DISTANCE = 4
MAX_PAIRWISE_SIZE = 16

_HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Compute the signed SimHash of a text: a bit is set if it is set in more than half of its XXH64 shingle hashes.

    The text is split on ASCII whitespace, and A-Z are lowercased. Shingles are space-joined and weighted by frequency.
    A text with fewer than ``shingle`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, i, None) for i in range(min(shingle, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's doc_id, ``fingerprint`` and ``component_id``, the smallest doc_id in its cluster.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected component is a cluster.
    All texts with no words therefore share a cluster. ``component_id`` is null only if every id in the cluster is null.
    """
    clusters_df = _assign_groups(docs, shingle, max_distance)
    return clusters_df.select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each ``find_near_duplicates`` cluster.

    The row with the smallest doc_id is kept, with nulls last. Ties are broken by the hash of the text, and arbitrarily
    among rows with the same id and text.
    """
    leaders_df = (
        _assign_groups(docs, shingle, max_distance)
        .select("leader")
        .distinct()
        .hint("rebalance")
    )
    keyed_df = docs.select(documents.identity(), struct("*").alias("row"))
    # Spark partially deduplicates rows before the window's shuffle, and the join then reuses that partitioning.
    rank = row_number().over(Window.partitionBy("document").orderBy("document.doc_id"))
    distinct_df = keyed_df.withColumn("rank", rank).where("rank = 1")
    return distinct_df.join(
        leaders_df, col("document") == col("leader"), "left_semi"
    ).select("row.*")


def links(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_pairwise_size: int = MAX_PAIRWISE_SIZE,
) -> DataFrame:
    """Return edges (one, other) between distinct ``fingerprint`` values that differ in at most ``max_distance`` bits.

    The edges yield the same connected components as the full set of such pairs. Only keys with up to
    ``max_pairwise_size`` fingerprints are self-joined; fingerprints under hotter keys go to ``_link_by_midpoint``.
    """

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, row_indices = golay.keys(values, max_distance)
            yield pa.record_batch({"key": keys, "fingerprint": values[row_indices]})

    runtime.ship_package(fingerprints_df.sparkSession)
    keyed_df = (
        fingerprints_df.select("fingerprint")
        .mapInArrow(explode_keys, "key bigint, fingerprint bigint")
        .hint("merge")
    )
    key_counts_df = (
        keyed_df.groupBy("key").agg(count("*").alias("size")).where("size > 1")
    )
    candidates_df = documents.checkpoint_and_cleanup(
        skew_aware_join(keyed_df, key_counts_df, ["key"])
    )
    pairwise_df = candidates_df.where(col("size") <= max_pairwise_size)
    left_df, right_df = (
        pairwise_df.select("key", col("fingerprint").alias(name))
        for name in ("one", "other")
    )
    verified_df = left_df.join(right_df.hint("merge"), "key").where(
        f"one < other AND bit_count(one ^ other) <= {max_distance}"
    )
    hot_key_df = (
        candidates_df.where(col("size") > max_pairwise_size)
        .select("fingerprint")
        .distinct()
    )
    return (
        verified_df.select("one", "other")
        .union(_link_by_midpoint(hot_key_df, max_distance))
        .distinct()
    )


def _link_by_midpoint(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint, a 64-bit value within half of ``max_distance`` of both.

    Two fingerprints are within ``max_distance`` if and only if such a midpoint exists. The fingerprints around each
    midpoint are linked to one hub fingerprint instead of pairwise.
    """

    def explode_hamming_ball(radius: int) -> DataFrame:
        masks = [
            sum(1 << bit for bit in bits)
            for n in range(radius + 1)
            for bits in combinations(range(64), n)
        ]
        mask_literals = ", ".join(
            f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
        )
        exploded_df = fingerprints_df.select(
            "fingerprint", expr(f"explode(array({mask_literals})) AS flip")
        )
        return exploded_df.select(
            expr("fingerprint ^ flip AS midpoint"), col("fingerprint").alias("other")
        )

    hubs_df = (
        explode_hamming_ball(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("other").alias("one"))
    )
    edges_df = explode_hamming_ball(max_distance - max_distance // 2).join(
        hubs_df.hint("merge"), "midpoint"
    )
    return edges_df.where("one != other").select("one", "other")


def _assign_groups(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``leader``, the smallest document key in its cluster."""
    if shingle < 1 or not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"A shingle has at least one word, and the distance is between 0 and {MAX_HAMMING_DISTANCE} bits"
        )

    def compute_fingerprints(chunk: pa.RecordBatch) -> dict:
        fingerprints = [
            fingerprint(text, shingle) for text in chunk["text"].to_pylist()
        ]
        return {
            "document": chunk["document"],
            "fingerprint": pa.array(fingerprints, pa.int64()),
        }

    texts_df = docs.select(documents.identity(), documents.utf8_bytes())
    schema = f"document {documents.DOCUMENT_KEY_TYPE}, fingerprint bigint"
    fingerprints_df = runtime.checkpoint(
        documents.map_chunks(texts_df, compute_fingerprints, schema)
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_document = F.min(
        struct(isnull("document.doc_id").alias("last"), "document")
    ).alias("least")
    # Each fingerprint explodes into about 80 keys next, so keep this small dataset from being coalesced into few tasks.
    distinct_df = documents.checkpoint_and_cleanup(
        fingerprints_df.groupBy("fingerprint")
        .agg(min_document)
        .repartition(n_partitions)
    )

    components_df = distinct_df.join(
        _find_component_roots(links(distinct_df, max_distance)), "fingerprint"
    )
    leaders_df = components_df.groupBy("root").agg(F.min("least").alias("leading"))
    linked_df = skew_aware_join(
        components_df.select("fingerprint", "root"), leaders_df, ["root"]
    )
    leader = coalesce("leading", "least")["document"].alias("leader")
    return skew_aware_join(
        fingerprints_df,
        distinct_df.join(linked_df, "fingerprint", "left").select(
            "fingerprint", leader
        ),
        ["fingerprint"],
    )


def _find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return each linked ``fingerprint`` with the ``root`` that identifies its connected component."""

    def to_coordinates(name: str) -> list[Column]:
        # connected_components works on 2D points, and a double represents each 32-bit half of a fingerprint exactly.
        return [
            half.cast("double")
            for half in (shiftright(name, 32), col(name).bitwiseAND(0xFFFFFFFF))
        ]

    def to_fingerprint(x: str, y: str) -> Column:
        return shiftleft(col(x).cast("bigint"), 32) + col(y).cast("bigint")

    segments_df = edges_df.select(
        *to_coordinates("one"), *to_coordinates("other")
    ).toDF("x1", "y1", "x2", "y2")
    # Blocks are ordered by 30 bits of each coordinate, so a resolution of 4 orders them by the top 30 of the 32 bits.
    nodes_df = networks.connected_components(segments_df, resolution=4)
    return nodes_df.select(
        to_fingerprint("x", "y").alias("fingerprint"),
        to_fingerprint("root_x", "root_y").alias("root"),
    )
