"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Every non-zero vector ``v`` then
defines a mask: the positions whose vector has an odd dot product with ``v``. The vectors of any ``radius``
positions cannot span the whole space, so some mask excludes all of those positions. Fingerprints within
the Hamming radius therefore always share a bucket, and there are no false negatives.

Fingerprints are deduplicated first. Oversized buckets are split recursively, using masks over the bits in
which their members can still differ. Each bucket emits only the edges of a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.batches import flat_view, map_text_batches, releasing_memory
from wickwork.llm.components import component_roots
from wickwork.llm.corpus import document_key, temp_column_name
from wickwork.operators.joins import lookup_table, shuffled_table, union_all
from wickwork.session import materialize

SEED = 42
MAX_BUCKET_SIZE = 8_192

_MAX_RADIUS = 8
_SHINGLES_PER_CHUNK = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned fingerprint, setting each bit that is set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = len(words) - width + 1
    for _ in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        chunk = np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks that extend ``base_mask``, such that any ``radius`` of the other bits are excluded by some mask."""
    # Put odd-weight vectors first so each mask covers about half of the free bits, even when few remain.
    vectors = sorted(
        range(1, 2 << radius),
        key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count()),
    )
    free_bits = [
        1 << position for position in range(64) if not base_mask >> position & 1
    ]
    return [
        base_mask
        | sum(
            bit
            for bit, vector in zip(free_bits, cycle(vectors))
            if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return enough edges ``a, b`` within Hamming distance ``radius`` to connect all such ``fingerprint`` pairs.

    Expects distinct fingerprints. No task collects a bucket larger than ``max_bucket_size``, which
    affects only performance.
    """
    if not 0 <= radius <= _MAX_RADIUS or max_bucket_size < 2 << radius:
        raise ValueError(
            f"The radius must be between 0 and {_MAX_RADIUS}, and buckets hold 2 ** (radius + 1) or more."
        )

    @releasing_memory
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = flat_view(batch["members"])
            yield pa.record_batch(
                list(_spanning_forest_edges(members.to_numpy(), offsets, radius)),
                ["a", "b"],
            )

    bucket_keys = ["mask", "bits"]
    entries_by_level = []
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    oversized_masks = [0]
    while oversized_masks:
        entries = pending.select(
            "fingerprint",
            F.explode(_refine_masks(oversized_masks, radius)).alias("mask"),
        )
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_buckets = lookup_table(
            entries.groupBy(*bucket_keys)
            .count()
            .where(F.col("count") > max_bucket_size)
        )
        entries_by_level.append(
            entries.join(oversized_buckets, bucket_keys, "left_anti")
        )
        pending = entries.join(oversized_buckets, bucket_keys, "left_semi")
        oversized_masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
    return union_all(
        entries.repartition(*bucket_keys)
        .groupBy(*bucket_keys)
        .agg(F.collect_set("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "a BIGINT, b BIGINT")
        for entries in entries_by_level
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and near-duplicate ``component_id``.

    Text is split on ASCII whitespace, and A-Z is lowercased. Shingles are ``shingle_words`` consecutive
    words taken over the full text; a shorter text forms a single shingle. Documents are connected if their
    fingerprints differ in at most ``radius`` bits, and each group is identified by its smallest ``doc_id``.

    Ties in the per-bit majority vote resolve to 0. Null, empty or blank text has fingerprint 0 and is
    matched like any other. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    group is null. Empty input gives empty output, and other columns are ignored.
    """
    groups = _assign_groups(documents, shingle_words, radius)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group: the one with the smallest id, with all columns."""
    key_col = temp_column_name()
    groups = _assign_groups(documents, shingle_words, radius)
    leaders = (
        groups.where(F.col("key") == F.col("leader"))
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    return (
        documents.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(leaders, key_col, "left_semi")
        .drop(key_col)
    )


def _assign_groups(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its group as ``leader``."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    fingerprint_col = map_text_batches(compute_fingerprints, "BIGINT")
    doc_fingerprints = materialize(
        documents.select(
            document_key().alias("key"), fingerprint_col.alias("fingerprint")
        )
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = component_roots(find_near_duplicate_edges(nodes, radius)).withColumnRenamed(
        "node", "fingerprint"
    )
    components = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    leaders = components.groupBy("root").agg(F.min("first").alias("leader"))
    fingerprint_leaders = components.join(shuffled_table(leaders), "root").select(
        "fingerprint", "leader"
    )
    return doc_fingerprints.join(fingerprint_leaders, "fingerprint")


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Return the covering masks that extend the row's ``mask``, which must be one of ``masks``."""

    def to_bigint_literal(value: int) -> str:
        return f"{(value + 2**63) % 2**64 - 2**63}L"

    entries = (
        f"{to_bigint_literal(mask)}, array({', '.join(map(to_bigint_literal, covering_masks(radius, mask)))})"
        for mask in masks
    )
    return F.expr(f"map({', '.join(entries)})[mask]")


def _spanning_forest_edges(
    members: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the edge endpoints of a spanning forest. Traverses all buckets at once, one member each per step."""
    bucket_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    visited = np.zeros(len(members), bool)
    edges = [np.zeros((2, 0), np.int64)]
    while len(members):
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        sizes = np.diff(starts, append=len(members))
        # Expand from a visited member if there is one; otherwise start a new tree.
        pivots = np.maximum(
            np.maximum.reduceat(np.arange(len(members)) * visited, starts), starts
        )
        visited[pivots] = True
        pivot_values = np.repeat(members[pivots], sizes)
        discovered = ~visited & (
            np.bitwise_count((members ^ pivot_values).view(np.uint64)) <= radius
        )
        edges.append(np.stack([pivot_values[discovered], members[discovered]]))
        visited |= discovered
        pending = np.repeat(~np.logical_and.reduceat(visited, starts), sizes)
        pending[pivots] = False
        members = members[pending]
        bucket_ids = bucket_ids[pending]
        visited = visited[pending]
    return np.concatenate(edges, axis=1)
