"""Exact top-k search by inner product over a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Vectors are quantised to integers and hash-partitioned into blocks. A block stores one bitmap per
dimension and bit position, with one bit per row. For each query, bitwise full adders sum the weighted
dimensions to produce the bit slices of all scores at once. The top rows are selected by scanning from
the most significant slice, and only their scores are decoded to integers. Each pair of index block and
query group is processed independently, so neither input has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm.batches import flat_view
from wickwork.operators.ordering import top_n

_INDEX_SCHEMA = (
    "block INT, vec_ids ARRAY<BIGINT>, lows ARRAY<BIGINT>, n_bits INT, slices BINARY"
)
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class SlicedBlock:
    """One block of the bit-sliced index, with rows in ``vec_ids`` order.

    The bitmap ``slices[d, b]`` holds bit ``b`` of dimension ``d`` after subtracting its minimum, ``lows[d]``.
    """

    vec_ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, vec_ids: np.ndarray, vectors: np.ndarray) -> SlicedBlock:
        """Build a block from an integer matrix with one row per ID."""
        order = np.argsort(vec_ids)
        lows = vectors.min(axis=0)
        columns = (vectors[order] - lows).view(np.uint64).T
        bit_positions = range(max(1, int(columns.max()).bit_length()))
        return cls(
            vec_ids[order],
            lows,
            np.stack(
                [_pack_bitmap(columns >> bit & 1 == 1) for bit in bit_positions], axis=1
            ),
        )

    def search(
        self, query_id: int, query: list[int], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` rows, excluding ``query_id``, in no particular order."""
        weights = (query + [0] * len(self.lows))[: len(self.lows)]
        score_slices = self._weighted_sum(np.array(weights))
        top_rows = _top_k_rows(score_slices, _pack_bitmap(self.vec_ids != query_id), k)
        lows = self.lows.tolist()
        max_value = 2 ** self.slices.shape[1] - 1
        score_offset = sum(
            weight * (low + max_value * (weight < 0))
            for weight, low in zip(weights, lows, strict=True)
        )
        packed_scores = np.packbits(
            score_slices[:, top_rows >> 6] >> (top_rows & 63).astype(np.uint64) & 1
            == 1,
            axis=0,
            bitorder="little",
        )
        scores = (
            score_offset + int.from_bytes(packed_score.tobytes(), "little")
            for packed_score in packed_scores.T
        )
        return self.vec_ids[top_rows], np.array(
            [min(max(score, _INT64_INFO.min), _INT64_INFO.max) for score in scores],
            np.int64,
        )

    def _weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the bit slices of all row scores, minus a constant offset, least significant first.

        Uses shift-and-add multiplication: each set bit in a weight's magnitude adds a shifted copy of its
        dimension. A negative weight adds the bitwise complement instead.
        """
        n_bits, n_words = self.slices.shape[1:]
        dimensions, shifts = np.nonzero(np.abs(weights)[:, None] >> np.arange(63) & 1)
        sign_masks = np.where(weights[dimensions] < 0, ~np.uint64(0), np.uint64(0))[
            :, None
        ]
        score_slices = []
        carries = np.zeros((0, n_words), np.uint64)
        while len(score_slices) < n_bits + shifts.max(initial=0) or len(carries):
            bit_positions = len(score_slices) - shifts
            in_range = (bit_positions >= 0) & (bit_positions < n_bits)
            addends = (
                self.slices[dimensions[in_range], bit_positions[in_range]]
                ^ sign_masks[in_range]
            )
            sum_bitmap, carries = _add_bitmaps(np.concatenate([addends, carries]))
            score_slices.append(sum_bitmap)
        return np.array(score_slices)


def quantise_vectors(vectors_df: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` component ``x`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null ID or embedding, and rows with a scaled component that is null, non-finite
    or outside the int64 range.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        scaled, lambda x: F.abs(x) < 2.0**63
    )
    return vectors_df.where(is_valid).select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(candidates_df: DataFrame, n_blocks: int) -> DataFrame:
    """Build a bit-sliced index, one row per block, from the output of :func:`quantise_vectors`."""

    def build_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values, offsets = flat_view(table["vector"].combine_chunks())
        lengths = np.diff(offsets)
        vectors = np.zeros((len(table), max(1, lengths.max())), np.int64)
        vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values.to_numpy()
        block = SlicedBlock.build(table["vec_id"].to_numpy(), vectors)
        return pa.table(
            {
                "block": pa.array([key[0].as_py()], pa.int32()),
                "vec_ids": [block.vec_ids],
                "lows": [block.lows],
                "n_bits": pa.array([block.slices.shape[1]], pa.int32()),
                "slices": [block.slices.tobytes()],
            }
        )

    partitioned_df = candidates_df.distinct().withColumn(
        "block", F.pmod(F.hash("vec_id", "vector"), F.lit(n_blocks))
    )
    return partitioned_df.groupBy("block").applyInArrow(build_block, _INDEX_SCHEMA)


def top_k_by_inner_product(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 16_384,
    block_queries: int = 128,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product after :func:`quantise_vectors`, which also drops invalid rows. Candidates with the
    query's ID are excluded, and ties are broken by ascending ID. Shorter or empty vectors are
    zero-padded, and scores are clamped to the int64 range. Rows are deduplicated, and distinct queries
    with the same ID share one ranking. The result is empty if either input is empty.
    """
    queries_df = quantise_vectors(queries_df, scale).distinct()
    candidates_df = quantise_vectors(candidates_df, scale)
    n_blocks = max(1, math.ceil(candidates_df.count() / block_rows))
    n_groups = max(1, math.ceil(queries_df.count() / block_queries))
    query_groups_df = queries_df.groupBy(
        F.pmod(F.hash("vec_id", "vector"), F.lit(n_groups)).alias("group")
    ).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))

    def replicate_rows(df: DataFrame, key_col: str, n_copies: int) -> DataFrame:
        replicated_df = df.withColumn(
            key_col, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return replicated_df.repartition("block", "group")

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                lows = tile["lows"].values.to_numpy()
                slices = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(
                    len(lows), tile["n_bits"].as_py(), -1
                )
                block = SlicedBlock(tile["vec_ids"].values.to_numpy(), lows, slices)
                for query in tile["queries"].as_py():
                    vec_ids, scores = block.search(query["vec_id"], query["vector"], k)
                    query_ids = np.full(len(vec_ids), query["vec_id"])
                    yield pa.record_batch(
                        {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
                    )

    tiles_df = replicate_rows(
        build_index(candidates_df, n_blocks), "group", n_groups
    ).join(
        replicate_rows(query_groups_df, "block", n_blocks).hint("merge"),
        ["block", "group"],
    )
    local_top_k_df = tiles_df.mapInArrow(
        search_tiles, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    top_k_df = top_n(
        local_top_k_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps at the same bit position, returning the sum and carry bitmaps. Modifies the input in place."""
    carries = [bitmaps[:0]]
    while len(bitmaps) > 2:
        n_adders = len(bitmaps) // 3
        a = bitmaps[:n_adders]
        b = bitmaps[n_adders : 2 * n_adders]
        c = bitmaps[2 * n_adders : 3 * n_adders]
        carry = a & b
        a ^= b
        carry |= a & c
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * n_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), np.concatenate(carries)


def _top_k_rows(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` eligible rows with the largest values, breaking ties by lowest index."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in slices[::-1]:
        candidates = selected | tied & bitmap
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & bitmap
        else:
            selected, tied = candidates, tied & ~bitmap
    return np.concatenate([_bitmap_to_indices(selected), _bitmap_to_indices(tied)])[:k]


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean mask into 64-bit words."""
    padded = np.zeros((*mask.shape[:-1], -(-mask.shape[-1] // 64) * 64), bool)
    padded[..., : mask.shape[-1]] = mask
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
