"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary of merge ranks.

Each text is split into pre-tokens. Within each, the adjacent pair with the lowest rank is merged,
leftmost first, until no mergeable pair remains. Tokens form a doubly linked list, and mergeable positions
are held in a bucket queue keyed by rank. A hierarchical bitmap finds the lowest non-empty bucket without
scanning the pairs, so a pre-token of a million bytes costs no more per byte than a word. All distinct
pre-tokens in a chunk of texts share one queue, and each bucket is merged in one vectorized step.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.batches import (
    byte_view,
    flat_view,
    make_list_array,
    sizes_to_offsets,
    map_text_batches,
    chunk_by_size,
    releasing_memory,
    make_struct_array,
)
from wickwork.llm.corpus import with_derived_columns

# Pre-tokenization pattern of the common 50k vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens are deduplicated per chunk, so larger chunks leave a smaller fraction to merge.
ENCODE_CHUNK_BYTES = 6 * 2**20

_ITEMS_PER_CHUNK = 2**17
_UNASSIGNED = "\uffff"


class RankQueue:
    """Bucket queue of positions keyed by merge rank.

    The bottom bitmap marks non-empty buckets. Each higher level marks the non-zero 64-bit words below it.
    """

    def __init__(self, n_ranks: int):
        self.n_ranks = n_ranks
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.bitmaps = [[0] * ((n_ranks + 63) // 64)]
        while len(self.bitmaps[-1]) > 1:
            self.bitmaps.append([0] * ((len(self.bitmaps[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self.bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with the sentinel rank ``n_ranks``."""
        order = np.argsort(ranks, kind="stable")
        ranks = np.append(ranks[order], self.n_ranks)
        positions = positions[order]
        run_ends = np.flatnonzero(ranks[:-1] != ranks[1:])
        start = 0
        for rank, stop in zip(
            ranks[run_ends].tolist(), (run_ends + 1).tolist(), strict=True
        ):
            if rank not in self.buckets:
                self.buckets[rank], index = [], rank
                for bitmap in self.bitmaps:
                    bitmap[index >> 6] |= 1 << (index & 63)
                    index >>= 6
            self.buckets[rank].append(positions[start:stop])
            start = stop

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for bitmap in reversed(self.bitmaps):
            lowest_set_bit = (bitmap[rank] & -bitmap[rank]).bit_length() - 1
            rank = rank << 6 | lowest_set_bit
        index = rank
        for bitmap in self.bitmaps:
            bitmap[index >> 6] &= ~(1 << (index & 63))
            index >>= 6
            if bitmap[index]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))


class Tokenizer:
    """Byte-level BPE tokenizer defined by a vocabulary and a split pattern. A token's id is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.pattern = pattern
        self._unassigned = _unassigned_pattern()
        self.size = max(ranks.values()) + 1
        token_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_id.get(rank) for rank in range(self.size)], pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([*(pair for pair, _ in pairs), 2**63 - 1])
        self._pair_ranks = np.array([*(rank for _, rank in pairs), self.size], np.int32)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a rank file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pre_tokens, indexes_by_text = self._distinct_pre_tokens(texts)
        ids_by_pre_token = self._merge(pre_tokens)

        def gather_ids(index_lists: pa.Array) -> pa.Array:
            indexes, offsets = flat_view(index_lists)
            ids, pre_token_offsets = flat_view(ids_by_pre_token.take(indexes))
            return make_list_array(ids, pre_token_offsets[offsets])

        return _apply_in_chunks(gather_ids, indexes_by_text)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        return _apply_in_chunks(self._bytes_of, id_lists)

    def _bytes_of(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flat_view(id_lists)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.size))
        tokens = make_list_array(
            self.tokens.take(pc.if_else(in_range, ids, None)), offsets
        )
        joined = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
        return pc.if_else(id_lists.is_valid(), joined, None).cast(pa.binary())

    def _distinct_pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the distinct pre-tokens, and each text as a list of indexes into them."""
        pre_tokens_by_text = [
            pa.array(pre_tokens, pa.string()) for pre_tokens in self._pre_tokens(texts)
        ]
        encoded = pa.concat_arrays(pre_tokens_by_text).dictionary_encode()
        return encoded.dictionary, make_list_array(
            encoded.indices,
            sizes_to_offsets([len(pre_tokens) for pre_tokens in pre_tokens_by_text]),
        )

    def _pre_tokens(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pre-tokens of each text, treating characters from newer Unicode versions as unassigned."""
        pattern = regex.compile(self.pattern)
        masked = pc.replace_substring_regex(texts, self._unassigned, _UNASSIGNED)
        masked_or_null = pc.if_else(pc.equal(masked, texts), None, masked)
        for text, masked_text in zip(
            texts.to_pylist(), masked_or_null.to_pylist(), strict=True
        ):
            if masked_text is None:
                yield pattern.findall(text)
            else:
                yield [
                    text[match.start() : match.end()]
                    for match in pattern.finditer(masked_text)
                ]

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``size`` if the pair is not mergeable."""
        pairs = np.int64(left) << 32 | right
        indexes = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indexes] == pairs, self._pair_ranks[indexes], self.size
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Apply BPE merges and return each pre-token's ids. Tokens are indexed by the position of their first byte."""
        data, offsets = byte_view(pre_tokens)
        # A shared sentinel node with no token precedes and follows every pre-token.
        sentinel = len(data)
        token_ids = np.append(self._byte_ids[data], np.int32(self.size))
        prev_pos = np.arange(-1, sentinel, dtype=np.int32)
        next_pos = np.minimum(np.arange(1, sentinel + 2, dtype=np.int32), sentinel)
        prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = sentinel
        pair_rank = np.empty_like(token_ids)
        queue = RankQueue(self.size)
        # Ranking and sorting all pairs at once would take several times the memory of the list itself.
        for start in range(0, sentinel + 1, _ITEMS_PER_CHUNK):
            positions = np.arange(start, min(start + _ITEMS_PER_CHUNK, sentinel + 1))
            pair_rank[positions] = self._rank_of(
                token_ids[positions], token_ids[next_pos[positions]]
            )
            queue.push(pair_rank[positions], positions)

        while queue:
            rank, candidates = queue.pop()
            # Drop stale entries whose pair was changed by another merge after they were queued.
            candidates = np.sort(candidates[pair_rank[candidates] == rank])
            if not len(candidates):
                continue
            positions = _drop_overlapping_pairs(candidates, next_pos)
            follows_merge = np.append(
                False, prev_pos[positions[1:]] == next_pos[positions[:-1]]
            )
            left_rank = self._rank_of(
                np.where(follows_merge, rank, token_ids[prev_pos[positions]]), rank
            )
            right_rank = self._rank_of(rank, token_ids[next_pos[next_pos[positions]]])
            if min(left_rank.min(), right_rank.min()) < rank:
                # A new pair has a lower rank, so apply only the leftmost merge per pre-token and requeue the rest.
                _, leftmost = np.unique(
                    offsets.searchsorted(positions, "right"), return_index=True
                )
                positions, follows_merge, left_rank, right_rank = (
                    values[leftmost]
                    for values in (positions, follows_merge, left_rank, right_rank)
                )
                queue.push(pair_rank[candidates], candidates)

            right_positions = next_pos[positions]
            (
                token_ids[positions],
                token_ids[right_positions],
                pair_rank[right_positions],
            ) = (rank, self.size, self.size)
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            pair_rank[positions] = right_rank
            pair_rank[prev_pos[positions]] = left_rank
            changed = np.concatenate([positions, prev_pos[positions[~follows_merge]]])
            queue.push(pair_rank[changed], changed)

        remaining = np.flatnonzero(token_ids != self.size)
        return make_list_array(token_ids[remaining], remaining.searchsorted(offsets))


def _apply_in_chunks(func: Callable[[pa.Array], pa.Array], lists: pa.Array) -> pa.Array:
    """Apply ``func`` to ``lists`` in chunks, as its intermediate arrays are several times larger than its result."""
    chunks = chunk_by_size(pc.list_value_length(lists).fill_null(0), _ITEMS_PER_CHUNK)
    return pa.concat_arrays([func(lists[chunk]) for chunk in chunks] or [func(lists)])


def _unassigned_pattern() -> str:
    """Build a pattern for the letters and digits that only ``regex`` recognizes.

    Arrow and tiktoken use an older Unicode version.
    """
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    newer_chars = alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars)))
    return f"[{_UNASSIGNED}{''.join(newer_chars.to_pylist())}]"


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in overlapping runs such as ``aaaa``. ``positions`` must be sorted."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
    return positions[(index - run_start) % 2 == 0]


def encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text and add the columns ``token_ids`` and ``n_tokens``.

    With ``round_trip``, also add the bytes ``decoded`` from the ids, without a second Python worker.

    There are no special tokens. A null or empty text has no ids, and equal pairs merge left to right.
    Rows are encoded independently and without truncation, so duplicate rows get the same ids and empty
    input gives empty output. Existing columns are preserved unless an output column has the same name.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return make_struct_array(
            ids=ids,
            decoded=(
                tokenizer.decode(ids) if round_trip else pa.nulls(len(ids), pa.binary())
            ),
        )

    def build_columns(result: Column) -> dict[str, Column]:
        token_columns = {
            "token_ids": result["ids"],
            "n_tokens": F.size(result["ids"]).cast("bigint"),
        }
        return (
            token_columns | {"decoded": result["decoded"]}
            if round_trip
            else token_columns
        )

    return with_derived_columns(
        documents,
        map_text_batches(encode, "ids ARRAY<INT>, decoded BINARY", ENCODE_CHUNK_BYTES),
        build_columns,
    )


def decode_tokens(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""

    @releasing_memory
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in chunk_by_size(pc.list_value_length(id_lists).fill_null(0)):
                yield tokenizer.decode(id_lists[chunk])

    return F.arrow_udf(decode, "BINARY")(token_ids)
