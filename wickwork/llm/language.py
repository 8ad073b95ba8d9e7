"""Compression-based language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is coded in the longest context in which it was observed,
after an escape from each longer one. Escapes follow method C, and the bytes that an escape rules out
are excluded from the shorter context. The statistics are frozen after training, so the cost of a
byte depends only on the bytes just before it, and whole batches are scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm.batches import (
    MAX_CHUNK_BYTES,
    byte_view,
    map_text_batches,
    chunk_by_size,
    releasing_memory,
    make_struct_array,
)
from wickwork.llm.corpus import (
    bounded_sample,
    document_key,
    sanitized_text,
    with_derived_columns,
)

UNDETERMINED = "und"

# Pads the context at the start of a text. This byte never occurs in UTF-8.
_PAD_BYTE = 0xFF
_MAX_ORDER = 6
_CHUNK_BYTES = 2 * MAX_CHUNK_BYTES


class _ContextLevel(NamedTuple):
    """Lookup tables for one context length. A gram is a context and its next byte, packed into an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, with levels ordered from the empty context to the longest."""

    depths: tuple[_ContextLevel, ...]

    @classmethod
    def from_counts(
        cls, longest_grams: np.ndarray, longest_counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build a tree from the counts of byte n-grams of length ``order + 1``."""
        levels = []
        # The empty context backs off to a uniform distribution over all bytes.
        backoff_grams = np.arange(256)
        backoff_probs = np.full(256, 1 / 256)
        for depth in range(order + 1):
            grams, gram_indexes = np.unique(
                _last_bytes(longest_grams, depth + 1), return_inverse=True
            )
            counts = np.bincount(gram_indexes, longest_counts)
            contexts, context_indexes, n_successors = np.unique(
                grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indexes, counts) + n_successors
            probs = counts / totals[context_indexes]
            # Exclusion renormalizes the shorter context by a single factor, which is folded into the escape cost.
            backoff_indexes = np.searchsorted(
                backoff_grams, _last_bytes(grams, max(depth, 1))
            )
            remaining_mass = 1 - np.bincount(
                context_indexes, backoff_probs[backoff_indexes]
            )
            levels.append(
                _ContextLevel(
                    grams,
                    -np.log2(probs),
                    contexts,
                    -np.log2(n_successors / totals / remaining_mass),
                )
            )
            backoff_grams, backoff_probs = grams, probs
        return cls(tuple(levels))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte. Padding costs zero bits."""
        bits = np.zeros(len(grams))
        unmatched = np.flatnonzero(_last_bytes(grams, 1) != _PAD_BYTE)
        for length, level in reversed(list(enumerate(self.depths, start=1))):
            found, indexes = _lookup_sorted(
                level.grams, _last_bytes(grams[unmatched], length)
            )
            bits[unmatched[found]] += level.gram_bits[indexes]
            unmatched = unmatched[~found]
            found, indexes = _lookup_sorted(
                level.contexts, _last_bytes(grams[unmatched], length) >> 8
            )
            bits[unmatched[found]] += level.escape_bits[indexes]
        bits[unmatched] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """A context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language model (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for grams, first_row, text_starts in _gram_chunks(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            distinct_grams = encoded.dictionary.to_numpy()
            gram_indexes = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                bits_per_text = np.add.reduceat(
                    tree.bits(distinct_grams)[gram_indexes], text_starts
                )
                lengths[
                    first_row : first_row + len(bits_per_text), column
                ] += bits_per_text
        return lengths

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the language with the shortest code for each text, its posterior probability and its code length."""
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_lengths = lengths.min(axis=1)
        return make_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.trees]).take(
                is_classifiable * (lengths.argmin(axis=1) + 1)
            ),
            score=is_classifiable / np.exp2(min_lengths[:, None] - lengths).sum(axis=1),
            code_bits=pa.array(min_lengths, mask=~is_classifiable),
        )


def fit_language_models(
    documents: DataFrame, order: int = 4, sample_bytes: int = 2 * 2**20
) -> LanguageModels:
    """Train one model per ``lang`` on the ``text`` column, with contexts of up to ``order`` bytes.

    Each model is trained on a uniform sample of whole texts with a budget of ``sample_bytes``, which bounds
    the size of its tree. Rows without a language or text are ignored; duplicate rows are counted each time.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}.")
    n_bytes = F.octet_length("text")
    labelled = documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & (n_bytes > 0)
    )
    sample = bounded_sample(
        labelled, document_key(), sample_bytes, n_bytes, F.col("lang")
    )

    @releasing_memory
    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in chunk_by_size(pc.binary_length(texts)):
                    for grams, _, _ in _gram_chunks(texts[chunk], order):
                        distinct_grams, counts = np.unique(grams, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(counts)),
                                "gram": distinct_grams,
                                "n": counts,
                            }
                        )

    counts = (
        sample.select("lang", sanitized_text().alias("text"))
        .mapInArrow(count_grams, "lang STRING, gram BIGINT, n BIGINT")
        .where(F.col("gram").bitwiseAND(0xFF) != _PAD_BYTE)
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under a uniform prior, and its ``code_bits``.

    Rows are scored independently and without truncation, so duplicate rows get the same result.
    Ties go to the first language by name. A text that is null, empty or has no letters is labelled ``und``
    with score 0, as is every text if no model was trained. Empty input gives empty output. Existing
    columns are preserved unless an output column has the same name.
    """
    prediction = map_text_batches(
        models.predict, "lang_pred STRING, score DOUBLE, code_bits DOUBLE"
    )
    output_cols = ("lang_pred", "score", "code_bits")
    return with_derived_columns(
        documents,
        prediction,
        lambda result: {name: result[name] for name in output_cols},
    )


def _gram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield the n-grams of the padded texts in chunks, each with its first text's index and its text start offsets."""
    pad = bytes([_PAD_BYTE]) * (order + 1)
    data, offsets = byte_view(
        pc.binary_join_element_wise(pad, texts.cast(pa.binary()), b"")
    )
    data = np.concatenate([np.full(7, _PAD_BYTE, np.uint8), data])
    eight_byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    for start in range(0, offsets[-1], _CHUNK_BYTES):
        grams = _last_bytes(eight_byte_windows[start : start + _CHUNK_BYTES], order + 1)
        first_row, last_row = (
            np.searchsorted(offsets, [start, start + len(grams) - 1], "right") - 1
        )
        yield grams, first_row, np.maximum(offsets[first_row : last_row + 1] - start, 0)


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & (1 << 8 * count) - 1


def _lookup_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``table`` and return a mask of the keys found and their indexes in the table."""
    indexes = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    found = table[indexes] == keys
    return found, indexes[found]
