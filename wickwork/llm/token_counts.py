"""Token counts by field or section.

Encoding the parts of a document separately gives incorrect counts, because tokens can span their
boundaries. Instead, each document is encoded once in full. The tokens' character spans are then joined
to the section spans, and a boundary rule assigns tokens that cross a section boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.batches import (
    byte_view,
    flat_view,
    make_list_array,
    sizes_to_offsets,
    chunk_by_size,
    releasing_memory,
    make_struct_array,
)
from wickwork.llm.bpe import ENCODE_CHUNK_BYTES, Tokenizer
from wickwork.llm.corpus import sanitized_text, with_derived_columns

BoundaryRule = Literal["first", "middle", "last"]

# Each rule maps a token's span to the anchor character that determines its section.
_ANCHOR_BY_RULE = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end) // 2,
    "last": lambda start, end: end - 1,
}
_COUNTS_SCHEMA = """
    n_tokens BIGINT,
    sections ARRAY<STRUCT<name STRING, start BIGINT, end BIGINT, n_tokens BIGINT, n_crossing BIGINT>>"""


def section(name: Column, length: Column, start: Column | None = None) -> Column:
    """Define a section of ``length`` characters. ``start`` is 0-based and defaults to the previous section's end."""
    start = F.lit(None) if start is None else start
    return F.struct(
        name.alias("name"),
        start.cast("bigint").alias("start"),
        length.cast("bigint").alias("length"),
    )


def sentences() -> Column:
    """Split ``text`` into one section per sentence or line, including the trailing space or newline."""
    segments = F.regexp_extract_all(
        sanitized_text(), F.lit(r"(?:[^.!?\n]++|[.!?](?! ))*+(?:[.!?] |\n)?"), 0
    )
    return F.transform(
        F.array_remove(segments, ""),
        lambda segment: section(F.lit("sentence"), F.length(segment)),
    )


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sections: Column,
    rule: BoundaryRule = "middle",
) -> DataFrame:
    """Add ``n_tokens`` for each full text and ``sections`` with per-section token counts.

    ``sections`` is an array of :func:`section`. A token is assigned to the section containing its
    ``first``, ``middle`` or ``last`` character; even-length tokens use the later middle character. Counts
    therefore sum to the total if the sections partition the text. Sections may also leave gaps, nest or
    overlap. Each is returned as ``name, start, end, n_tokens, n_crossing``, clipped to the text, where
    ``n_crossing`` is the number of tokens that lie only partly inside it.

    Null text is treated as empty and has no tokens. A null array yields no sections, and a null section
    or a null or negative length yields an empty span. Rows are processed independently with no length
    limit, so duplicate rows get the same result and empty input gives empty output. Existing columns are
    preserved, except that the two output columns are overwritten if present.
    """
    if rule not in _ANCHOR_BY_RULE:
        raise ValueError(
            f"The boundary rule must be one of {list(_ANCHOR_BY_RULE)}, not {rule!r}."
        )

    @releasing_memory
    def count_batch_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in chunk_by_size(pc.binary_length(texts), ENCODE_CHUNK_BYTES):
                yield _assign_tokens_to_sections(
                    tokenizer, texts[chunk], spans[chunk], rule
                )

    counts = F.arrow_udf(count_batch_tokens, _COUNTS_SCHEMA)(sanitized_text(), sections)
    return with_derived_columns(
        documents,
        counts,
        lambda result: {"n_tokens": result["n_tokens"], "sections": result["sections"]},
    )


def count_field_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: BoundaryRule = "middle",
) -> DataFrame:
    """Concatenate string ``fields`` into ``text`` and apply :func:`count_tokens` with one section per field.

    Null fields are treated as empty. Each separator belongs to the preceding field.
    """
    parts = [F.coalesce(F.col(name), F.lit("")) for name in fields]
    parts = [*(F.concat(part, F.lit(separator)) for part in parts[:-1]), parts[-1]]
    spans = F.array(
        *(
            section(F.lit(name), F.length(part))
            for name, part in zip(fields, parts, strict=True)
        )
    )
    documents = df.withColumns({"text": F.concat(*parts), "sections": spans})
    return count_tokens(documents, tokenizer, F.col("sections"), rule)


def _assign_tokens_to_sections(
    tokenizer: Tokenizer, texts: pa.Array, section_lists: pa.Array, rule: BoundaryRule
) -> pa.Array:
    """Count tokens per section, matching them by character offset into the concatenated texts."""
    token_ids, token_offsets = flat_view(tokenizer.encode(texts))
    token_start, token_end = _token_spans(tokenizer, token_ids.to_numpy())

    sections, section_offsets = flat_view(section_lists)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(section_offsets))
    text_lengths = pc.utf8_length(texts).to_numpy()
    start, end = np.clip(
        _section_spans(sections, section_offsets[text_indices]),
        0,
        text_lengths[text_indices],
    )
    global_start, global_end = (
        bound + sizes_to_offsets(text_lengths)[text_indices] for bound in (start, end)
    )

    # Token spans are sorted, so the tokens matching each section condition form a contiguous range.
    anchors = _ANCHOR_BY_RULE[rule](token_start, token_end)
    n_overlapping = token_start.searchsorted(global_end) - token_end.searchsorted(
        global_start, "right"
    )
    n_contained = np.maximum(
        token_end.searchsorted(global_end, "right")
        - token_start.searchsorted(global_start),
        0,
    )
    section_counts = make_struct_array(
        name=pc.struct_field(sections, "name"),
        start=start,
        end=end,
        n_tokens=anchors.searchsorted(global_end) - anchors.searchsorted(global_start),
        n_crossing=np.where(global_end > global_start, n_overlapping - n_contained, 0),
    )
    return make_struct_array(
        n_tokens=np.diff(token_offsets),
        sections=make_list_array(section_counts, section_offsets),
    )


def _token_spans(
    tokenizer: Tokenizer, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span. A multi-byte character split across tokens belongs to all their spans."""
    data, offsets = byte_view(tokenizer.tokens.fill_null(b" "))
    is_char_start = data & 0xC0 != 0x80
    n_char_starts = np.diff(sizes_to_offsets(is_char_start)[offsets])
    span_lengths = n_char_starts + ~is_char_start[offsets[:-1]]
    end = np.cumsum(n_char_starts[token_ids])
    return end - span_lengths[token_ids], end


def _section_spans(
    sections: pa.Array, first_section_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets within the text. Null starts are derived from the last explicit start, or 0."""
    explicit_starts = pc.struct_field(sections, "start")
    lengths = np.clip(
        pc.struct_field(sections, "length").fill_null(0).to_numpy(), 0, 2**31
    )
    index = np.arange(len(sections))
    offsets = sizes_to_offsets(lengths)
    anchor = np.maximum.accumulate(
        np.where(
            explicit_starts.is_valid().to_numpy(zero_copy_only=False),
            index,
            first_section_index,
        )
    )
    start = (
        explicit_starts.fill_null(0).to_numpy()[anchor]
        + offsets[index]
        - offsets[anchor]
    )
    return start, start + lengths
