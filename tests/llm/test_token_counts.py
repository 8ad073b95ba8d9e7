"""Test per-section token counts against a brute-force comparison of every token with every section."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_dicts
from tests.llm.test_bpe import FRAGMENTS
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    with_clashing_columns,
)
from wickwork.llm.token_counts import count_field_tokens, count_tokens, sentences

SCHEMA = "seq INT, text STRING, spans ARRAY<STRUCT<name STRING, start BIGINT, length BIGINT>>"


def reference_token_counts(encoding, text, spans, rule):
    char_index_per_byte = iter(
        [i for i, character in enumerate(text) for _ in character.encode()]
    )
    decoded_tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
    token_char_indices = [
        sorted({next(char_index_per_byte) for _ in token_bytes})
        for token_bytes in decoded_tokens
    ]
    counts, end = [], 0
    for span in spans:
        start = end if span["start"] is None else span["start"]
        end = start + max(span["length"] or 0, 0)
        in_span = [
            [start <= i < end for i in indices] for indices in token_char_indices
        ]
        n_tokens = sum(
            flags[{"first": 0, "middle": len(flags) // 2, "last": -1}[rule]]
            for flags in in_span
        )
        counts.append(
            (n_tokens, sum(any(flags) and not all(flags) for flags in in_span))
        )
    return len(token_char_indices), counts


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_random_section_counts_match_reference(
    spark, tokenizer, library_encoding, rule
):
    rng = random.Random(0)

    def generate_span():
        start = rng.choice([None, rng.randrange(-3, 50)])
        return {"start": start, "length": rng.choice([None, *range(-1, 20)])}

    rows = [
        {
            "text": "".join(rng.choices(FRAGMENTS, k=i % 40)),
            "spans": [generate_span() for _ in range(i % 7)],
        }
        for i in range(400)
    ]
    for row in collect_dicts(
        count_tokens(make_df(spark, SCHEMA, rows), tokenizer, F.col("spans"), rule)
    ):
        actual = row["n_tokens"], [
            (section["n_tokens"], section["n_crossing"]) for section in row["sections"]
        ]
        assert actual == reference_token_counts(
            library_encoding, row["text"], row["spans"], rule
        )


def test_sentence_token_counts_sum_to_total_for_edge_cases(spark, tokenizer):
    short_text = "It is 3.5 m. Really?\n\nYes"
    docs = [
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (4, "Again é. " * 50_000),
        (5, "a." * 200_000),
    ]
    docs = with_clashing_columns(make_documents_df(spark, docs), "sections", "n_tokens")
    result = collect_dicts(count_tokens(docs, tokenizer, sentences()), "doc_id")
    assert [len(row["sections"]) for row in result] == [0, 0, 4, 4, 50_000, 1]
    sentence_texts = [
        short_text[section["start"] : section["end"]]
        for section in result[2]["sections"]
    ]
    assert sentence_texts == ["It is 3.5 m. ", "Really?\n", "\n", "Yes"]
    assert all(
        sum(section["n_tokens"] for section in row["sections"]) == row["n_tokens"]
        for row in result
    )
    assert preserves_extra_columns(result)


@pytest.mark.parametrize(
    ("rule", "expected"), [("first", [2, 0, 0]), ("last", [1, 0, 1])]
)
def test_token_spanning_fields_is_counted_once(spark, tokenizer, rule, expected):
    df = make_df(
        spark,
        "title STRING, note STRING, text STRING",
        [{"title": "Hello wor", "text": "ld"}],
    )
    [row] = collect_dicts(
        count_field_tokens(
            df, tokenizer, ["title", "note", "text"], separator="", rule=rule
        )
    )
    assert [
        (section["name"], section["n_crossing"]) for section in row["sections"]
    ] == [("title", 1), ("note", 0), ("text", 1)]
    assert [section["n_tokens"] for section in row["sections"]] == expected


def test_null_sections_and_empty_input(spark, tokenizer):
    df = make_df(
        spark,
        SCHEMA,
        [{"text": "a b", "spans": None}, {"text": "a b", "spans": [None]}],
    )
    result = collect_dicts(count_tokens(df, tokenizer, F.col("spans")), "seq")
    assert [
        (row["n_tokens"], [section["n_tokens"] for section in row["sections"]])
        for row in result
    ] == [(2, []), (2, [0])]
    assert (
        collect_dicts(
            count_tokens(make_documents_df(spark, []), tokenizer, sentences())
        )
        == []
    )
