"""Test winnowing-based decontamination against an exhaustive n-gram search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.builders import make_df, collect_dicts
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    with_clashing_columns,
    random_words,
)
from wickwork.llm import decontamination
from wickwork.llm.decontamination import find_benchmark_hits, measure_contamination
from wickwork.operators import joins


def reference_split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def make_reference_scorer(items):
    """Return a function that maps a text to ``(n_words, n_hit, item_ids, contaminated)``."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))

    def score_text(text):
        words = reference_split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        return (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )

    return score_text


def assert_matches_reference(spark, rows, items):
    benchmark_df = make_df(
        spark,
        "item_id BIGINT, text STRING",
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )
    corpus_df = with_clashing_columns(
        make_documents_df(spark, rows), "n_hit", "item_id"
    )
    result = collect_dicts(
        measure_contamination(corpus_df, with_clashing_columns(benchmark_df, "doc_id"))
    )
    score_text = make_reference_scorer(items)
    for row in result:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            row["contaminated"],
        ) == score_text(row["text"])
    assert len(result) == len(rows) and preserves_extra_columns(result)
    return result


def test_matches_reference_across_span_lengths_and_offsets(spark):
    rng = random.Random(0)
    items = [random_words(rng, length) for length in (*range(1, 15), 30, 60)]
    texts = []
    for _ in range(400):
        item = rng.choice(items)
        span = item[rng.choice([0, 0, 1, 5]) :][: rng.choice([12, 13, 14, 99])]
        words = (
            random_words(rng, rng.randrange(12))
            + span
            + random_words(rng, rng.choice([0, 3, 250]))
        )
        texts.append(
            rng.choice([" ", ", ", "_\n"]).join(
                rng.choice([word, word.upper()]) for word in words
            )
        )
    result = assert_matches_reference(
        spark, list(enumerate(texts)), list(enumerate(map(" ".join, items)))
    )
    assert {(row["n_hit"] > 0, row["contaminated"]) for row in result} == {
        (False, False),
        (True, False),
        (True, True),
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_handles_hash_ties_in_repetitive_texts(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("ab", [7, 1], k=rng.randrange(60))) for _ in range(120)
    ]
    items = [text for text in texts[:25] if len(text) > 30] + ["a " * 13, "a b " * 9]
    assert_matches_reference(
        spark,
        list(enumerate([*texts, "a " * 200, "a b " * 50])),
        list(enumerate(items)),
    )


def test_ngrams_spanning_blocks_match_once_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_BLOCK_WORDS", 16)
    monkeypatch.setattr(decontamination, "_SIEVE_SLOTS", 1)
    rng = random.Random(3)
    long_item, short_item, unmatched_item = (
        random_words(rng, length) for length in (13, 5, 2_000)
    )
    rows = [
        (offset, " ".join(["x"] * offset + long_item + short_item))
        for offset in range(40)
    ]
    items = [
        {"item_id": item_id, "text": " ".join(item)}
        for item_id, item in enumerate([long_item, short_item, unmatched_item])
    ]
    hits_df = find_benchmark_hits(
        make_documents_df(spark, rows),
        make_df(spark, "item_id BIGINT, text STRING", items),
    )
    expected = [
        (offset, offset + 18, *hit)
        for offset, _ in rows
        for hit in ((offset, 13, ["0"]), (offset + 13, 5, ["1"]))
    ]
    assert (
        sorted(
            hits_df.select(
                "key.doc_id", "n_words", "start", "length", "item_ids"
            ).collect()
        )
        == expected
    )


def test_text_is_not_shuffled_when_broadcast_is_disabled(
    spark, monkeypatch, capsys, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    item = " ".join(random_words(random.Random(4), 20))
    make_documents_df(spark, [(1, item), (2, "clean")]).write.parquet(
        str(tmp_path / "documents")
    )
    corpus_df = spark.read.parquet(str(tmp_path / "documents"))
    benchmark_df = make_df(
        spark, "item_id BIGINT, text STRING", [{"item_id": 1, "text": item}]
    )
    for result_df in (
        find_benchmark_hits(corpus_df, benchmark_df),
        measure_contamination(corpus_df, benchmark_df).drop("text"),
    ):
        result_df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        assert exchange_inputs and not any(
            "text#" in columns for columns in exchange_inputs
        )


def test_handles_edge_case_rows_and_long_text(spark):
    item = " ".join(random_words(random.Random(2), 20))
    items = [
        (10, item),
        (10, item),
        (9, item),
        (None, "no id"),
        (2, None),
        (3, " ,. "),
        (4, "École Σ"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, "no id"),
        (None, "ÉCOLE Σ"),
        (5, "école σ"),
    ]
    rows += [
        (6, "no\xa0id"),
        (7, "x " * 38 + "no id"),
        (8, "x " * 39 + "no id"),
        (9, f"{item} filler " * 3_000),
    ]
    assert_matches_reference(spark, rows, items)


def test_empty_inputs(spark):
    assert_matches_reference(spark, [(1, "some text")], [])
    assert_matches_reference(spark, [], [(1, "some text")])


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x100), 0x2028, 0x3000, 0xFFFD, 0x1F600]
    corpus_df = spark.createDataFrame(
        [(code, f"a{chr(code)}b") for code in code_points], "doc_id BIGINT, text STRING"
    )
    benchmark_df = spark.createDataFrame([(1, "A b")], "item_id BIGINT, text STRING")
    actual = {
        row.doc_id: (row.n_words, row.n_hit)
        for row in measure_contamination(corpus_df, benchmark_df).collect()
    }
    assert actual == {
        code: (1, 0) if code > 0x7F or chr(code).isalnum() else (2, 2)
        for code in code_points
    }
