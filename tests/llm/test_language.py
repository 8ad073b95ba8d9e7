"""Test code lengths against a reference PPM coder, and language identification on unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_dicts
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    with_clashing_columns,
    random_words,
)
from wickwork.llm import language
from wickwork.llm.corpus import bounded_sample
from wickwork.llm.language import fit_language_models, identify_languages

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Synthetic languages with different alphabets.
ALPHABETS = {"aa": "abcdeé", "bb": "cdefgß"}


def reference_code_length(training, text, order):
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusions."""
    counts_by_context = defaultdict(Counter)
    for data in (
        b"\xff" * order + training_text.encode() for training_text in training
    ):
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                counts_by_context[data[pos - depth : pos]][data[pos]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (
                counts_by_context.get(data[pos - depth : pos])
                for depth in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2((counts[data[pos]] or len(counts)) / total)
            if counts[data[pos]]:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return {
        lang: [" ".join(random_words(rng, 40, letters)) for _ in range(20)]
        for lang, letters in ALPHABETS.items()
    }


@pytest.fixture(scope="module")
def models(spark, training):
    rows = [
        {"text": text, "lang": lang}
        for lang, texts in training.items()
        for text in texts
    ]
    rows += [
        {"text": "xyz", "lang": None},
        {"text": None, "lang": "cc"},
        {"text": "", "lang": "dd"},
    ]
    return fit_language_models(
        with_clashing_columns(make_df(spark, SCHEMA, rows)), order=3
    )


@pytest.mark.parametrize("chunk_bytes", [7, 2**20])
def test_code_lengths_match_reference(models, training, monkeypatch, chunk_bytes):
    monkeypatch.setattr(language, "_CHUNK_BYTES", chunk_bytes)
    texts = [
        "",
        "a",
        training["aa"][0],
        "gßf cdé 世界 \x00 abba",
        "",
        " ".join(random_words(random.Random(1), 30)),
    ]
    expected = [
        reference_code_length(training[lang], text, 3)
        for text in texts
        for lang in ALPHABETS
    ]
    assert list(models.trees) == list(ALPHABETS)
    assert models.code_lengths(pa.array(texts)).ravel() == pytest.approx(
        expected, rel=1e-9
    )


def test_classifies_unseen_and_edge_case_texts(spark, models):
    rng = random.Random(2)
    aa_text, bb_text = (
        " ".join(random_words(rng, 12, letters)) for letters in ALPHABETS.values()
    )
    texts = [
        aa_text,
        aa_text,
        bb_text,
        None,
        "",
        "12 ?! ",
        f"{aa_text} " * 20_000 + f"{bb_text} " * 60_000,
    ]
    df = with_clashing_columns(
        make_documents_df(spark, enumerate(texts)), "score", "lang"
    )
    result = collect_dicts(identify_languages(df, models), "doc_id")
    assert [row["lang_pred"] for row in result] == [
        "aa",
        "aa",
        "bb",
        "und",
        "und",
        "und",
        "bb",
    ]
    assert [round(row["score"], 3) for row in result] == [1, 1, 1, 0, 0, 0, 1]
    assert preserves_extra_columns(result)


def test_breaks_ties_alphabetically_by_language(spark):
    tied_df = make_df(
        spark, SCHEMA, [{"text": "same", "lang": lang} for lang in ("y", "x")]
    )
    assert {
        (row["lang_pred"], row["score"])
        for row in collect_dicts(
            identify_languages(tied_df, fit_language_models(tied_df))
        )
    } == {("x", 0.5)}


def test_empty_inputs(spark, models):
    untrained_models = fit_language_models(make_df(spark, SCHEMA, []))
    assert (
        collect_dicts(
            identify_languages(make_documents_df(spark, [(1, "abc")]), untrained_models)
        )[0]["lang_pred"]
        == "und"
    )
    assert collect_dicts(identify_languages(make_documents_df(spark, []), models)) == []


def test_bounded_sample_fills_budget_and_keeps_all_rows_of_small_groups(spark):
    df = spark.range(20_000).withColumn("group", F.col("id") < 50)
    sample_df = bounded_sample(
        df, F.col("id"), 3_000, weight=F.lit(3), group=F.col("group")
    )
    group_sizes = dict(sample_df.groupBy("group").count().collect())
    assert group_sizes[True] == 50 and 900 < group_sizes[False] <= 1_000
