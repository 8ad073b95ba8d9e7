"""Test maximal segments against a brute-force reference and toxicity detection on unseen texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.builders import make_df, collect_dicts
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    with_clashing_columns,
    random_words,
)
from wickwork.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Synthetic insults with a shared stem, and a synthetic non-toxic vocabulary.
INSULTS = [f"zorp{suffix}" for suffix in random_words(random.Random(0), 150)]
VOCABULARY = random_words(random.Random(1), 3_000)


def reference_maximal_segments(scores, low, high):
    """Find the segment with the highest positive sum, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(low, high)
        for b in range(a, high)
    ]
    total, _, first, last = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, low, first),
        (first, last, total),
        *reference_maximal_segments(scores, last + 1, high),
    ]


def generate_text(rng, n_words, n_insults):
    words = rng.choices(VOCABULARY, k=n_words) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 100, 3 * (doc_id % 8 == 0)) for doc_id in range(400)]
    texts += [f"{texts[0]} harmless copy{i}" for i in range(40)] + [None, ""]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 8 == 0 or 400 <= doc_id < 440)}
        for doc_id in range(440)
    ]
    labels += [
        {"doc_id": 440, "toxic": 0},
        {"doc_id": 441},
        {"toxic": 1},
        {"doc_id": 0, "toxic": 0},
        labels[1],
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, enumerate(texts)), "toxic", "fold"
    )
    return fit_toxicity(
        docs_df, with_clashing_columns(make_df(spark, LABELS_SCHEMA, labels), "text")
    )


def test_maximal_segments_match_reference():
    rng = random.Random(0)
    for _ in range(1_500):
        scores = [rng.randint(-4, 4) for _ in range(rng.randrange(22))]
        assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
            scores, 0, len(scores)
        )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(3)
    texts = [
        generate_text(rng, rng.choice([20, 100, 150]), 3 * (doc_id % 2))
        for doc_id in range(200)
    ]
    result = collect_dicts(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model), "doc_id"
    )
    assert sum((row["score"] >= 0.7) == row["doc_id"] % 2 for row in result) >= 197
    assert not any(term.startswith("harm") for term in model.lexicon.log_odds)


def test_detects_toxic_passages_in_long_text(spark, model):
    clean_text = generate_text(random.Random(4), 150_000, 0)
    passage = "ZORPAnew, “zorpbnewer” zorpcéé zorpdy"
    texts = [clean_text, f"İ 世界 — {clean_text} {passage}! {clean_text} {passage}"]
    clean_row, toxic_row = collect_dicts(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model), "doc_id"
    )
    assert clean_row["score"] < 0.3 and toxic_row["score"] > 0.9
    assert [
        texts[1][span["start"] : span["end"]] for span in toxic_row["passages"]
    ] == [passage] * 2


def test_handles_null_empty_and_duplicate_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "?!"), (3, "qq"), (3, "qq")]
    result = collect_dicts(
        score_toxicity(
            with_clashing_columns(make_documents_df(spark, rows), "score", "passages"),
            model,
        )
    )
    assert len(result) == 5 and len({row["score"] for row in result}) == 1
    assert all(0 <= row["score"] < 0.1 and row["passages"] == [] for row in result)
    assert preserves_extra_columns(result)


def test_empty_tables(spark, model):
    untrained_model = fit_toxicity(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_dicts(
            score_toxicity(make_documents_df(spark, [(1, "abc")]), untrained_model)
        )[0]["score"]
        == 0.5
    )
    assert collect_dicts(score_toxicity(make_documents_df(spark, []), model)) == []
