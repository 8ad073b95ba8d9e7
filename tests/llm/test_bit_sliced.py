"""Test bit-sliced top-k search against a brute-force ranking of all inner products."""

from __future__ import annotations

import math
import random

import pytest

from tests.builders import make_df, collect_dicts
from tests.llm.texts import with_clashing_columns
from wickwork.llm.bit_sliced import top_k_by_inner_product


def make_vectors_df(spark, rows):
    rows = [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in rows]
    df = make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    return with_clashing_columns(df, "block", "score", "vector")


def reference_top_k(queries, candidates, k):
    def quantized_inner_product(left, right):
        return sum(
            math.floor(1024 * x) * math.floor(1024 * y)
            for x, y in zip(left, right, strict=False)
        )

    results = []
    for query_id, query in sorted(queries):
        top_k = sorted(
            (-quantized_inner_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


def search(spark, queries, candidates, **options):
    top_k_df = top_k_by_inner_product(
        make_vectors_df(spark, queries), make_vectors_df(spark, candidates), **options
    )
    return [tuple(row.values()) for row in collect_dicts(top_k_df, "query_id", "rank")]


@pytest.mark.parametrize(
    "draw", [lambda rng: rng.gauss(0, 0.3), lambda rng: rng.choice([-1, 0, 1]) / 1024]
)
def test_blockwise_search_matches_reference_for_varied_and_tied_scores(spark, draw):
    rng = random.Random(0)
    rows = [(vec_id, [draw(rng) for _ in range(9)]) for vec_id in range(-50, 650)]
    assert search(
        spark, rows[::20], rows, block_rows=150, block_queries=8
    ) == reference_top_k(rows[::20], rows, 10)


def test_handles_edge_case_invalid_and_duplicate_vectors(spark):
    valid_rows = [
        (1, [0.0, 0.0]),
        (2, [-1e6, 2e6]),
        (3, [0.5]),
        (4, []),
        (5, [1.0, -1e-9, 3.0]),
        (6, [0.5]),
    ]
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (11, [1e300]),
        (None, [1.0]),
    ]
    rows = valid_rows + invalid_rows + valid_rows[:3]
    assert search(spark, rows, rows) == reference_top_k(valid_rows, valid_rows, 10)


def test_overflowing_scores_are_clamped_to_int64(spark):
    rows = [(1, [1e15]), (2, [-8e15]), (3, [8e15])]
    assert search(spark, rows[:1], rows) == [(1, 1, 3, 2**63 - 1), (1, 2, 2, -(2**63))]


def test_empty_inputs(spark):
    assert search(spark, [], [(1, [1.0])]) == search(spark, [(1, [1.0])], []) == []
