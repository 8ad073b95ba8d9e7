"""Test SimHash fingerprints and duplicate groups against brute-force references, including skewed buckets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.builders import make_df, collect_dicts
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    with_clashing_columns,
    random_words,
)
from wickwork.llm.components import component_roots
from wickwork.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts):
    """Map each document ID to its fingerprint and component ID by comparing all pairs."""
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = reference_component_roots(fingerprints, edges)
    return {doc_id: (fingerprints[doc_id], roots[doc_id]) for doc_id in texts}


def test_masks_cover_all_four_bit_differences():
    for shared_mask in (0, covering_masks(4)[9]):
        free_bits = [
            1 << position for position in range(64) if not shared_mask >> position & 1
        ]
        differences = np.fromiter(map(sum, combinations(free_bits, 4)), np.uint64)
        masks = covering_masks(4, shared_mask)
        assert np.any(
            [differences & np.uint64(mask) == 0 for mask in masks], axis=0
        ).all()
        assert (
            min((mask & ~shared_mask).bit_count() for mask in masks)
            >= len(free_bits) // 2 - 1
        )


@pytest.mark.parametrize(("radius", "bucket_size"), [(4, 8_192), (4, 32), (2, 8)])
def test_edges_yield_same_components_as_brute_force(spark, radius, bucket_size):
    rng, fingerprints = random.Random(radius), set()
    for centre, size in [(rng.getrandbits(63), size) for size in (400, 30, 5, 2, 2, 1)]:
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(6)))
            for _ in range(size)
        }
    df = make_df(
        spark, "fingerprint BIGINT", [{"fingerprint": value} for value in fingerprints]
    )
    edges = [
        (row["a"], row["b"])
        for row in collect_dicts(find_near_duplicate_edges(df, radius, bucket_size))
    ]
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    assert all(0 < (a ^ b).bit_count() <= radius for a, b in edges)
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, reference_edges
    )


def test_component_roots_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 800)),
    ]
    edges += [(7000, 7000), (2, 1), (2, 1)]
    roots_df = component_roots(
        make_df(spark, "a BIGINT, b BIGINT", [{"a": a, "b": b} for a, b in edges])
    )
    expected_roots = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots_df.collect()) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
        "a b c d e",
        "a\x0bb\xa0c",
        " ".join(random_words(rng, 40_000)),
    ]
    for _ in range(5):
        words = random_words(rng, 300)
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "edit"
    groups_df = near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    )
    actual = {
        row["doc_id"]: (row["fingerprint"] % 2**64, row["component_id"])
        for row in collect_dicts(groups_df)
    }
    assert actual == reference_duplicate_groups(dict(enumerate(texts)))
    assert len({group for _, group in actual.values()}) < len(
        {fingerprint for fingerprint, _ in actual.values()}
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "same"),
        (5, "same"),
        (None, "same"),
        (9, "SAME"),
        (5, "other"),
        (None, "alone"),
        (3, None),
        (2, ""),
    ]
    result = collect_dicts(
        drop_near_duplicates(with_clashing_columns(make_documents_df(spark, rows))),
        "text",
    )
    assert [(row["doc_id"], row["text"]) for row in result] == [
        (2, ""),
        (None, "alone"),
        (5, "other"),
        (5, "same"),
    ]
    assert preserves_extra_columns(result)


def test_empty_input(spark):
    assert collect_dicts(near_duplicate_groups(make_documents_df(spark, []))) == []
