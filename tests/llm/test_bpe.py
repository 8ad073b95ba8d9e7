"""Test that BPE encoding matches an independent implementation and round-trips through decoding."""

from __future__ import annotations

import random
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.builders import make_df, collect_dicts, values
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    with_clashing_columns,
)
from wickwork.llm.bpe import RankQueue, Tokenizer, decode_tokens, encode_documents

FRAGMENTS = [
    *"aabe  \n\t'.,!07é世🙂\xa0\x00\x1c ",
    "'s",
    "'LL",
    "the",
    " tion",
    "<|endoftext|>",
    "\r\n",
    "  ",
]


def reference_bpe_merge(ranks, piece):
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[pair], pos)
        for pos in range(len(parts) - 1)
        if (pair := parts[pos] + parts[pos + 1]) in ranks
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


def test_queue_pops_buckets_in_rank_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 300_000, 4096, 64]), np.arange(5))
    assert len(queue.bitmaps) == 4
    popped = [queue.pop()]
    queue.push(np.array([0, 4096]), np.array([5, 6]))
    while queue:
        popped.append(queue.pop())
    assert [(rank, positions.tolist()) for rank, positions in popped] == [
        (64, [1, 4]),
        (0, [5]),
        (4096, [3, 6]),
        (299_999, [0]),
    ]


def test_random_texts_and_long_pre_tokens_match_tiktoken(tokenizer, library_encoding):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(2_000)]
    texts += ["a" * 30_001, "=" * 9_999, " " * 5_000 + "x", "世界" * 3_000]
    texts.append("".join(rng.choices("etaoinshr", k=30_000)))
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [library_encoding.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_all_letters_digits_and_whitespace_split_like_tiktoken(
    tokenizer, library_encoding
):
    characters = regex.findall(
        r"[\p{L}\p{N}\s\uffff]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # "'s" is a single token after a letter, digit or space; after a symbol, the apostrophe is grouped with the symbol.
    texts = [
        "'s".join([*characters[start : start + 500], ""])
        for start in range(0, len(characters), 500)
    ]
    ids = tokenizer.encode(pa.array(texts))
    for text, actual_ids in zip(texts, ids.to_pylist(), strict=True):
        assert actual_ids == library_encoding.encode_ordinary(text)
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(8))
def test_handles_merged_tokens_ranked_before_their_parts(seed):
    rng = random.Random(seed)
    merged_tokens = [
        bytes(letters)
        for length in (2, 3, 4)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 22)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(1, 40))) for _ in range(200)
    ]
    expected = [reference_bpe_merge(ranks, text.encode()) for text in texts]
    assert Tokenizer(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_documents_round_trip(spark, tokenizer, library_encoding):
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (None, "no id"),
        (4, "A long text, né? " * 50_000),
    ]
    encoded_df = encode_documents(
        with_clashing_columns(make_documents_df(spark, rows), "token_ids", "n_tokens"),
        tokenizer,
    )
    result = collect_dicts(
        encoded_df.withColumn("decoded", decode_tokens("token_ids", tokenizer))
    )
    for row in result:
        ids = library_encoding.encode_ordinary(row["text"] or "")
        assert (row["token_ids"], row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            (row["text"] or "").encode(),
        )
    assert len(result) == len(rows) and preserves_extra_columns(result)


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [[64], [], None, [64, None], [-1], [10**6]]
    df = make_df(spark, "seq INT, ids ARRAY<INT>", [{"ids": ids} for ids in id_lists])
    assert values(
        df.withColumn("bytes", decode_tokens("ids", tokenizer)), "bytes", "seq"
    ) == [b"a", b"", *[None] * 4]


def test_empty_inputs(spark, tokenizer):
    assert (
        collect_dicts(encode_documents(make_documents_df(spark, []), tokenizer)) == []
    )
    assert tokenizer.encode(pa.array([""])).to_pylist() == [[]]
