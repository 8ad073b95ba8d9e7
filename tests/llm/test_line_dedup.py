"""Test the suffix array and line deduplication against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import takewhile
from os.path import commonprefix

import pytest

from tests.builders import make_df, collect_dicts
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    with_clashing_columns,
)
from wickwork.llm.line_dedup import remove_repeated_lines
from wickwork.llm.suffix_array import suffix_array


def reference_line_dedup(texts, min_lines, min_chars):
    """Deduplicate lines by brute force, checking each run of lines against all runs that start earlier."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        duplicates = set()
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                run = "\n".join(
                    lines[line_no].strip() for line_no in non_blank[start:stop]
                )
                if run in seen and (stop - start >= min_lines or len(run) >= min_chars):
                    duplicates.update(range(start, stop))
                seen.add(run)
        removed = {
            line_no
            for pos in duplicates
            for line_no in range(
                non_blank[pos], non_blank[pos + (pos + 1 in duplicates)] + 1
            )
        }
        results.append(
            (
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in removed
                ),
                len(removed),
            )
        )
    return results


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(3)
    base = rng.choices(range(3), k=45)
    sequences = [base, base, base[7:30] + [99] + base[:21], [1] * 37, []]
    sequences += [
        rng.choices(range(40), [30, 9, *[0.2] * 38], k=rng.randrange(25))
        for _ in range(25)
    ]
    counts = Counter(symbol for symbols in sequences for symbol in symbols)
    suffixes = sorted(
        (list(takewhile(lambda symbol: counts[symbol] > 1, symbols[pos:])), seq_id, pos)
        for seq_id, symbols in enumerate(sequences)
        for pos in range(len(symbols))
        if counts[symbols[pos]] > 1
    )
    expected = [
        {
            "sequence": seq_id,
            "pos": pos,
            "rank": rank,
            "lcp": rank and len(commonprefix([suffix, suffixes[rank - 1][0]])),
        }
        for rank, (suffix, seq_id, pos) in enumerate(suffixes)
    ]
    rows = [
        {"sequence": seq_id, "symbols": symbols}
        for seq_id, symbols in enumerate(sequences)
    ]
    assert (
        collect_dicts(
            suffix_array(make_df(spark, "sequence BIGINT, symbols ARRAY<INT>", rows)),
            "rank",
        )
        == expected
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 100), (3, 100), (5, 55)])
def test_line_dedup_matches_reference(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c",
        "é" * 49,
        "y" * 50,
        "z" * 100,
        *map(str, range(12)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, [3] * 9 + [0.4] * 12, k=rng.randrange(11)))
        for _ in range(150)
    ]
    texts += texts[:10]
    result = collect_dicts(
        remove_repeated_lines(
            make_documents_df(spark, enumerate(texts)), min_lines, min_chars
        ),
        "doc_id",
    )
    assert [
        (row["text"], row["n_removed_lines"]) for row in result
    ] == reference_line_dedup(texts, min_lines, min_chars)


def test_handles_edge_case_rows_and_long_run(spark):
    passage = "one\ntwo\nthree\nfour"
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (None, passage),
        (4, f"new\n{passage}\nend"),
    ]
    rows += [(5, "echo\n" * 300), (6, "p\nq\nr\nleft"), (6, "p\nq\nr\nright")]
    rows.append((7, "\n".join(map(str, range(50_000)))))
    result = collect_dicts(
        remove_repeated_lines(
            with_clashing_columns(make_documents_df(spark, rows), "removed_runs")
        )
    )
    row_counts = Counter((row["doc_id"], row["text"]) for row in result)
    assert (
        Counter([*rows[:4], (None, ""), (4, "new\nend"), (5, "echo\n"), rows[-1]])
        < row_counts
    )
    assert sorted(row["n_removed_lines"] for row in result if row["doc_id"] == 6) == [
        0,
        3,
    ]
    runs_by_doc = {
        row["doc_id"]: [tuple(run.values()) for run in row["removed_runs"]]
        for row in result
    }
    assert (runs_by_doc[1], runs_by_doc[4], runs_by_doc[5]) == (
        [],
        [(1, 4)],
        [(1, 299)],
    )
    assert len(result) == len(rows) and preserves_extra_columns(result)


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0
