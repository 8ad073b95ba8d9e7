"""Synthetic document helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Names that collide with the operators' intermediate columns, plus some that need quoting.
CLASHING_NAMES = (
    "key",
    "sequence",
    "pos",
    "lines",
    "runs",
    "fingerprint",
    "start",
    "length",
    "count",
    "a.b",
    "c`d",
)


def random_words(
    rng: random.Random, count: int, letters: str = "abcdefghijkl"
) -> list[str]:
    """Generate random words of two to six letters."""
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text)`` pairs."""
    df = make_df(
        spark,
        "doc_id BIGINT, text STRING",
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    return df.repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add the ``CLASHING_NAMES`` and ``extra_names`` columns, each with its own name as a literal value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CLASHING_NAMES, *extra_names)}
    )


def preserves_extra_columns(result: list[dict]) -> bool:
    """Return whether every row retains the ``CLASHING_NAMES`` values set by :func:`with_clashing_columns`."""
    return all(row[name] == name for row in result for name in CLASHING_NAMES)
