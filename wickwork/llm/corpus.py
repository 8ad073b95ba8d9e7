"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.joins import lookup_table

NewColumns = Callable[[Column], dict[str, Column]]

_LEVELS_PER_HALVING = 16


def sanitized_text() -> Column:
    """Return the ``text`` column, with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def document_key() -> Column:
    """Return a key that identifies documents and sorts them by ``doc_id`` (nulls last), then by text hash.

    Rows with the same id and text have the same key and count as one document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if an array lambda uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_derived_columns(
    df: DataFrame, result: Column, build_columns: NewColumns
) -> DataFrame:
    """Add columns derived from an expensive ``result`` expression, evaluating it once per row."""
    result_col = temp_column_name()
    # The generator blocks predicate pushdown, which would duplicate the expression in a downstream filter.
    return (
        df.withColumn(result_col, F.explode_outer(F.array(result)))
        .withColumns(build_columns(F.col(result_col)))
        .drop(result_col)
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, build_columns: NewColumns
) -> DataFrame:
    """Left join ``results`` and add columns derived from each document's result, which is null if unmatched.

    ``results`` must have one row per ``key``. The texts are shuffled only if it is too large to broadcast.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    lookup = lookup_table(
        results.select(
            F.col("key").alias(key_col),
            F.struct(*results.drop("key").columns).alias(result_col),
        )
    )
    joined = documents.withColumn(key_col, document_key()).join(lookup, key_col, "left")
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def apply_preserving_columns(
    documents: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    exposed: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply ``transform`` and return its rows with the original columns of ``documents``.

    The transform can read and modify only the ``exposed`` columns; the others are temporarily renamed.
    """
    aliases = [
        name if name.lower() in exposed else temp_column_name()
        for name in documents.columns
    ]
    return transform(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)


def bounded_sample(
    df: DataFrame, sample_key: Column, budget: int, weight: Column, group: Column
) -> DataFrame:
    """Return a deterministic, uniform sample of each ``group`` with a total ``weight`` of at most ``budget``.

    A group within the budget is kept in full. Rows are hashed by ``sample_key`` into levels of geometrically
    decreasing probability, and levels are selected rarest first while they fit. The rarest level, usually
    a single row, is included even if it exceeds the budget.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(sample_key), 1).cast("double") + 1
    ) / 2.0**63
    stratum = F.struct(
        group.alias("group"),
        F.floor(F.log2(uniform) * _LEVELS_PER_HALVING).alias("level"),
    )
    stratum_col = temp_column_name()
    level_window = Window.partitionBy(f"{stratum_col}.group").orderBy(
        f"{stratum_col}.level"
    )
    selected_strata = (
        df.groupBy(stratum.alias(stratum_col))
        .agg(F.sum(weight).alias("weight"))
        .withColumn(
            "fits",
            (F.sum("weight").over(level_window) <= budget)
            | (F.row_number().over(level_window) == 1),
        )
        .where("fits")
        .select(stratum_col)
    )
    return df.join(
        lookup_table(selected_strata), stratum == F.col(stratum_col), "left_semi"
    )
