"""Generalized suffix array and longest common prefix (LCP) construction, using only DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Each has a lexicographic *name* that
ranks its first ``h`` symbols. Sorting by that name and the name at offset ``h`` ranks the first ``2h``.
A suffix with a unique name is discarded once no other suffix depends on it (Dementiev et al., 2008),
so later iterations are small. Sorts use range partitioning, which spreads even equal suffixes across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.joins import union_all
from wickwork.operators.ordering import POS, sort_rows
from wickwork.session import (
    materialize,
    materialize_iteration,
    materialize_with_metrics,
)

_SUFFIX_KEY = ["sequence", "pos"]


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort the suffixes of the ``symbols`` arrays, each identified by a unique integer ``sequence``.

    Returns ``sequence, pos, rank, lcp``: the suffix, its 0-based rank, and the length of its common prefix
    with the suffix ranked before it. A symbol that occurs only once cannot be part of a repeat, so it is
    treated as a sequence terminator and starts no suffix. Equal suffixes are ordered by sequence and position.
    """
    prefix_names, name_cols = _prefix_doubling_names(sequences)
    suffixes = prefix_names.withColumn("previous", _lead_in_sequence(-1, name_cols[0]))
    ranked = sort_rows(suffixes, [], name_cols).rows.withColumnRenamed(POS, "rank")
    return _with_lcp(ranked, name_cols)


def _lead_in_sequence(offset: int, column: str) -> Column:
    """Return ``column`` for the suffix starting ``offset`` symbols later in the same sequence, or null if absent."""
    return F.first(column).over(
        Window.partitionBy("sequence").orderBy("pos").rangeBetween(offset, offset)
    )


def _prefix_doubling_names(sequences: DataFrame) -> tuple[DataFrame, list[str]]:
    """Name each suffix's prefixes of length 1, 2, 4, ... until unique. Return the DataFrame and its name columns."""
    symbols = sequences.select(
        "sequence", F.posexplode("symbols").alias("pos", "symbol")
    )
    repeated_symbols = (
        symbols.groupBy("symbol").count().where("count > 1").sort("symbol")
    )
    alphabet = materialize(
        repeated_symbols.select("symbol", F.monotonically_increasing_id().alias("name"))
    )
    suffixes = symbols.join(alphabet, "symbol").select(
        *_SUFFIX_KEY, "name", F.lit(True).alias("tied")
    )

    name_cols, iterations, depth = ["name_1"], [], 1
    while True:
        pairs = suffixes.withColumns(
            {
                "next": F.when(F.col("tied"), _lead_in_sequence(depth, "name")),
                "needed": _lead_in_sequence(-depth, "tied"),
            }
        )
        sorted_pairs = (
            pairs.where("tied OR needed")
            .drop("needed")
            .sort("name", "next", *_SUFFIX_KEY)
        )
        indexed = materialize_iteration(
            sorted_pairs.withColumn("slot", F.monotonically_increasing_id()),
            len(name_cols),
        )
        depth *= 2
        name_cols.append(f"name_{depth}")
        iterations.append(
            indexed.where("tied").selectExpr(
                *_SUFFIX_KEY, f"name AS {name_cols[-2]}", f"slot AS {name_cols[-1]}"
            )
        )

        # Equal pairs take their minimum slot as the new name. An exhausted suffix never ties with another.
        groups = indexed.dropna(subset=["next"]).groupBy("name", "next")
        group_stats = groups.agg(
            F.min("slot").alias("head"), F.count("*").alias("size")
        )
        ties, [n_ties] = materialize_with_metrics(
            group_stats.where("size > 1").drop("size"), F.count("*")
        )
        if not n_ties:
            return (
                union_all(iterations)
                .groupBy(*_SUFFIX_KEY)
                .agg(*(F.min(name).alias(name) for name in name_cols)),
                name_cols,
            )
        suffixes = indexed.join(ties, ["name", "next"], "left").select(
            *_SUFFIX_KEY,
            F.coalesce("head", "slot").alias("name"),
            F.col("head").isNotNull().alias("tied"),
        )


def _with_lcp(ranked: DataFrame, name_cols: list[str]) -> DataFrame:
    """Add the LCP length between each suffix and the one ranked before it.

    The names give the LCP rounded down to a power of two. The remainder is compared symbol by symbol, but
    only where the match does not extend to the left. Any other LCP is one less than that at the previous
    position. This bounds the total comparisons at O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = ranked.select(
        (F.col("rank") + 1).alias("rank"),
        F.struct(*_SUFFIX_KEY, "previous", *name_cols).alias("other"),
    )
    matching_depths = (
        F.when(F.col(name) == F.col(f"other.{name}"), 2**level)
        for level, name in enumerate(name_cols)
    )
    extends_left = (F.col("previous") == F.col("other.previous")).eqNullSafe(True)
    pairs = materialize(
        ranked.join(predecessors, "rank", "left").select(
            *_SUFFIX_KEY,
            "rank",
            F.greatest(F.lit(0), *matching_depths).alias("shared"),
            F.when(~extends_left, F.struct("other.sequence", "other.pos")).alias(
                "other"
            ),
        )
    )

    def join_symbol(
        df: DataFrame, sequence_col: str, pos_col: str, output_col: str
    ) -> DataFrame:
        symbols = ranked.selectExpr(
            "sequence AS at_sequence",
            "pos AS at_pos",
            f"{name_cols[0]} AS {output_col}",
        )
        join_keys = {
            "at_sequence": F.col(sequence_col),
            "at_pos": F.col(pos_col) + F.col("step"),
        }
        return (
            df.withColumns(join_keys)
            .join(symbols, list(join_keys), "left")
            .drop(*join_keys)
        )

    unresolved = pairs.where("shared > 1 AND other IS NOT NULL")
    offsets = unresolved.withColumn(
        "step", F.explode(F.sequence("shared", 2 * F.col("shared") - 1))
    )
    symbol_pairs = join_symbol(
        join_symbol(offsets, "other.sequence", "other.pos", "theirs"),
        "sequence",
        "pos",
        "ours",
    )
    mismatches = symbol_pairs.where(
        ~(F.col("ours") == F.col("theirs")).eqNullSafe(True)
    )
    exact_lcps = mismatches.groupBy(*_SUFFIX_KEY).agg(F.min("step").alias("shared"))

    match_end = F.max(F.col("pos") + F.col("shared")).over(
        Window.partitionBy("sequence").orderBy("pos")
    )
    lcp_bounds = union_all([pairs.drop("other"), exact_lcps])
    return lcp_bounds.select(
        *_SUFFIX_KEY, "rank", (match_end - F.col("pos")).alias("lcp")
    ).dropna(subset=["rank"])
