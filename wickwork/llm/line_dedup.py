"""Corpus-wide deduplication of repeated runs of lines, using only DataFrame operations.

Each document is encoded as a sequence of line ids, and a suffix array is built over all sequences.
Occurrences of a run of lines are then adjacent, forming an interval in which the longest common prefix
(LCP) is at least the run's length. The minimum LCP is the length of the maximal run shared by the
whole interval. The run's first occurrence in the corpus is kept and the others are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm.corpus import document_key, let, join_document_results
from wickwork.llm.suffix_array import suffix_array
from wickwork.operators.joins import shuffled_table
from wickwork.operators.ordering import sort_rows
from wickwork.session import materialize

MIN_LINES = 3
MIN_CHARS = 100

_TRIM_CHARS = " \t\r"


def find_duplicate_runs(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the ``key`` and duplicate ``runs`` (``first_line, last_line``) of documents that repeat earlier lines."""
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    sequences = _line_sequences(documents)
    suffixes = suffix_array(
        sequences.select("sequence", F.col("lines.id").alias("symbols"))
    )
    duplicates = _non_first_occurrences(suffixes, min_lines)

    # Drop spans that are fully contained in a preceding span.
    preceding = (
        Window.partitionBy("sequence")
        .orderBy("pos", F.desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal = duplicates.withColumn("covered", F.max("end").over(preceding)).where(
        "covered IS NULL OR end > covered"
    )
    spans = maximal.groupBy("sequence").agg(
        F.sort_array(F.collect_list(F.struct("pos", "end"))).alias("spans")
    )

    lines = F.col("lines")

    def meets_min_length(span: Column) -> Column:
        positions = F.sequence(span["pos"], span["end"] - 1)
        n_chars = F.aggregate(
            positions, F.lit(-1), lambda acc, pos: acc + lines[pos]["n_chars"] + 1
        )
        return (span["end"] - span["pos"] >= min_lines) | (n_chars >= min_chars)

    def merge_spans(eligible: Column) -> Column:
        first_spans = F.filter(
            eligible,
            lambda span, i: (i == 0) | (span["pos"] > F.get(eligible, i - 1)["end"]),
        )
        last_spans = F.filter(
            eligible,
            lambda span, i: (i == F.size(eligible) - 1)
            | (span["end"] < F.get(eligible, i + 1)["pos"]),
        )
        return F.zip_with(first_spans["pos"], last_spans["end"], to_line_range)

    def to_line_range(pos: Column, end: Column) -> Column:
        return F.struct(
            lines[pos]["number"].alias("first_line"),
            lines[end - 1]["number"].alias("last_line"),
        )

    runs = let(F.filter("spans", meets_min_length), merge_spans)
    return (
        spans.join(sequences, "sequence")
        .select("key", runs.alias("runs"))
        .where(F.size("runs") > 0)
    )


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts earlier in the corpus.

    A run must have at least ``min_lines`` lines or ``min_chars`` characters, so short lines that repeat
    by chance are kept. "Earlier" means a smaller ``doc_id`` or a lower line number in the same text.
    Lines are compared after trimming spaces, tabs and carriage returns. Blank lines neither count toward
    a run nor break it, and are removed if the lines on both sides are. Adds ``removed_runs`` (the maximal
    removed ranges, as 0-based line numbers in the original text) and ``n_removed_lines``.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Texts and runs have no
    length limit. Null ids sort last, and ties on the id are broken by a hash. Duplicate rows are treated
    as one document and get the same result. Empty input gives empty output. Other columns are
    preserved, except that the two added columns are overwritten if present.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        runs = F.coalesce(result["runs"], F.array())
        removed_indices = F.flatten(
            F.transform(
                runs, lambda run: F.sequence(run["first_line"], run["last_line"])
            )
        )

        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
            )
            return F.array_join(
                F.transform(remaining_indices, lambda i: lines[i]), "\n"
            )

        return {
            "text": F.when(result.isNull(), F.col("text")).otherwise(
                let(F.split("text", "\n"), join_remaining_lines)
            ),
            "removed_runs": runs,
            "n_removed_lines": F.size(removed_indices),
        }

    return join_document_results(
        documents,
        find_duplicate_runs(documents, min_lines, min_chars),
        build_output_columns,
    )


def _line_sequences(documents: DataFrame) -> DataFrame:
    """Return each distinct ``key`` with its non-blank ``lines`` and a ``sequence`` id that increases in key order."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        # A 128-bit hash makes collisions unlikely even across 10^13 distinct lines.
        line_id = F.struct(
            F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
        )
        return F.struct(
            line_id.alias("id"),
            line_number.alias("number"),
            F.length(line).alias("n_chars"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    lines = F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["n_chars"] > 0
    )
    distinct_docs = documents.select(
        document_key().alias("key"), lines.alias("lines")
    ).dropDuplicates(["key"])
    sorted_docs = distinct_docs.sort("key.unnamed", "key.doc_id", "key.digest")
    return materialize(
        sorted_docs.withColumn("sequence", F.monotonically_increasing_id())
    )


def _non_first_occurrences(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return ``sequence, pos, end`` for every occurrence of each LCP interval's shared run except the first.

    Intervals are computed at each depth up to ``min_lines``. Deeper intervals are redundant, because a
    longer run is covered by its sub-runs of that length.
    """
    depths = range(1, min_lines + 1)
    interval_starts = {
        f"start_{depth}": F.when(F.col("lcp") < depth, F.col("rank"))
        for depth in depths
    }
    members = materialize(
        sort_rows(suffixes, [], ["rank"]).running(F.max, **interval_starts)
    ).select(
        F.struct("sequence", "pos").alias("place"),
        "lcp",
        F.posexplode(F.array(*interval_starts)).alias("level", "start"),
    )
    intervals = (
        members.groupBy("level", "start")
        .agg(
            F.min("place").alias("first"),
            F.min(F.when(F.col("lcp") > F.col("level"), F.col("lcp"))).alias("length"),
        )
        .dropna(subset=["length"])
    )
    duplicates = members.join(shuffled_table(intervals), ["level", "start"]).where(
        F.col("place") != F.col("first")
    )
    return duplicates.select(
        "place.*", (F.col("place.pos") + F.col("length")).alias("end")
    )
