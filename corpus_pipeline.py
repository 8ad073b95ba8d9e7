"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
output is written to Parquet and read back, which truncates the lineage and avoids recomputation.

Every stage handles texts of any length without truncation, and empty input gives empty output. Rows
with a null ``doc_id`` are kept, but deduplication prefers non-null ids. All stages except the last
preserve their input columns, including null values and extra columns with any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm.bpe import encode_documents
from wickwork.llm.corpus import apply_preserving_columns, sanitized_text
from wickwork.llm.decontamination import measure_contamination
from wickwork.llm.line_dedup import remove_repeated_lines
from wickwork.llm.queries import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    load_default_tokenizer,
    with_toxicity,
)
from wickwork.llm.simhash import drop_near_duplicates
from wickwork.session import new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null and empty texts score low; duplicate rows are all kept or all dropped."""
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    return apply_preserving_columns(
        docs,
        lambda df: with_toxicity(df, labels_df).where(
            F.col("score") < TOXICITY_THRESHOLD
        ),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Documents with no duplicate run, including null and empty ones, are unchanged.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_removed_lines") == 0
        deduped_df = remove_repeated_lines(df).where(
            is_unchanged | F.col("text").rlike(r"\S")
        )
        if "n_chars" not in docs.columns:
            return deduped_df
        return deduped_df.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )

    return apply_preserving_columns(
        docs, deduplicate, exposed=("doc_id", "text", "n_chars")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs,
        lambda df: measure_contamination(df, benchmark_df).where(
            ~F.col("contaminated")
        ),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text. Null text is treated as empty (no tokens)."""
    encoded_df = encode_documents(docs, load_default_tokenizer(), round_trip=True)
    round_trips = F.col("decoded") == sanitized_text().cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Their results lie in a new folder below ``spark.checkpoint.dir``."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
