"""Predefined corpus queries. Each takes a SparkSession and the input table folder, and returns a DataFrame.

The tables are ``documents`` (``doc_id, text, lang``), ``labels`` (``doc_id, toxic``), ``benchmark``
(``item_id, text``), ``embeddings`` (``vec_id, embedding``) and ``pages`` (``page_id, url, html``).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm.bit_sliced import top_k_by_inner_product
from wickwork.llm.bpe import Tokenizer, encode_documents
from wickwork.llm.decontamination import measure_contamination
from wickwork.llm.language import fit_language_models, identify_languages
from wickwork.llm.licenses import UNKNOWN, scan_licenses
from wickwork.llm.line_dedup import remove_repeated_lines
from wickwork.llm.simhash import near_duplicate_groups
from wickwork.llm.token_counts import count_tokens, sentences
from wickwork.llm.toxicity import fit_toxicity, score_toxicity
from wickwork.llm.warc import read_archives, resolve_revisits, write_archives
from wickwork.session import new_work_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_tokenizer(tokenizer_folder: str | None = None) -> Tokenizer:
    """Load the 50k byte-level BPE tokenizer from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.load(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add toxicity scores from a model trained on two thirds of the labels; ``held_out`` flags the rest."""
    held_out = in_fold(1, 3)
    return score_toxicity(
        documents, fit_toxicity(documents, labels.where(~held_out))
    ).withColumn("held_out", held_out)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing runs of lines that occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(read_corpus_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "text",
        "n_removed_lines",
        F.size("removed_runs").alias("n_removed_runs"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained on three quarters of the documents."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_models(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for each embedding whose ``vec_id`` is a multiple of 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return top_k_by_inner_product(
        embeddings.where(F.col("vec_id") % 100 == 0), embeddings
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's first license, full license list and legal sentence names."""
    sentence_names = F.col("legal_sentences.name")
    return scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        F.get("licenses", 0).alias("license"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join(sentence_names, ",").alias("sentences"),
        F.size(F.filter(sentence_names, lambda name: name == UNKNOWN)).alias(
            "n_unknown_sentences"
        ),
    )


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    documents = read_corpus_table(spark, folder, "documents")
    return encode_documents(
        documents, load_default_tokenizer(), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and per-sentence token counts."""
    token_counts = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        load_default_tokenizer(),
        sentences(),
    )
    return token_counts.select(
        "doc_id",
        "n_tokens",
        F.size("sections").alias("n_sentences"),
        F.col("sections.start").alias("sentence_starts"),
        F.col("sections.n_tokens").alias("sentence_tokens"),
        F.col("sections.n_crossing").alias("sentence_crossing_tokens"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passage count."""
    scored = with_toxicity(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "score", predicted, F.size("passages").alias("n_passages")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, with a digest of the matching item ids."""
    tables = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives and read them back, resolving revisit records."""
    archive_folder = new_work_folder(spark, "archives")
    write_archives(
        read_corpus_table(spark, folder, "pages"), archive_folder, datetime.now(UTC)
    )
    return resolve_revisits(read_archives(spark, archive_folder))
