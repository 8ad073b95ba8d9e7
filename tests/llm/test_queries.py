"""Test the built-in corpus queries on sample tables and the pipeline on synthetic cases."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table, collect_dicts
from tests.compare import assert_same_rows, run_sql
from tests.llm.test_bit_sliced import reference_top_k
from tests.llm.test_decontamination import make_reference_scorer
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_simhash import reference_duplicate_groups
from tests.llm.test_toxicity import generate_text
from tests.llm.test_warc import reference_records
from wickwork.llm import queries, queries_sql

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, n_chars BIGINT, score STRING, contaminated INT, `a.b` INT"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def table(sample_folder):
    def read_rows(name, *columns):
        arrow_table = pq.read_table(
            f"{sample_folder}/{name}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    return read_rows


@pytest.fixture(scope="module")
def texts(table):
    return dict(sorted(table("documents", "doc_id", "text")))


@pytest.fixture(scope="module")
def answer(spark, sample_folder):
    def collect_by_doc_id(query, *columns):
        return {
            row[0]: row[1:]
            for row in query(spark, sample_folder).select("doc_id", *columns).collect()
        }

    return collect_by_doc_id


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.deduplicated_lines,
            queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
            id="lines",
        ),
        pytest.param(
            queries.nearest_embeddings, queries_sql.BEST_INNER_PRODUCTS, id="embeddings"
        ),
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="benchmark"
        ),
        pytest.param(queries.archived_pages, queries_sql.ARCHIVE_RECORDS, id="pages"),
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    expected = run_sql(
        sample_folder, sql, ["documents", "embeddings", "benchmark", "pages"]
    )
    assert expected.num_rows
    assert_same_rows(query(spark, sample_folder), expected)


def test_deduplicated_lines(answer, texts):
    expected = dict(
        zip(texts, reference_line_dedup(texts.values(), 3, 100), strict=True)
    )
    assert answer(queries.deduplicated_lines, "text", "n_removed_lines") == expected


def test_language_accuracy_on_held_out_documents(answer, table):
    predicted = answer(queries.predicted_languages, "held_out", "lang_pred")
    correct = [
        predicted[doc_id][1] == lang
        for doc_id, lang in table("documents", "doc_id", "lang")
        if predicted[doc_id][0]
    ]
    assert len(correct) > 30 and sum(correct) >= 0.95 * len(correct)


def test_simhash_groups(answer, texts):
    expected = {
        doc_id: (f"{fingerprint:016x}", group)
        for doc_id, (fingerprint, group) in reference_duplicate_groups(texts).items()
    }
    assert answer(queries.simhash_groups, "fingerprint", "component_id") == expected


def test_nearest_embeddings(spark, sample_folder, table):
    rows = table("embeddings", "vec_id", "embedding")
    expected = reference_top_k([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert (
        sorted(queries.nearest_embeddings(spark, sample_folder).collect()) == expected
    )


def test_document_licenses(answer, texts):
    license_markers = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0-only",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": "LicenseRef-all-rights-reserved",
    }
    expected = {
        doc_id: (
            ",".join(
                name for marker, name in license_markers.items() if marker in text
            ),
        )
        for doc_id, text in texts.items()
    }
    assert answer(queries.document_licenses, "licenses") == expected


def test_encoding_digests_and_token_counts(answer, texts, library_encoding):
    token_ids = {
        doc_id: library_encoding.encode_ordinary(text) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in token_ids.items()
    }
    assert (
        answer(queries.encoding_digests, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
    token_counts = answer(queries.sentence_token_counts, "n_tokens", "sentence_tokens")
    assert all(
        total == sum(counts) == len(token_ids[doc_id])
        for doc_id, (total, counts) in token_counts.items()
    )


def test_toxicity_f1_on_held_out_documents(spark, sample_folder):
    folder = sample_folder.replace("sf0.001", "sf0.01")
    labels_df = queries.read_corpus_table(spark, folder, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter(map(tuple, held_out_df.select("toxic", "predicted").collect()))
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_benchmark_overlap(answer, texts, table):
    scorer = make_reference_scorer(table("benchmark", "item_id", "text"))
    expected = {}
    for doc_id, text in texts.items():
        n_words, n_hit, items, contaminated = scorer(text)
        expected[doc_id] = (
            n_words,
            n_hit,
            len(items),
            sha256(",".join(items)),
            contaminated,
        )
    assert (
        answer(
            queries.benchmark_overlap,
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        == expected
    )


def test_archived_pages(spark, sample_folder, table):
    actual = Counter(map(tuple, queries.archived_pages(spark, sample_folder).collect()))
    assert actual == reference_records(table("pages", "page_id", "url", "html"))


def write_tables(folder, texts, labels, benchmark_items):
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), "score": "own"}
        for doc_id, text in texts
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id BIGINT, toxic INT", labels), folder / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id BIGINT, text STRING", benchmark_items),
        folder / "benchmark.parquet",
    )


def test_each_stage_drops_expected_documents(spark, tmp_path, library_encoding):
    rng = random.Random(0)
    texts = {
        doc_id: generate_text(rng, 80, 4 * (doc_id % 5 == 0)) for doc_id in range(100)
    }
    labels = [{"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(90)]
    item_text = generate_text(rng, 20, 0)
    texts |= {
        101: texts[1],
        102: f"Its own line.\n{texts[2]}",
        103: texts[3].upper(),
        104: f"Quiz: {item_text}",
        106: None,
    }
    rows = [
        *texts.items(),
        (107, ""),
        (4, texts[4]),
        (None, "no id"),
        (108, generate_text(rng, 60_000, 0)),
    ]
    write_tables(tmp_path, rows, labels, [{"item_id": 1, "text": item_text}])

    docs_df = source_df = queries.read_corpus_table(spark, str(tmp_path), "documents")
    input_ids = Counter(doc_id for doc_id, _ in rows)
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == source_df.schema
        assert docs_df.where("score <> 'own' OR n_chars <> length(text)").isEmpty()
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        output_ids = Counter(row.doc_id for row in docs_df.collect())
        dropped_ids.append(sorted((input_ids - output_ids).elements()))
        input_ids = output_ids
    assert dropped_ids == [list(range(0, 100, 5)), [101], [4, 103, 107], [104], []]
    encoded = {row["doc_id"]: row for row in collect_dicts(docs_df)}
    assert encoded[102]["token_ids"] == library_encoding.encode_ordinary(
        "Its own line."
    )
    assert all(row["round_trips"] for row in encoded.values())


def test_decontamination_preserves_clean_rows(spark, tmp_path):
    item_text = generate_text(random.Random(1), 20, 0)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "x " * 381 + item_text),
    ]
    rows = [*clean_rows, (5, "x " * 380 + item_text), (3, item_text), (None, item_text)]
    write_tables(tmp_path, rows, [], [{"item_id": 1, "text": item_text}])
    docs_df = queries.read_corpus_table(spark, str(tmp_path), "documents")
    result_df = corpus_pipeline.drop_contaminated(spark, docs_df, str(tmp_path))
    assert result_df.schema == docs_df.schema
    assert Counter(result_df.collect()) == Counter(
        row for row in docs_df.collect() if (row.doc_id, row.text) in clean_rows
    )


def test_pipeline_handles_empty_tables(spark, tmp_path, tokenizer):
    write_tables(tmp_path, [], [], [])
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
