"""Test that WARC archives round-trip and are readable with a plain Zstandard decoder."""

from __future__ import annotations

import base64
import hashlib
import random
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.builders import NOON, make_df, collect_dicts
from tests.llm.texts import with_clashing_columns, random_words
from wickwork.llm.warc import read_archives, resolve_revisits, write_archives


def generate_pages(count):
    rng = random.Random(0)
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in random_words(rng, 20)
    )
    return [
        (
            page_id,
            f"https://example.com/{page_id}",
            f"<html><ul>{menu}</ul><p>{' '.join(random_words(rng, 30))}</p></html>",
        )
        for page_id in range(count)
    ]


def round_trip_archives(spark, folder, pages, **options):
    rows = [dict(zip(("page_id", "url", "html"), page, strict=True)) for page in pages]
    pages_df = make_df(spark, "page_id BIGINT, url STRING, html STRING", rows)
    write_archives(
        with_clashing_columns(pages_df, "payload", "capture", "content"),
        str(folder),
        NOON,
        **options,
    )
    return read_archives(spark, str(folder))


def reference_records(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in set(pages)]
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(
            payloads, key=lambda page: (page[0] is not None, page)
        )
    }
    expected = Counter()
    for page_id, payload in payloads:
        type_and_reference = ("revisit", canonical_ids[payload])
        if canonical_ids[payload] == page_id or len(payload) < min_revisit_bytes:
            type_and_reference = ("response", None)
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
    return expected


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    # Synthetic pages, some of which contain text that looks like WARC syntax.
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/é b\r\nWARC-Type: x", "é"),
        (4, "u", "é"),
    ]
    pages += [
        (5, "u", "same"),
        (6, "v", "same"),
        (6, "v", "same"),
        (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    ]
    pages += [
        (8, "u", "z" * 3_000_000),
        (9, "u", " ".join(random_words(random.Random(1), 100_000))),
        (None, "u", "same"),
    ]
    records_df = round_trip_archives(
        spark, tmp_path / "archives", pages, min_revisit_bytes=min_revisit_bytes
    )
    assert Counter(
        map(tuple, resolve_revisits(records_df).collect())
    ) == reference_records(pages, min_revisit_bytes)
    by_id = {row["page_id"]: row for row in collect_dicts(records_df)}
    assert all(
        by_id[page_id]["payload"] == html.encode() for page_id, _, html in pages[5:-1]
    )
    assert (by_id[1]["url"], by_id[3]["url"]) == (
        "about:blank",
        "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x",
    )
    assert len({row["record_id"] for row in by_id.values()}) == len(set(pages))


def test_deduplication_breaks_ties_by_greatest_url(spark, tmp_path):
    records = collect_dicts(
        round_trip_archives(
            spark, tmp_path / "archives", [(1, "b", "x"), (1, "a", "x")]
        ),
        "url",
    )
    assert [row["record_type"] for row in records] == ["revisit", "response"]


def test_each_archive_starts_with_its_compression_dictionary(spark, tmp_path):
    pages = generate_pages(900)
    records = collect_dicts(
        round_trip_archives(
            spark,
            tmp_path / "archives",
            pages,
            dictionary_bytes=4096,
            archive_bytes=30_000,
        )
    )
    files = {
        path.name: path.read_bytes()
        for path in (tmp_path / "archives").glob("*.warc.zst")
    }
    assert len(records) == len(pages) and len(files) > 6
    bytes_without_dictionary = 0
    for name, data in files.items():
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        decoder = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + size])
        )
        file_records = sorted(
            (row for row in records if row["archive"].endswith(name)),
            key=lambda row: row["offset"],
        )
        raw_records = [
            decoder.decompress(data[row["offset"] :][: row["frame_bytes"]])
            for row in file_records
        ]
        for row, raw_record in zip(file_records, raw_records, strict=True):
            assert raw_record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            assert b"WARC-Date: 2025-06-02T12:00:00Z" in raw_record
            assert raw_record.endswith(
                f"\r\n\r\n{pages[row['page_id']][2]}\r\n\r\n".encode()
            )
        assert decoder.stream_reader(
            data, read_across_frames=True
        ).readall() == b"".join(raw_records)
        bytes_without_dictionary += sum(
            len(zstandard.compress(raw_record)) for raw_record in raw_records
        )
    assert sum(row["frame_bytes"] for row in records) < 0.6 * bytes_without_dictionary


def test_truncated_archive_raises(spark, tmp_path):
    round_trip_archives(spark, tmp_path / "archives", generate_pages(1))
    archive_data = max(
        (path.read_bytes() for path in (tmp_path / "archives").glob("*.warc.zst")),
        key=len,
    )
    (tmp_path / "cut").write_bytes(archive_data[:-30])
    with pytest.raises(PythonException, match="ZstdError"):
        read_archives(spark, str(tmp_path / "cut")).collect()


def test_empty_input(spark, tmp_path):
    assert (
        collect_dicts(
            resolve_revisits(round_trip_archives(spark, tmp_path / "archives", []))
        )
        == []
    )
