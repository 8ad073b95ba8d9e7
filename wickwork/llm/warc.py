"""Read and write web archives (WARC 1.1) in the ``.warc.zst`` format, compressed with a Zstandard dictionary.

Each record is a separate frame, so it can be fetched by offset without reading the rest of the file.
Records compress poorly in isolation. A dictionary, trained on sample records and stored in a skippable
frame at the start of each file, compensates by capturing the redundancy across records.

The files are written by Spark's text writer, whose commit protocol tolerates executor loss on any
file system. Its line separator is set to an empty skippable frame, which every decoder ignores.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wickwork.llm.corpus import bounded_sample
from wickwork.operators.joins import shuffled_table, union_all
from wickwork.session import materialize
from wickwork.sources import files

# Skippable frame magic numbers: the start of the reserved range, and the one that marks the dictionary frame.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SKIPPABLE_HEADER_BYTES = 8
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 64
_ROWS_PER_CHUNK = 256
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_SCHEMA = """
    archive STRING, offset BIGINT, frame_bytes BIGINT, page_id BIGINT, url STRING, record_type STRING,
    record_id STRING, refers_to STRING, payload_digest STRING, payload BINARY"""


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 64 * 2**10,
    archive_bytes: int = 32 * 2**20,
    level: int = 3,
    extension: str | None = ".warc.zst",
) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to archives in a new ``directory``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    ``response`` and the rest become ``revisit`` records. Smaller payloads are always responses. Files roll
    over at ``archive_bytes``. The dictionary is trained on a uniform sample of records 64 times its size,
    and is omitted if there are too few records. Pass ``extension=None`` to keep Spark's file extension
    on file systems where renames are expensive.

    A null ``html`` is an empty payload, and payloads may have any length. A null or empty ``url``
    becomes ``about:blank``, and invalid URL characters are percent-encoded. Null ids sort lowest, and
    ties go to the larger URL. Duplicate rows produce a single record. Empty input produces no
    records, and other columns are ignored.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    capture = F.struct(F.col("page_id").cast("bigint").alias("page_id"), "url")
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    dictionary = _train_dictionary(captures, date, dictionary_bytes)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(date, **row)
            for batch in batches
            for row in _iter_rows(batch)
        )
        for archive in _build_archives(records, dictionary, level, archive_bytes):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    archives = _plan_records(captures, min_revisit_bytes).mapInArrow(
        encode_partition, "archive BINARY"
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        directory,
        compression="none",
        lineSep=_skippable_frame(SKIPPABLE_MAGIC, b"").decode("ascii"),
    )
    if extension:
        for path in files.glob_paths(pages.sparkSession, directory, "part-*.txt"):
            files.rename(
                pages.sparkSession, path, path.removesuffix(".txt") + extension
            )


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read the archives in ``directory`` as one row per record, with the file, offset and size of its frame.

    A revisit has a null ``payload``, and ``refers_to`` is the ``record_id`` of the response that stores it.
    A corrupt frame or a payload digest mismatch raises an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for offset, size, record in _iter_frames(
                    memoryview(content.as_buffer()).cast("B")
                ):
                    rows.append(
                        {
                            "archive": path,
                            "offset": offset,
                            "frame_bytes": size,
                            **_parse_record(record),
                        }
                    )
                    if len(rows) == _ROWS_PER_CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(directory)
        .select("path", "content")
        .mapInArrow(decode_partition, _RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, resolved payload size and digest, type, and the id of the page it revisits."""
    size = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    index = materialize(
        records.select(
            "page_id", "record_type", "record_id", "refers_to", "payload_digest", size
        )
    )
    responses = index.where(F.col("record_type") == "response").selectExpr(
        "record_id AS holder",
        "page_id AS holder_page_id",
        "payload_bytes",
        "payload_digest",
    )
    payload_refs = index.select(
        "page_id", "record_type", F.coalesce("refers_to", "record_id").alias("holder")
    )
    original_page_id = F.when(
        F.col("record_type") == "revisit", F.col("holder_page_id")
    )
    return payload_refs.join(responses, "holder", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        original_page_id.alias("refers_to"),
    )


def _with_payload_metadata(captures: DataFrame) -> DataFrame:
    """Add ``content``: the payload's SHA-1 and size for the headers, plus a SHA-256 for collision resistance."""
    digests = (
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.unhex(F.sha2("payload", 256)).alias("sha256"),
    )
    return captures.withColumn(
        "content", F.struct(*digests, F.octet_length("payload").alias("size"))
    )


def _plan_records(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record, with the ``payload`` for responses and the ``original`` capture for revisits.

    Identical payloads are deduplicated before the shuffle, regardless of how many there are.
    """
    small_payload_key = F.when(
        F.col("content.size") < min_revisit_bytes, F.col("capture")
    )
    keyed = _with_payload_metadata(captures).withColumn(
        "group", F.struct("content", small_payload_key.alias("only"))
    )
    responses = keyed.groupBy("group").agg(
        F.max("capture").alias("capture"), F.first("payload").alias("payload")
    )
    visits = materialize(keyed.select("group", "capture").distinct())
    originals = (
        visits.groupBy("group")
        .agg(F.max("capture").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = visits.join(shuffled_table(originals), "group").where(
        F.col("capture") != F.col("original")
    )
    return union_all([responses, revisits]).select(
        "capture", "group.content", "payload", "original"
    )


def _train_dictionary(captures: DataFrame, date: str, size: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes. Return empty bytes if there is too little training data."""
    sample_bytes = size * _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    approx_header_bytes = 512
    record_bytes = F.octet_length("payload") + approx_header_bytes
    sample = bounded_sample(
        captures,
        F.struct("capture", "payload"),
        sample_bytes,
        record_bytes,
        group=F.lit(0),
    )
    records = sorted(
        _serialize_record(date, **row)
        for row in _with_payload_metadata(sample.distinct()).toArrow().to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            size, records, k=512, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    for start in range(0, len(batch), _ROWS_PER_CHUNK):
        yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def _serialize_record(
    date: str,
    capture: dict,
    content: dict,
    payload: bytes | None = None,
    original: dict | None = None,
) -> bytes:
    """Serialize a response record with its payload, or a revisit record if ``original`` is given."""

    def make_record_id(page: dict) -> str:
        identity = ascii((date, page["page_id"], page["url"], content["sha256"]))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, identity).urn}>"

    def make_target_uri(page: dict) -> str:
        return quote(page["url"] or "about:blank", safe="%:/?#[]@!$&'()*+,;=")

    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": content["size"]},
    )
    block = http_headers + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": make_target_uri(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(content['sha1']).decode()}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": make_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_headers(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> dict[str, Any]:
    header, _, body = record.partition(_BLANK_LINE)
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    if fields["warc-type"] == "response":
        payload = body[: int(fields["content-length"])].partition(_BLANK_LINE)[2]
        expected_digest = digest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"The payload of the record {fields['warc-record-id']} does not match its digest."
            )
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload": payload,
    }


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _build_archives(
    records: Iterable[bytes], dictionary: bytes, level: int, archive_bytes: int
) -> Iterator[bytes]:
    """Yield complete archive files: the dictionary frame, if any, followed by one frame per record."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    dictionary_frame = (
        _skippable_frame(DICTIONARY_MAGIC, dictionary) if dictionary else b""
    )
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield dictionary_frame + frames
            frames.clear()
    if frames:
        yield dictionary_frame + frames


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, length = struct.unpack_from("<II", archive, offset)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            size = _SKIPPABLE_HEADER_BYTES + length
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(
                    archive[offset + _SKIPPABLE_HEADER_BYTES : offset + size]
                )
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            size = _frame_size(archive[offset:])
            yield offset, size, decompressor.decompress(archive[offset : offset + size])
        offset += size


def _frame_size(data: memoryview) -> int:
    """Compute the size of the first frame in ``data`` from its three-byte block headers."""
    size = zstandard.frame_header_size(data)
    is_last_block = False
    while not is_last_block:
        if size >= len(data):
            raise ValueError("The archive ends in the middle of a record.")
        header = int.from_bytes(data[size : size + 3], "little")
        is_last_block = header & 1
        is_rle_block = header >> 1 & 3 == 1
        size += 3 + (1 if is_rle_block else header >> 3)
    return size + 4 * zstandard.get_frame_parameters(data).has_checksum
