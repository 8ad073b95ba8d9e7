"""Test that Python workers keep peak memory low and release memory after each task."""

from __future__ import annotations

import random
import re
import tracemalloc
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest

from wickwork.llm import batches
from wickwork.llm.bpe import Tokenizer

PROC_STATUS_PATH = Path("/proc/self/status")


def resident_bytes():
    return int(re.search(r"RssAnon:\s+(\d+)", PROC_STATUS_PATH.read_text())[1]) * 1024


def test_text_batches_use_system_memory_pool(spark):
    backend_col = batches.map_text_batches(
        lambda texts: pa.array([pa.default_memory_pool().backend_name] * len(texts)),
        "STRING",
    )
    rows = (
        spark.createDataFrame([("one",), (None,)], "text STRING")
        .select(backend_col)
        .collect()
    )
    assert [name for (name,) in rows] == ["system", "system"]


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="Only Linux reports resident memory there."
)
def test_completed_task_releases_memory():
    rss_samples = []

    @batches.releasing_memory
    def allocate_arrays(counts):
        for count in counts:
            arrays = [pa.array(["x" * 2**15]) for _ in range(count)]
            rss_samples.append(resident_bytes())
            yield arrays[::100]

    [retained_arrays] = allocate_arrays([4096])
    assert len(retained_arrays) == 41
    assert rss_samples[0] - resident_bytes() > 100 * 2**20


def test_failed_task_restores_default_memory_pool():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(ZeroDivisionError):
        list(
            batches.releasing_memory(
                lambda numbers: (1 / number for number in numbers)
            )([1, 0])
        )
    assert pa.default_memory_pool().backend_name == original_backend


def test_bpe_merge_peak_memory_per_input_byte_is_bounded():
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *map(bytes, product(b"abcd", repeat=2)),
    ]
    tokenizer = Tokenizer({token: rank for rank, token in enumerate(tokens)})
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd", k=100)) for _ in range(10_000)]
    tokenizer.encode(pa.array(texts[:1]))
    tracemalloc.start()
    try:
        ids = tokenizer.encode(pa.array(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 45 * sum(map(len, texts))
    batched_ids = [
        tokenizer.encode(pa.array(texts[start : start + 500]))
        for start in range(0, len(texts), 500)
    ]
    assert ids.equals(pa.concat_arrays(batched_ids))
