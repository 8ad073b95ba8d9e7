"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every word n-gram is hashed, and each sliding window keeps only its minimum hash. Two texts that
share a whole window thus share a fingerprint, although only about a fifth of the hashes are kept.
Document fingerprints are joined to benchmark fingerprints, and each match is expanded to the
surrounding windows, which are compared word for word. Each candidate row carries the words needed for
this check, so no text is shuffled or tokenized again. Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.corpus import document_key, let, sanitized_text, join_document_results
from wickwork.operators.joins import lookup_table

WINDOW_WORDS = 13
GRAM_WORDS = 6

# Anything but ASCII control characters, spaces and punctuation. Java matches named classes faster than ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_BLOCK_WORDS = 512
# Maximum number of 64-bit rows in the prefilter bitmap. Caps it at 32 MB regardless of benchmark size.
_SIEVE_SLOTS = 2**21


def find_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each benchmark window occurrence: the document's ``key, n_words``, and ``start, length, item_ids``."""
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    windows = lookup_table(_benchmark_windows(benchmark, window_words))
    # A winnowing span must not exceed the window length. Short items round down to a power of two to share spans.
    lengths = [row.length for row in windows.select("length").distinct().collect()] or [
        window_words
    ]
    span_by_length = {
        length: length if length == window_words else 1 << length.bit_length() - 1
        for length in lengths
    }

    def fingerprint_window(length: int) -> Column:
        span = span_by_length[length]
        return let(
            _word_hashes(F.split("window", " ")),
            lambda hashes: _fingerprint(
                _gram_hashes([hashes[index] for index in range(span)], span), span
            ),
        )

    fingerprint = F.coalesce(
        *(
            F.when(F.col("length") == length, fingerprint_window(length))
            for length in lengths
        )
    )
    benchmark_fingerprints = windows.withColumn("fingerprint", fingerprint)
    benchmark_fingerprints = lookup_table(
        benchmark_fingerprints.groupBy("fingerprint").agg(
            F.collect_set("length").alias("lengths")
        )
    )

    spans = sorted(set(span_by_length.values()))
    # A fingerprint represents the first window that selected it and later windows that still contain its n-gram.
    max_shift = max(spans) - min(GRAM_WORDS, max(spans))
    prefiltered = _prefilter_by_bitmap(
        _compute_fingerprints(documents, spans, max(lengths)), benchmark_fingerprints
    ).withColumn(
        "words", F.slice("words", F.col("first") + 1, max_shift + max(lengths))
    )
    candidates = (
        prefiltered.join(benchmark_fingerprints, "fingerprint")
        .withColumn("length", F.explode("lengths"))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(max_shift))))
        .withColumn(
            "window",
            F.array_join(F.slice("words", F.col("shift") + 1, F.col("length")), " "),
        )
        .withColumn("start", F.col("offset") + F.col("first") + F.col("shift"))
    )
    hits = candidates.join(windows, ["window", "length"])
    return hits.select("key", "n_words", "start", "length", "item_ids").distinct()


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the matched ``item_ids`` as sorted strings, and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Words are separated by ASCII spaces, control characters
    and punctuation, with A-Z lowercased. A window is ``window_words`` consecutive words of an item,
    or the whole item if it is shorter. A document's word is a hit if it lies in an occurrence of any window.
    A document is contaminated if it has hits and they make up at least ``min_percent`` of its words.

    Null and empty texts have no words, in either input. Texts may have any length, and overlapping
    occurrences count a word once. An item with a null id produces hits but is not listed, and a duplicate
    item is listed once. Duplicate documents all get the same result. An empty benchmark produces no hits,
    and empty input gives empty output. Existing columns are preserved unless an output column has the same name.
    """
    hit_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    n_words = F.col("n_words")
    results = (
        find_benchmark_hits(documents, benchmark, window_words)
        .groupBy("key", n_words)
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(hit_positions))))
            .cast("bigint")
            .alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .select(
            "key",
            "n_hit",
            "item_ids",
            (100 * F.col("n_hit") >= min_percent * n_words).alias("contaminated"),
        )
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_hit": F.zeroifnull(result["n_hit"]),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "contaminated": result["contaminated"].eqNullSafe(True),
        }

    # Count words before the join so that the text column can be pruned if the caller does not select it.
    with_word_counts = documents.withColumn(
        "n_words", F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN)).cast("bigint")
    )
    return join_document_results(with_word_counts, results, build_columns)


def _compute_fingerprints(
    documents: DataFrame, spans: list[int], max_window_words: int
) -> DataFrame:
    """Return each selected ``fingerprint``, its block of ``words``, and the ``first`` window there to select it.

    A block starts at ``offset`` within its document's ``n_words``. Blocks overlap, so every window fits in one.
    """

    def split_into_blocks(words: Column) -> Column:
        def build_block(offset: Column) -> Column:
            last_index = (
                F.least(offset + _BLOCK_WORDS + max_window_words - 1, F.size(words)) - 1
            )
            word_slice = F.transform(
                F.sequence(offset, last_index), lambda index: words[index]
            )
            block_words = F.when(F.size(words) <= _BLOCK_WORDS, words).otherwise(
                word_slice
            )
            return F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                offset.alias("offset"),
                block_words.alias("words"),
            )

        offsets = F.sequence(F.lit(0), F.size(words) - 1, F.lit(_BLOCK_WORDS))
        return F.when(F.size(words) > 0, F.transform(offsets, build_block))

    keyed = documents.select(document_key().alias("key"), "text")
    return _winnow(
        keyed.select("key", F.inline_outer(let(_extract_words(), split_into_blocks))),
        spans,
    )


def _winnow(blocks: DataFrame, spans: list[int]) -> DataFrame:
    """For each of the ``spans``, emit a row per window of ``words`` that selects a different n-gram than the last.

    Array lambdas are interpreted, so they are used only to hash the words. Each position is then exploded into
    a row of scalars, which whole-stage codegen combines and filters without materializing it.
    """

    def get_gram_columns(span: int) -> list[str]:
        """Return the column names for the n-gram preceding a window and for the n-grams within it."""
        width = min(GRAM_WORDS, span)
        return [f"gram_{width}_{index}" for index in range(span - width + 2)]

    def fingerprint_if_new(span: int) -> Column:
        prev_gram, *window_grams = map(F.col, get_gram_columns(span))
        current = _fingerprint(window_grams, span)
        previous = _fingerprint([prev_gram, *window_grams[:-1]], span)
        is_new = (
            prev_gram.isNull()
            | (current != previous)
            | (current == _fingerprint([prev_gram], span))
        )
        return F.when(window_grams[-1].isNotNull() & is_new, current)

    word_columns = {
        f"word_{index}": F.get("hashes", F.col("first") + (index - 1))
        for index in range(max(spans) + 1)
    }
    word_hashes = [F.col(name) for name in word_columns]
    gram_columns = {
        name: gram
        for span in spans
        for name, gram in zip(
            get_gram_columns(span), _gram_hashes(word_hashes, span), strict=False
        )
    }
    return (
        blocks.withColumn("hashes", _word_hashes(F.col("words")))
        .select("*", F.posexplode_outer("hashes").alias("first", "hash"))
        .withColumns(word_columns)
        .withColumns(gram_columns)
        .select(
            *blocks.columns,
            "first",
            F.explode_outer(F.array(*map(fingerprint_if_new, spans))).alias(
                "fingerprint"
            ),
        )
        .where(F.col("fingerprint").isNotNull())
    )


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _gram_hashes(word_hashes: list[Column], span: int) -> list[Column]:
    """Hash each n-gram by shifting its word hashes according to position and combining them with XOR."""
    width = min(GRAM_WORDS, span)
    return [
        reduce(
            lambda acc, word_hash: F.shiftleft(acc, 1).bitwiseXOR(word_hash),
            word_hashes[start : start + width],
        )
        for start in range(len(word_hashes) - width + 1)
    ]


def _fingerprint(gram_hashes: list[Column], span: int) -> Column:
    """Return a window's minimum n-gram hash, XORed with ``span`` to distinguish window sizes."""
    return (
        F.least(*gram_hashes) if len(gram_hashes) > 1 else gram_hashes[0]
    ).bitwiseXOR(span)


def _prefilter_by_bitmap(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep rows whose ``fingerprint`` is in ``wanted``, using a broadcast bitmap to avoid a shuffle.

    The result may include a few false positives.
    """
    slot = F.pmod("fingerprint", F.lit(_SIEVE_SLOTS))
    bit = F.shiftrightunsigned("fingerprint", 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(mask).alias("bits"))
    return rows.join(
        F.broadcast(bitmap),
        (slot == F.col("slot")) & (F.getbit("bits", bit) == 1),
        "left_semi",
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.translate(sanitized_text(), ascii_uppercase, ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _window_starts(items: Column, width: Column | int) -> Column:
    """Return the start index of each sliding window of ``width`` items."""
    return F.when(
        F.size(items) >= width, F.sequence(F.lit(0), F.size(items) - width)
    ).otherwise(F.array())


def _join_words(words: Column, start: Column, length: Column) -> Column:
    # Inside a lambda, `slice` would copy the whole array each time.
    return F.array_join(
        F.transform(F.sequence(start, start + length - 1), lambda index: words[index]),
        " ",
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` as space-separated words, with its ``length`` and source ``item_ids``."""

    def build_windows(words: Column) -> Column:
        length = F.greatest(F.least(F.size(words), F.lit(window_words)), F.lit(1))
        return F.transform(
            _window_starts(words, length),
            lambda start: F.struct(
                _join_words(words, start, length).alias("window"),
                length.alias("length"),
            ),
        )

    item_windows = benchmark.select(
        F.col("item_id").cast("string"), F.inline(let(_extract_words(), build_windows))
    )
    return item_windows.groupBy("window", "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )
