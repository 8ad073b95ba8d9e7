"""Toxicity detection based on maximal-scoring segments, as used in local sequence alignment.

1. Each word is scored by its log-odds of occurring in a toxic rather than a clean text, under a
   Dirichlet prior (Monroe, Colaresi and Quinn, 2008). Neutral words score slightly below zero.
2. A single linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999).
3. In clean text, the top segment score follows an extreme value distribution that depends on text
   length (Karlin and Altschul, 1990). This gives each segment a p-value. A document's evidence is
   the sum of its negative log p-values, which logistic regression converts to a probability.

As a result, a toxic passage is not diluted by a long surrounding text, and a long text is not flagged
for an occasional word. There is no built-in word list: all terms are learned from labelled documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.batches import (
    byte_view,
    flat_view,
    make_list_array,
    sizes_to_offsets,
    map_text_batches,
    chunk_by_size,
    releasing_memory,
    make_struct_array,
)
from wickwork.llm.corpus import bounded_sample, sanitized_text, with_derived_columns
from wickwork.operators.joins import lookup_table
from wickwork.session import materialize

# A term is either a whole word, marked by a trailing space, or a stem (a short word prefix).
_WORD_END = " "
_STEM_LENGTHS = (7, 6, 5, 4, 3)
_PRIOR_WEIGHT = 1.0
# A term is added to the lexicon if its log-odds exceed _MIN_LOG_ODDS by _CONFIDENCE_Z_SCORE standard errors.
_MIN_LOG_ODDS = 1.6
_CONFIDENCE_Z_SCORE = 1.64
# Maximum total weight of the distinct words in one text. Weights are summed as fixed-point integers.
_TEXT_WEIGHT = 300
_FIXED_POINT_SCALE = 2**16
_N_FOLDS = 10
_SHINGLE_WORDS = 3

_SEPARATORS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_SCAN_SCHEMA = (
    "n_words BIGINT, segments ARRAY<STRUCT<start BIGINT, end BIGINT, score DOUBLE>>"
)


class _TokenizedTexts(NamedTuple):
    """The flattened tokens of a batch of texts. A token is a lowercase run of letters and digits."""

    distinct: pa.Array
    ids: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        """Tokenize texts. Each step preserves character counts, so ``starts`` and ``ends`` index the original text."""
        data, offsets = byte_view(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
            )
        )
        buffers = pa.py_buffer(offsets), pa.py_buffer(_SEPARATORS_TO_SPACE[data])
        tokens, token_offsets = flat_view(
            pc.split_pattern(
                pa.LargeStringArray.from_buffers(len(texts), *buffers), " "
            )
        )
        lengths = pc.utf8_length(tokens).to_numpy()
        starts = sizes_to_offsets(lengths + 1)
        starts = starts[:-1] - np.repeat(
            starts[token_offsets[:-1]], np.diff(token_offsets)
        )
        valid = np.flatnonzero(lengths)
        encoded = tokens.take(valid).dictionary_encode()
        ids = encoded.indices.to_numpy()
        text_offsets = valid.searchsorted(token_offsets)
        return cls(
            encoded.dictionary.cast(pa.string()),
            ids,
            text_offsets,
            starts[valid],
            (starts + lengths)[valid],
        )


@dataclass(frozen=True)
class Lexicon:
    """The log-odds of terms that indicate toxicity, and a default score for all other words."""

    log_odds: dict[str, float]
    otherwise: float

    @classmethod
    def learn(cls, counts: Mapping[str, Sequence[float]]) -> Lexicon:
        """Fit a lexicon from each term's clean and toxic counts. The empty stem holds the totals over all words.

        A word takes the score of its longest matching term, so a stem is scored only on words that
        no longer term covers. This generalizes from few labels without losing precision given many.
        """
        n_clean, n_toxic = (count + 1 for count in counts.get("", (0, 0)))
        clean_prior, toxic_prior = (
            _PRIOR_WEIGHT * count / (n_clean + n_toxic) for count in (n_clean, n_toxic)
        )
        log_odds = {}
        covered = defaultdict(lambda: (0, 0))
        for term in sorted(filter(None, counts), key=len, reverse=True):
            clean, toxic = (
                max(n - n_covered, 0)
                for n, n_covered in zip(counts[term], covered[term], strict=True)
            )
            score = math.log((toxic + toxic_prior) / n_toxic) - math.log(
                (clean + clean_prior) / n_clean
            )
            std_error = math.sqrt(1 / (toxic + toxic_prior) + 1 / (clean + clean_prior))
            if score - _CONFIDENCE_Z_SCORE * std_error > _MIN_LOG_ODDS:
                log_odds[term] = score
                for stem in (
                    term[:length]
                    for length in (*_STEM_LENGTHS, 0)
                    if length < len(term)
                ):
                    covered[stem] = covered[stem][0] + clean, covered[stem][1] + toxic
        return cls(
            log_odds,
            math.log(1 - covered[""][1] / n_toxic)
            - math.log(1 - covered[""][0] / n_clean),
        )

    def scores(self, words: pa.Array) -> np.ndarray:
        """Return the score of each word's longest matching term, or the default score if none matches."""
        terms = pa.array(list(self.log_odds), pa.string())
        longest_first = [pc.binary_join_element_wise(words, _WORD_END, "")]
        longest_first += [
            pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS
        ]
        term_indices = pc.coalesce(
            *(pc.index_in(candidates, terms) for candidates in longest_first)
        )
        return np.array([*self.log_odds.values(), self.otherwise])[
            term_indices.fill_null(len(terms)).to_numpy()
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and its maximal-scoring segments as character spans."""
        tokens = _TokenizedTexts.of(texts)
        scores = self.scores(tokens.distinct)[tokens.ids]
        n_positive = np.diff(sizes_to_offsets(scores > 0)[tokens.text_offsets])
        firsts, lasts, sums = [], [], []
        for text_idx in np.flatnonzero(n_positive):
            start, end = tokens.text_offsets[text_idx : text_idx + 2]
            for first, last, total in maximal_segments(scores[start:end]):
                firsts.append(start + first)
                lasts.append(start + last)
                sums.append(total)
        segments = make_struct_array(
            start=tokens.starts[firsts],
            end=tokens.ends[lasts],
            score=np.array(sums, float),
        )
        segments_by_text = make_list_array(
            segments, np.searchsorted(firsts, tokens.text_offsets)
        )
        return make_struct_array(
            n_words=np.diff(tokens.text_offsets), segments=segments_by_text
        )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of each maximal-scoring segment, in order. Runs in linear time."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    # Per candidate: prefix sums before and after it, first and last index, and the last candidate that starts lower.
    stack: list[tuple[float, float, int, int, int]] = []
    lows = prefix_sums[positive_indices].tolist()
    highs = prefix_sums[positive_indices + 1].tolist()
    for last, low, high in zip(positive_indices.tolist(), lows, highs, strict=True):
        first, lower_idx = last, len(stack) - 1
        while lower_idx >= 0:
            prev_low, prev_high, prev_first, _, next_lower_idx = stack[lower_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                low, first = prev_low, prev_first
                del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((low, high, first, last, lower_idx))
    return [(first, last, high - low) for low, high, first, last, _ in stack]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: a clean text of ``n`` words averages ``n * exp(log_rate - decay * s)`` segments scoring ``>= s``."""

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, clean_scans: DataFrame) -> ExtremeValueDistribution:
        """Fit the tail above ``_MIN_LOG_ODDS``, smoothed by one pseudo-segment with the theoretical excess of 1."""
        excess = F.aggregate(
            "scan.segments.score",
            F.lit(0.0),
            lambda acc, score: acc + score - _MIN_LOG_ODDS,
        )
        sums = clean_scans.agg(
            F.sum("scan.n_words"), F.sum(F.size("scan.segments")), F.sum(excess)
        ).collect()[0]
        n_words, n_segments, total_excess = ((value or 0) + 1 for value in sums)
        decay = n_segments / total_excess
        return cls(math.log(n_segments / n_words) + decay * _MIN_LOG_ODDS, decay)

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the negative log p-value of a segment with ``score`` in a clean text of ``n_words`` words."""
        log_expected = F.log(n_words) + self.log_rate - self.decay * score
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the total surprisal of a text's segments, or 0 if it has none."""
        surprisals = F.transform(
            scan["segments"]["score"],
            lambda score: self.surprise(score, scan["n_words"]),
        )
        return F.log1p(
            F.aggregate(surprisals, F.lit(0.0), lambda acc, surprisal: acc + surprisal)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the distribution of segment scores in clean text, and a logistic regression on the evidence."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on a uniform sample of up to ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic``).

    The lexicon is selected from the ``max_terms`` most frequent terms overrepresented in toxic texts.
    The extreme value distribution and the logistic regression are fitted on out-of-fold scores.

    Labels other than 0 and 1, or without a document, are ignored; conflicting labels resolve to 1. Duplicates and
    most near-duplicates count once, so that incidental words in a heavily duplicated text do not appear predictive.
    """
    valid = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = bounded_sample(
        valid, F.col("doc_id"), max_examples, weight=F.lit(1), group=F.lit(0)
    )
    examples = materialize(
        documents.select("doc_id", "text")
        .join(lookup_table(sampled_labels), "doc_id")
        .select(
            "toxic",
            sanitized_text().alias("text"),
            map_text_batches(_compute_minhashes, "BIGINT").alias("sketch"),
        )
        .groupBy("toxic", "sketch")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("sketch"), F.lit(_N_FOLDS)))
    )
    terms, counts = _count_candidate_terms(examples, max_terms)
    totals = counts.sum(axis=1)
    lexicon, *fold_lexicons = (
        Lexicon.learn(dict(zip(terms, train_counts.tolist(), strict=True)))
        for train_counts in (
            totals,
            *(totals - counts[:, fold] for fold in range(_N_FOLDS)),
        )
    )

    @releasing_memory
    def scan_out_of_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, fold_lexicon in enumerate(fold_lexicons):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                for rows in chunk_by_size(pc.binary_length(held_out["text"])):
                    yield pa.record_batch(
                        {
                            "toxic": held_out["toxic"][rows],
                            "scan": fold_lexicon.scan(held_out["text"][rows]),
                        }
                    )

    scans = materialize(
        examples.mapInArrow(scan_out_of_fold, f"toxic INT, scan STRUCT<{_SCAN_SCHEMA}>")
    )
    null_dist = ExtremeValueDistribution.fit(scans.where(F.col("toxic") == 0))
    scored = scans.select(null_dist.evidence(F.col("scan")), "toxic").toArrow()
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_logistic_regression(*(col.to_numpy() for col in scored.columns)),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, and ``passages``, its toxic spans.

    A passage is a struct of ``start, end, score, p_value``: a zero-based character span whose p-value
    is at most ``significance``. Among spans with the same score, the shortest is used.

    A null or empty text gets no passages and the minimum score, like any text with no lexicon match.
    A model fitted on no examples scores every text 0.5. Rows are scored independently regardless of
    length, so duplicate rows get the same result and empty input gives empty output. Existing
    ``score`` and ``passages`` columns are overwritten; all other columns are preserved.
    """

    def build_columns(scan: Column) -> dict[str, Column]:
        def with_p_value(segment: Column) -> Column:
            return segment.withField(
                "p_value", F.exp(-model.law.surprise(segment["score"], scan["n_words"]))
            )

        segments = F.transform(scan["segments"], with_p_value)
        return {
            "score": 1
            / (1 + F.exp(-model.intercept - model.slope * model.law.evidence(scan))),
            "passages": F.filter(
                segments, lambda segment: segment["p_value"] <= significance
            ),
        }

    return with_derived_columns(
        documents, map_text_batches(model.lexicon.scan, _SCAN_SCHEMA), build_columns
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word shingles. Near-duplicates tend to share this value."""
    tokens = _TokenizedTexts.of(texts)
    word_hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode()) for word in tokens.distinct.to_pylist()],
        np.uint64,
    )
    minhashes = np.zeros(len(texts), np.uint64)
    for text_idx, hashes in enumerate(
        np.split(word_hashes[tokens.ids], tokens.text_offsets[1:-1])
    ):
        for _ in range(min(_SHINGLE_WORDS, len(hashes)) - 1):
            hashes = hashes[:-1] * np.uint64(31) + hashes[1:]
        minhashes[text_idx] = hashes.min(initial=2**64 - 1)
    return pa.array(minhashes.view(np.int64))


def _count_candidate_terms(
    examples: DataFrame, max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return the candidate lexicon terms and their weighted counts by fold and label.

    A word counts once per text and is down-weighted in long texts, where the label says little about any one word.
    """
    cells = range(2 * _N_FOLDS)

    @releasing_memory
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_by_size(pc.binary_length(batch["text"])):
                tokens = _TokenizedTexts.of(batch["text"][rows])
                text_cells = batch["cell"][rows].to_numpy()
                token_text_ids = np.repeat(
                    np.arange(len(text_cells)), np.diff(tokens.text_offsets)
                )
                distinct_pairs = (
                    pa.array(token_text_ids << 32 | tokens.ids).unique().to_numpy()
                )
                text_ids = distinct_pairs >> 32
                word_ids = distinct_pairs & 0xFFFFFFFF
                weights = np.minimum(
                    _FIXED_POINT_SCALE,
                    _FIXED_POINT_SCALE
                    * _TEXT_WEIGHT
                    // np.bincount(text_ids)[text_ids],
                )
                keys, key_indices = np.unique(
                    text_cells[text_ids] << 32 | word_ids, return_inverse=True
                )
                counts = np.bincount(key_indices, weights).astype(np.int64)
                yield pa.record_batch(
                    {
                        "word": tokens.distinct.take(keys & 0xFFFFFFFF),
                        "cell": keys >> 32,
                        "n": counts,
                    }
                )

    word = F.col("word")
    stems = (
        F.when(F.length(word) >= length, word.substr(1, length))
        for length in (*_STEM_LENGTHS, 0)
    )
    counts = materialize(
        examples.select("text", (2 * F.col("fold") + F.col("toxic")).alias("cell"))
        .mapInArrow(count_words, "word STRING, cell BIGINT, n BIGINT")
        .groupBy(word)
        .agg(
            *(
                F.sum(F.when(F.col("cell") == cell, F.col("n")).otherwise(0)).alias(
                    f"n{cell}"
                )
                for cell in cells
            )
        )
        .withColumn(
            "term", F.explode(F.array(F.concat(word, F.lit(_WORD_END)), *stems))
        )
        .dropna(subset=["term"])
        .groupBy("term")
        .agg(*(F.sum(f"n{cell}").alias(f"n{cell}") for cell in cells))
    )
    clean, toxic = (
        sum(F.col(f"n{cell}") for cell in cells[label::2]) for label in (0, 1)
    )
    n_clean, n_toxic = (
        total or 0 for total in counts.agg(F.max(clean), F.max(toxic)).collect()[0]
    )
    eligible = (toxic > _FIXED_POINT_SCALE) & (
        toxic / (n_toxic + 1) > math.exp(_MIN_LOG_ODDS) * clean / (n_clean + 1)
    )
    table = (
        counts.where(eligible | (F.col("term") == ""))
        .orderBy(toxic.desc(), "term")
        .limit(max_terms + 1)
        .toArrow()
    )
    cell_counts = np.column_stack([table[f"n{cell}"].to_numpy() for cell in cells])
    return (
        table["term"].to_pylist(),
        cell_counts.reshape(-1, _N_FOLDS, 2) / _FIXED_POINT_SCALE,
    )


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. A small L2 penalty keeps them finite on separable data."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights, l2_penalty = np.zeros(2), 0.01
    for _ in range(100):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
