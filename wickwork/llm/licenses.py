"""Sentence-based license detection (German, Manabe and Inoue, 2010), using only column expressions.

Each text is split into sentences. Sentences containing a legal keyword are normalized and mapped to
catalog sentence names. Rules then match the sequence of names, so a license is reported only if its
sentences appear in order, and a mere mention of a license is not treated as a grant.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.corpus import sanitized_text, with_derived_columns
from wickwork.llm.license_catalog import PUBLIC_LICENSES, Catalog, Rule

UNKNOWN = "unknown"

_COMMENT_MARKER_PATTERN = (
    r"(?m)^[ \t]*+(?:(?:/\*++|\*++/?|//++|#++|;++|--++|%++|<!--)[ \t]*+)?|\r"
)
_STANDALONE_NOTICE_PATTERN = (
    r"(?im)^(?:spdx-license-identifier:|licen[cs]e:|copyright (?:\(c\)|©|\d{4})|©).*$"
)
# Notices may be line-wrapped, so a newline ends a sentence only before a typical sentence-opening word.
_SENTENCE_END_PATTERN = (
    r"""[.!?]["')]?\s++(?!\d++\.\d|\d++[ ,;])|(?<!(?i:identifier|licen[cs]e|free\ssoftware)):\s++|\n\s*\n"""
    r"|\n(?=(?:This|The|Licen[cs]ed|Released|Distributed|Permission|Redistributions?|All|Unless|You) )"
)
_LIST_NUMBER_PATTERN = r"^\W*+(?:\d{1,2}|[a-z])[.)]\s"


def scan_licenses(
    documents: DataFrame, catalog: Catalog = PUBLIC_LICENSES
) -> DataFrame:
    """Scan each full text and add the ``licenses`` it grants, in notice order, and its ``legal_sentences``.

    Each legal sentence is a ``name, text`` struct with normalized text. Sentences missing from the
    catalog are named ``unknown``, which flags the document for review. Sentences without a keyword are
    skipped, but an unknown legal sentence in the middle of a notice prevents its rule from matching.
    If several sentences or rules match, the first in the catalog is used. Licenses are deduplicated.

    Null or empty text yields two empty arrays. Rows are scanned independently with no length limit, so
    duplicate rows get the same result and empty input gives empty output. Existing columns are
    preserved, except that the two output columns are overwritten if present.
    """
    return with_derived_columns(
        documents,
        _extract_legal_sentences(sanitized_text(), catalog),
        lambda sentences: {
            "licenses": _match_license_rules(sentences["name"], catalog),
            "legal_sentences": sentences,
        },
    )


def _extract_legal_sentences(text: Column, catalog: Catalog) -> Column:
    def has_legal_keyword(fragment: Column) -> Column:
        first_letters = "".join(
            sorted({re.escape(keyword[0]) for keyword in catalog.keywords})
        )
        keyword_patterns = (
            r"\W+".join(map(re.escape, keyword.split())) for keyword in catalog.keywords
        )
        return fragment.rlike(
            f"(?i)(?=[{first_letters}])(?:{'|'.join(keyword_patterns)})"
        )

    def normalize_sentence(sentence: Column) -> Column:
        cleaned = F.regexp_replace(F.lower(sentence), _LIST_NUMBER_PATTERN, "")
        cleaned = F.regexp_replace(
            F.regexp_replace(cleaned, r"(?<=\d)\+", " or later"), "licenc", "licens"
        )
        return F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " "))

    def classify_sentence(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in catalog.sentences.items()
        )
        return F.struct(
            F.coalesce(*matches, F.lit(UNKNOWN)).alias("name"), sentence.alias("text")
        )

    plain_text = F.regexp_replace(
        F.regexp_replace(text, _COMMENT_MARKER_PATTERN, ""),
        _STANDALONE_NOTICE_PATTERN,
        "\n$0\n",
    )
    sentences = F.transform(
        F.filter(F.split(plain_text, _SENTENCE_END_PATTERN), has_legal_keyword),
        normalize_sentence,
    )
    return F.when(
        has_legal_keyword(text), F.transform(sentences, classify_sentence)
    ).otherwise(F.array())


def _match_license_rules(sentence_names: Column, catalog: Catalog) -> Column:
    """Find licenses by serializing the names as ``<a><b>`` and replacing matches with ``[license]``, rule by rule."""
    rules = F.array(
        *(
            F.array(F.lit(_rule_pattern(rule)), F.lit(f"[{rule.license}]"))
            for rule in catalog.rules
        )
    )
    serialized = F.concat(F.lit("<"), F.array_join(sentence_names, "><"), F.lit(">"))
    rewritten = F.aggregate(
        rules, serialized, lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1])
    )
    licenses = F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[([^\]]+)\]")))
    return F.when(
        F.exists(sentence_names, lambda name: name != UNKNOWN), licenses
    ).otherwise(F.array())


def _rule_pattern(rule: Rule) -> str:
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in rule.sentences
    )
