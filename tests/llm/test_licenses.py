"""Test that license notices are detected regardless of formatting, and only when their sentences are in order."""

from __future__ import annotations

import textwrap

import pytest

from tests.builders import collect_dicts
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    with_clashing_columns,
)
from wickwork.llm.license_catalog import Catalog, Rule
from wickwork.llm.licenses import scan_licenses

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"
# Public license text, partly abridged, with fictitious copyright holders. None of it applies to this file.
BSD = [
    "Copyright (c) 2001 Example Ltd.\nAll rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING THE '
    "IMPLIED WARRANTIES OF MERCHANTABILITY, ARE DISCLAIMED.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use and copy it, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software.",
]
LGPL = (
    "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
    "option) any later version. See the GNU Lesser General Public License for more details."
)


def format_as_comment(paragraphs, prefix):
    return f"\r\n{prefix}\r\n".join(
        textwrap.indent(textwrap.fill(paragraph, 60), f"{prefix} ")
        for paragraph in paragraphs
    )


CASES = {
    "Released under the MIT License.": ["MIT"],
    "Some | menu | items |\nLicensed under the Apache License, Version 2.0.\nMore prose": [
        "Apache-2.0"
    ],
    "word " * 80
    + "\nThis work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Prose. LICENCED UNDER CC BY-NC 4.0. All rights reserved.": [
        "CC-BY-NC-4.0",
        ALL_RIGHTS_RESERVED,
    ],
    "Text is available under a Creative Commons Attribution-ShareAlike 3.0 Unported License": [
        "CC-BY-SA-3.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. More.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: GPL-2.0+\nint main() {}": ["GPL-2.0-or-later"],
    "name: thing\nLicense: BSD-3-Clause\nsize: 3": ["BSD-3-Clause"],
    "© 2020 Example Ltd, all rights reserved": [ALL_RIGHTS_RESERVED],
    "Released under the MIT License. Released under the MIT License.": ["MIT"],
    " ".join(MIT): ["MIT"],
    format_as_comment(MIT, "#"): ["MIT"],
    format_as_comment([LGPL], "//"): ["LGPL-2.1-or-later"],
    format_as_comment(BSD, " *"): ["BSD-3-Clause"],
    "\n".join(BSD[:4] + BSD[5:]): ["BSD-2-Clause"],
    "\n".join([*BSD[1:4], "No licence is given for use on Sundays.", BSD[5]]): [],
    " ".join(reversed(MIT)): [],
    MIT[0]: [],
    "This is not released under the MIT License.": [],
    "We compared the MIT License with the Apache License, Version 2.0.": [],
    "Nothing legal here.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row["text"]: row
        for row in collect_dicts(
            scan_licenses(make_documents_df(spark, enumerate(CASES)))
        )
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_expected_licenses(scanned, text):
    assert scanned[text]["licenses"] == CASES[text], scanned[text]["legal_sentences"]


def test_labels_sentences_when_no_rule_matches(scanned):
    reversed_sentences = scanned[" ".join(reversed(MIT))]["legal_sentences"]
    assert [sentence["name"] for sentence in reversed_sentences] == [
        "mit_notice",
        "mit_grant",
    ]
    unknown_sentence = {
        "name": "unknown",
        "text": "this is not released under the mit license",
    }
    assert scanned["This is not released under the MIT License."][
        "legal_sentences"
    ] == [unknown_sentence]


def test_breaks_sentence_and_rule_ties_by_catalog_order(spark):
    rules = (
        Rule("Both", ("a", "b")),
        Rule("Twin", ("a", "b")),
        Rule("One", ("b?", "a")),
    )
    catalog = Catalog(
        ("term",), {"a": "term a", "also_a": "term a", "b": "term b"}, rules
    )
    result_df = scan_licenses(
        make_documents_df(spark, [(1, "Term B. Term A. Aside. Term B. Term A.")]),
        catalog,
    )
    assert collect_dicts(result_df)[0]["licenses"] == ["Both", "One"]


def test_handles_edge_case_rows_and_long_texts(spark):
    notice = "Released under the MIT License."
    texts = [
        None,
        "",
        notice,
        notice,
        "Filler text. " * 100_000 + notice,
        "license " * 100_000,
    ]
    texts.append(" \n" * 50_000 + notice)
    df = with_clashing_columns(
        make_documents_df(spark, enumerate(texts)), "licenses", "legal_sentences"
    )
    result = collect_dicts(scan_licenses(df), "doc_id")
    assert [row["licenses"] for row in result] == [
        [],
        [],
        ["MIT"],
        ["MIT"],
        ["MIT"],
        [],
        ["MIT"],
    ]
    assert preserves_extra_columns(result)


def test_empty_input(spark):
    assert collect_dicts(scan_licenses(make_documents_df(spark, []))) == []
