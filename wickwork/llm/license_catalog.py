"""Sentence patterns for common public licence notices, and rules that map sentence sequences to licences.

Patterns are regular expressions over a whole normalised sentence: lower case, words separated by one
space, no punctuation, and "license" in its American spelling. For example, ``Version 2.0`` becomes ``version 2 0``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Rule(NamedTuple):
    """A licence and the consecutive sentences that identify it. A sentence name ending in ``?`` is optional."""

    license: str
    sentences: tuple[str, ...]


@dataclass(frozen=True)
class Catalog:
    """Sentence patterns by name, and rules in priority order.

    Only sentences containing one of the ``keywords`` are checked, so every match of a pattern must contain one.
    """

    keywords: tuple[str, ...]
    sentences: Mapping[str, str]
    rules: tuple[Rule, ...]


# Substrings that mark a sentence as legal text.
_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "liable",
    "redistribut",
    "public domain",
    "acknowledg",
    "creative commons",
    "creativecommons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

_GRANT_PREFIX = (
    r"(?:(?:(?!not |never |nor |[a-z]+n t )[^ ]+ ){0,24}?"
    r"(?:(?:licensed|released|distributed|published|available|provided|shared) under|subject to|governed by) "
    r"(?:the terms (?:and conditions )?of )?(?:the |a |an )?|(?:spdx )?license (?:identifier )?)"
)
_GRANT_SUFFIX = r"(?: (?:international|unported|universal|generic|public|license|only|the))*(?: (?:see|that can be) .*)?"
_OR_LATER = r"(?: of the license)?(?: license)? or (?:at your option )?(?:any )?later(?: version)?"
_SUBJECT_PATTERN = r"[^ ]+(?: [^ ]+){0,4}"
_ANY_GPL = r"gnu (?:lesser |library |affero )?general public license"
_BY_FSF = r"as published by the free software foundation"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf" ?(?:version |v ?)?{major}" + (
        r"(?: 0)?" if minor == "0" else f" {minor}"
    )


# GNU licence families: identifier, name pattern and versions.
_GNU_FAMILIES = (
    ("GPL", r"(?:gnu )?(?:general public license(?: gpl)?|gpl)", ("2.0", "3.0")),
    (
        "LGPL",
        r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    ("AGPL", r"(?:gnu )?(?:affero general public license(?: agpl)?|agpl)", ("3.0",)),
)
# Creative Commons licence elements, combinations and versions.
_CC_ELEMENTS = {
    "CC": "(?:cc|creative commons)",
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Licence name patterns for one-sentence notices, keyed by SPDX identifier.
_LICENSE_NAME_PATTERNS = {
    "MIT": r"(?:mit|expat)(?: style)?",
    "ISC": r"isc",
    "Apache-2.0": rf"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "MPL-2.0": rf"(?:mozilla public license|mpl){_version_pattern('2.0')}",
    "EPL-2.0": rf"(?:eclipse public license|epl){_version_pattern('2.0')}",
    "BSL-1.0": rf"(?:boost software license|bsl){_version_pattern('1.0')}",
    "Zlib": r"zlib",
    "Unlicense": r"unlicense",
    "CC0-1.0": rf"(?:(?:creative commons )?cc0|creative commons zero)(?:{_version_pattern('1.0')})?",
    "GFDL-1.3-only": rf"(?:gnu free documentation license|gfdl){_version_pattern('1.3')}",
    **{
        f"{family}-{version}-{scope}": name_pattern + _version_pattern(version) + suffix
        for family, name_pattern, versions in _GNU_FAMILIES
        for version in versions
        for scope, suffix in (("or-later", _OR_LATER), ("only", ""))
    },
    **{
        f"CC-{kind}-{version}": " ".join(
            map(_CC_ELEMENTS.get, ["CC", *kind.split("-")])
        )
        + _version_pattern(version)
        for kind in _CC_KINDS
        for version in _CC_VERSIONS
    },
}

# The first sentence of the notice that the GNU licences recommend.
_GNU_GRANTS = {
    f"{family}-{version}-{scope}": (
        rf"{_SUBJECT_PATTERN} is free software you can redistribute it and or modify it under the terms of the {name_pattern}"
        rf"(?: {_BY_FSF})?(?: either)?{_version_pattern(version)}{suffix}(?: {_BY_FSF})?"
    )
    for family, name_pattern, versions in _GNU_FAMILIES
    for version in versions
    for scope, suffix in (("or-later", _OR_LATER), ("only", "(?: of the license)?"))
}

# Sentence patterns for longer notices and licence texts.
_SENTENCE_PATTERNS = {
    "all_rights_reserved": r"(?:(?:copyright|c|[0-9]{4}) .*)?all rights reserved",
    "copyright": r"copyright (?:c |[0-9]{4}).*",
    "mit_grant": (
        r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        r"documentation files the software to deal in the software without restriction .* subject to the following "
        r"conditions"
    ),
    "mit_notice": (
        r"the above copyright notice and this permission notice (?:including the next paragraph )?shall be included "
        r"in all copies or substantial portions of the software"
    ),
    "mit_as_is": r"the software is provided as is without warranty of any kind express or implied.*",
    "no_liability": r"in no event (?:shall|will) .* be (?:held )?liable for any .*",
    "isc_grant": (
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is "
        r"hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc_as_is": r"the software is provided as is and .* disclaims? all warranties with regard to this software.*",
    "bsd_grant": (
        r"redistribution and use in source and binary forms with or without modification are permitted provided that "
        r"the following conditions are met"
    ),
    "bsd_source": (
        r"redistributions of source code must retain the above copyright notice this list of conditions and the "
        r"following disclaimer"
    ),
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice this list of .*",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must .*acknowledg.*",
    "bsd_endorsement": (
        r"(?:neither )?the names? of .* be used to endorse or promote products derived from this software without "
        r"specific prior written permission"
    ),
    "bsd_as_is": r"this software is provided by .* as is and any express(?:ed)? or implied warranties .* disclaimed",
    "apache_grant": (
        r"licensed under the apache license version 2 0 the license you may not use (?:this|these) [a-z]+ except in "
        r"compliance with the license"
    ),
    "apache_copy": r"you may obtain a copy of the license at.*",
    "apache_address": r"https? www apache org licenses license 2 0",
    "apache_as_is": r"unless required by applicable law or agreed to in writing software .* the license .*",
    "apache_see": r"see the license for the specific language governing permissions and limitations under the license",
    "gnu_as_is": rf"{_SUBJECT_PATTERN} is distributed in the hope that it will be useful but without any warranty.*",
    "gnu_see": rf"see the {_ANY_GPL} for more details",
    "gnu_copy": rf"you should have received a copy of the {_ANY_GPL} along with .*",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "public_domain": (
        rf"{_SUBJECT_PATTERN} (?:is|has been) (?:hereby )?(?:(?:placed|released|dedicated) )?(?:in|into|to) the public domain"
    ),
    **{f"gnu_grant:{spdx_id}": pattern for spdx_id, pattern in _GNU_GRANTS.items()},
    **{
        f"notice:{spdx_id}": _GRANT_PREFIX + pattern + _GRANT_SUFFIX
        for spdx_id, pattern in _LICENSE_NAME_PATTERNS.items()
    },
}

_BSD_START = ("bsd_grant", "bsd_source", "bsd_binary")
_BSD_END = ("bsd_as_is", "no_liability?")

# Longer rules come first because each sentence can be consumed by only one rule.
_RULES = (
    Rule(
        "BSD-4-Clause",
        (
            "all_rights_reserved?",
            *_BSD_START,
            "bsd_advertising",
            "bsd_endorsement",
            *_BSD_END,
        ),
    ),
    Rule(
        "BSD-3-Clause",
        ("all_rights_reserved?", *_BSD_START, "bsd_endorsement", *_BSD_END),
    ),
    Rule("BSD-2-Clause", ("all_rights_reserved?", *_BSD_START, *_BSD_END)),
    Rule("MIT", ("mit_grant", "mit_notice", "mit_as_is?", "no_liability?")),
    Rule("ISC", ("isc_grant", "isc_as_is?", "no_liability?")),
    Rule(
        "Apache-2.0",
        (
            "apache_grant",
            "apache_copy?",
            "apache_address?",
            "apache_as_is?",
            "apache_see?",
        ),
    ),
    Rule("Unlicense", ("unlicense_grant",)),
    *(
        Rule(spdx_id, (f"gnu_grant:{spdx_id}", "gnu_as_is?", "gnu_see?", "gnu_copy?"))
        for spdx_id in _GNU_GRANTS
    ),
    *(Rule(spdx_id, (f"notice:{spdx_id}",)) for spdx_id in _LICENSE_NAME_PATTERNS),
    Rule("LicenseRef-public-domain", ("public_domain",)),
    Rule("LicenseRef-all-rights-reserved", ("all_rights_reserved",)),
)

PUBLIC_LICENSES = Catalog(_KEYWORDS, _SENTENCE_PATTERNS, _RULES)
