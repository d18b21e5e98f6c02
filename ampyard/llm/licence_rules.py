"""Sentence patterns for licences and notices, and the rules that map sentence sequences to licences.

Patterns are regular expressions matched against a normalised sentence: lower case, American spelling of
"license", and only words, version numbers and single spaces.
"""

import re
from typing import NamedTuple

# Prefilter: every known sentence contains one of these when lowercased; other texts and sentences are skipped.
LICENCE_KEYWORDS = (
    "licen",
    "right",
    "©",
    "permi",
    "warrant",
    "distribut",
    "under",
    "domain",
    "commons",
    "liable",
    "advertising",
    "software",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "bsd",
)

_UNDER = (
    r"(?:under|license|license identifier|governed by|subject to)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: ?v| version)? ?"
_COMMONS = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r"(?:nc|non ?commercial)"
_SHARE_ALIKE = r"(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w*)"
_GPL = r"(?:gnu general public|gpl)"
_LGPL = r"(?:(?:lesser|library) general public|lgpl)"
_AGPL = r"(?:affero general public|agpl)"


def _versioned_pattern(name_pattern: str, version: str) -> str:
    """Build a regex for a licence name and version in either order; a trailing ".0" is optional."""
    version_pattern = re.escape(version).replace(r"\.0", r"(?:\.0)?")
    return rf"(?:{name_pattern}){_VERSION}{version_pattern}|version {version_pattern} of the(?: gnu)? (?:{name_pattern})"


def _unversioned_pattern(name_pattern: str) -> str:
    return rf"{_UNDER}(?: gnu)? {name_pattern}(?!{_VERSION}\d)"


# The pattern for each sentence id, taken from the licence texts and their standard notices.
SENTENCE_PATTERNS = {
    "COPYRIGHT": r"copyright(?: c| copyright)? \d{4}",
    "RIGHTS_RESERVED": r"all rights reserved",
    "MIT_NAME": rf"(?:{_UNDER}|(?:\d\.\d|clause) (?:or|and)) mit|mit licensed?",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"the above copyright notice and this permission notice shall be included",
    "ISC_NAME": rf"{_UNDER} isc|isc licensed?",
    "ISC_GRANT": r"permission to use copy modify and(?: or)? distribute this software "
    r"for any purpose with or without fee",
    "ISC_NOTICE": r"provided that the above copyright notice and this permission notice appear in all copies",
    "ZLIB_NAME": rf"{_UNDER} zlib|zlib licensed?",
    "ZLIB_GRANT": r"permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": r"the origin of this software must not be misrepresented",
    "BOOST_NAME": _versioned_pattern("boost software|bsl", "1.0"),
    "BSD_0_NAME": r"0bsd|zero clause bsd|bsd zero clause",
    "BSD_3_NAME": r"bsd 3 clause|(?:3 clause|new|revised|modified) bsd",
    "BSD_2_NAME": r"bsd 2 clause|(?:2 clause|simplified) bsd",
    "BSD_GRANT": r"redistribution and use in source and binary forms",
    "BSD_SOURCE": r"redistributions of source code must retain",
    "BSD_BINARY": r"redistributions in binary form must reproduce",
    "BSD_ADVERTISING": r"all advertising materials mentioning features",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software",
    "APACHE_2_NAME": _versioned_pattern("apache(?: software)?", "2.0"),
    "APACHE_COMPLIANCE": r"you may not use this file except in compliance with the license",
    "APACHE_COPY": r"you may obtain a copy of the license at",
    "APACHE_SEE": r"see the license for the specific language governing permissions",
    "MPL_2_NAME": _versioned_pattern("mozilla public|mpl", "2.0"),
    "MPL_1_NAME": _versioned_pattern("mozilla public|mpl", "1.1"),
    "EPL_2_NAME": _versioned_pattern("eclipse public|epl", "2.0"),
    "EPL_1_NAME": _versioned_pattern("eclipse public|epl", "1.0"),
    "CDDL_NAME": _versioned_pattern("common development and distribution|cddl", "1.0"),
    "EUPL_NAME": _versioned_pattern("european union public|eupl", "1.2"),
    "ODBL_NAME": r"open database license|odbl",
    "GNU_GRANT": r"is free software you can redistribute it and or modify it",
    "AGPL_3_NAME": _versioned_pattern(_AGPL, "3.0"),
    "AGPL_NAME": _unversioned_pattern(_AGPL),
    "LGPL_3_NAME": _versioned_pattern(_LGPL, "3.0"),
    "LGPL_2_1_NAME": _versioned_pattern(_LGPL, "2.1"),
    "LGPL_2_NAME": _versioned_pattern(_LGPL, "2.0"),
    "LGPL_NAME": _unversioned_pattern(_LGPL),
    "GPL_3_NAME": _versioned_pattern(_GPL, "3.0"),
    "GPL_2_NAME": _versioned_pattern(_GPL, "2.0"),
    "GPL_NAME": _unversioned_pattern(_GPL),
    "GFDL_NAME": _versioned_pattern("free documentation|gfdl", "1.3"),
    "OR_LATER": r"or(?: at your option)? any later version|or later",
    "GNU_NO_WARRANTY": r"is distributed in the hope that it will be useful",
    "GNU_COPY": r"you should have received a copy of the gnu"
    r"|see the gnu(?: \w+)? general public license for more",
    "CC_BY_NC_SA_NAME": rf"{_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "CC_BY_NC_ND_NAME": rf"{_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "CC_BY_NC_NAME": rf"{_COMMONS} {_NON_COMMERCIAL}(?! (?:{_SHARE_ALIKE}|{_NO_DERIVATIVES}) )",
    "CC_BY_SA_NAME": rf"{_COMMONS} {_SHARE_ALIKE}",
    "CC_BY_ND_NAME": rf"{_COMMONS} {_NO_DERIVATIVES}",
    "CC_BY_NAME": rf"{_COMMONS}(?! (?:{_NON_COMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES}) )",
    "CC_VERSION_4": r"(?:by|nc|sa|nd|attribution|\w*commercial|\w*alike|\w*deriv\w*) 4\.0",
    "CC_VERSION_3": r"(?:by|nc|sa|nd|attribution|\w*commercial|\w*alike|\w*deriv\w*) 3\.0",
    "CC0_NAME": r"cc0|creative commons zero",
    "UNLICENSE_GRANT": r"this is free and unencumbered software",
    "UNLICENSE_NAME": rf"{_UNDER} unlicense",
    "PUBLIC_DOMAIN": r"(?:released into|dedicated to|placed in|is in) the public domain",
    "AS_IS": r"is provided(?: by [\w ]{1,60})? as is|is distributed on an as is basis",
    "NO_LIABILITY": r"in no event shall [\w ]{1,80} be liable",
}
# These only qualify the preceding sentence and have no meaning on their own.
QUALIFIERS = ("OR_LATER", "CC_VERSION_4", "CC_VERSION_3")

# Matches a negated clause, up to "but" or the end of the sentence, so it can be excluded from matching.
NEGATION_PATTERN = (
    r" (?:not|never|no longer|isn t)(?: be| been)? "
    r"(?:licensed|released|distributed|available|covered|under|in the public)\b.*?(?= but |$)"
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)


class LicenceRule(NamedTuple):
    """Matches a licence when the ids in `sentences` occur consecutively and in order."""

    licence: str
    category: str
    sentences: str


_GNU = {
    "AGPL-3.0": ("copyleft", "AGPL_3_NAME"),
    "GPL-3.0": ("copyleft", "GPL_3_NAME"),
    "GPL-2.0": ("copyleft", "GPL_2_NAME"),
    "LGPL-3.0": ("weak_copyleft", "LGPL_3_NAME"),
    "LGPL-2.1": ("weak_copyleft", "LGPL_2_1_NAME"),
    "LGPL-2.0": ("weak_copyleft", "LGPL_2_NAME"),
    "GFDL-1.3": ("copyleft", "GFDL_NAME"),
}
_CREATIVE_COMMONS = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-NC": "non_commercial",
    "CC-BY-NC-SA": "non_commercial",
    "CC-BY-NC-ND": "non_commercial",
}

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenceRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenceRule("BSD-3-Clause", "permissive", "BSD_3_NAME"),
    LicenceRule("BSD-2-Clause", "permissive", "BSD_2_NAME"),
    LicenceRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    LicenceRule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    LicenceRule("MIT", "permissive", "MIT_NAME"),
    LicenceRule("ISC", "permissive", "ISC_GRANT ISC_NOTICE"),
    LicenceRule("ISC", "permissive", "ISC_NAME"),
    LicenceRule("0BSD", "permissive", "ISC_GRANT AS_IS"),
    LicenceRule("0BSD", "permissive", "BSD_0_NAME"),
    LicenceRule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN"),
    LicenceRule("Zlib", "permissive", "ZLIB_NAME"),
    LicenceRule("BSL-1.0", "permissive", "BOOST_NAME"),
    LicenceRule("Apache-2.0", "permissive", "APACHE_2_NAME"),
    LicenceRule("MPL-2.0", "weak_copyleft", "MPL_2_NAME"),
    LicenceRule("MPL-1.1", "weak_copyleft", "MPL_1_NAME"),
    LicenceRule("EPL-2.0", "weak_copyleft", "EPL_2_NAME"),
    LicenceRule("EPL-1.0", "weak_copyleft", "EPL_1_NAME"),
    LicenceRule("CDDL-1.0", "weak_copyleft", "CDDL_NAME"),
    LicenceRule("EUPL-1.2", "copyleft", "EUPL_NAME"),
    LicenceRule("ODbL-1.0", "copyleft", "ODBL_NAME"),
    LicenceRule("AGPL", "copyleft", "AGPL_NAME"),
    LicenceRule("GPL", "copyleft", "GPL_NAME"),
    LicenceRule("LGPL", "weak_copyleft", "LGPL_NAME"),
    *(
        LicenceRule(name + suffix, category, sentence + qualifier)
        for name, (category, sentence) in _GNU.items()
        for suffix, qualifier in (("-or-later", " OR_LATER"), ("", ""))
    ),
    *(
        LicenceRule(
            name + suffix, category, f"{name.replace('-', '_')}_NAME{qualifier}"
        )
        for name, category in _CREATIVE_COMMONS.items()
        for suffix, qualifier in (
            ("-4.0", " CC_VERSION_4"),
            ("-3.0", " CC_VERSION_3"),
            ("", ""),
        )
    ),
    LicenceRule("CC0-1.0", "public_domain", "CC0_NAME"),
    LicenceRule("Unlicense", "public_domain", "UNLICENSE_GRANT PUBLIC_DOMAIN"),
    LicenceRule("Unlicense", "public_domain", "UNLICENSE_NAME"),
    LicenceRule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
)
