"""Known license sentences, and the rules that map sentence sequences to licenses.

Sentence patterns are regular expressions over normalized text: lowercased, with each run of
non-alphanumeric characters collapsed to one space, and with `SPELLING_NORMALIZATIONS` applied.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license's SPDX ID, family and ordered sentence IDs; 'name?' marks an optional sentence."""

    license: str
    family: str
    sentences: str


# Ordered from most to least restrictive.
FAMILIES = (
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
    "reserved",
)

# Sentences without any of these keywords are skipped. Every known sentence contains at least one.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "acknowledg",
    "under",
)

# Maps patterns for spelling and phrasing variants to their canonical form.
SPELLING_NORMALIZATIONS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    r"\b(?:released|distributed|published|provided|(?:made )?available) under\b": "licensed under",
    r"\bunder the terms (?:and conditions )?of\b": "under",
    r"\b(?:modify it under|subject to the terms of|spdx license identifier)\b": "licensed under",
    r"\b(?:not|never|no longer|t) licensed under\b": "license denied",
    r"\blicensed under (?:the|an?)\b": "licensed under",
    r"\b(?:gnu )?affero general public license\b": "agpl",
    r"\b(?:gnu )?(?:lesser|library) general public license\b": "lgpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\bmozilla public license\b": "mpl",
    r"\beclipse public license\b": "epl",
    r"\b(?:gnu )?([al]?gpl)(?: \1)?(?: as published by the free software foundation)?": "$1",
    r"(?:(?<=gpl)| (?:either )?)(?:version |ver |v ?)(?=\d)|(?<=gpl)(?=\d)": " ",
    r"\b(?:of the license )?or (?:at your option )?(?:any )?later(?: version)?": "or later",
    r"\bcreative commons\b": "cc",
    r"\bcc attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:s|atives|ative works)\b": "nd",
}

# Licenses that a single sentence can grant by name, as (name pattern, family). Order matters: a
# name must come before any shorter name that is a prefix of it.
_NAMED_LICENSES = {
    "MIT": ("(?:mit|expat)", "permissive"),
    "ISC": ("isc", "permissive"),
    "Zlib": ("zlib", "permissive"),
    "BSL-1.0": ("(?:boost software license|bsl 1 0)", "permissive"),
    "Apache-2.0": ("apache (?:software )?(?:license )?2", "permissive"),
    "Apache": ("apache", "permissive"),
    "BSD-3-Clause": ("(?:bsd 3 clause|(?:3 clause|new|modified) bsd)", "permissive"),
    "BSD-2-Clause": ("(?:bsd 2 clause|(?:2 clause|simplified) bsd)", "permissive"),
    "BSD": ("bsd", "permissive"),
    "MPL-2.0": ("mpl 2", "copyleft"),
    "EPL-2.0": ("epl 2", "copyleft"),
    "EPL-1.0": ("epl 1", "copyleft"),
    "CDDL": ("(?:cddl|common development and distribution license)", "copyleft"),
    "EUPL": ("(?:eupl|european union public license)", "copyleft"),
    "GFDL": ("(?:gfdl|gnu free documentation license)", "copyleft"),
    "ODbL-1.0": ("(?:odbl|open database license)", "copyleft"),
    **{
        f"{name}-{version}-{scope}": (
            f"{name.lower()} {version_pattern}{suffix}",
            "copyleft",
        )
        for name, version, version_pattern in [
            ("AGPL", "3.0", "3(?: 0)?"),
            ("LGPL", "3.0", "3(?: 0)?"),
            ("LGPL", "2.1", "2 1"),
            ("LGPL", "2.0", "2(?: 0)?"),
            ("GPL", "3.0", "3(?: 0)?"),
            ("GPL", "2.0", "2(?: 0)?"),
        ]
        for scope, suffix in [("or-later", " or later"), ("only", "")]
    },
    "AGPL": ("agpl", "copyleft"),
    "LGPL": ("lgpl", "copyleft"),
    "GPL": ("gpl", "copyleft"),
    **{
        f"CC-{terms}{version}": (
            f"cc {terms.lower().replace('-', ' ')}{version_pattern}",
            family,
        )
        for terms, family in [
            ("BY-NC-SA", "non-commercial"),
            ("BY-NC-ND", "non-commercial"),
            ("BY-NC", "non-commercial"),
            ("BY-ND", "no-derivatives"),
            ("BY-SA", "copyleft"),
            ("BY", "permissive"),
        ]
        for version, version_pattern in [("-4.0", " 4 0"), ("-3.0", " 3 0"), ("", "")]
    },
    "CC0-1.0": ("(?:cc )?(?:cc0|zero)", "public-domain"),
    "Unlicense": ("unlicense", "public-domain"),
}

# Sentences from well-known license texts and notices. `.{1,120}?` matches the copyright holder.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": (
        "the above copyright notice and this permission notice (?:including the next paragraph )?"
        "shall be included in all copies"
    ),
    "mit-warranty": "the software is provided as is without warranty of any kind",
    "no-liability": "in no event shall .{1,120}? be liable for any",
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification "
        "are permitted"
    ),
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": (
        "all advertising materials mentioning features or use of this software "
        "must display the following acknowledgment"
    ),
    "bsd-endorsement": (
        "be used to endorse or promote products derived from this software "
        "without specific prior written permission"
    ),
    "bsd-warranty": "provided by .{1,120}? as is and any express(?:ed)? or implied warranties",
    "isc-grant": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose "
        "with or without fee is hereby granted"
    ),
    "isc-notice": "the above copyright notice and this permission notice appear in all copies",
    "zlib-warranty": "this software is provided as is without any express or implied warranty",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "apache-title": "apache license 2 0 january 2004",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-warranty": "distributed on an as is basis without warranties or conditions of any kind",
    "apache-see": "see the license for the specific language governing permissions",
    "gpl-2-title": "gpl 2 june 1991",
    "gpl-3-title": "gpl 3 29 june 2007",
    "lgpl-2.1-title": "lgpl 2 1 february 1999",
    "lgpl-3-title": "lgpl 3 29 june 2007",
    "agpl-3-title": "agpl 3 19 november 2007",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "gnu-warranty": "distributed in the hope that it will be useful but without any warranty",
    "gnu-copy": "you should have received a copy of the [al]?gpl",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "public-domain": r"(?<!\bnot )(?:dedicated to|released into|placed in) the public domain",
    "all-rights-reserved": "all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
    **{
        f"names-{license_id}": f"licensed under {pattern}"
        for license_id, (pattern, _) in _NAMED_LICENSES.items()
    },
}

_COPYRIGHT_PREFIX = "copyright? all-rights-reserved?"
_BSD_START = f"{_COPYRIGHT_PREFIX} bsd-grant bsd-source bsd-binary"

# Rules consume sentences in order, so a longer rule must come before any rule it contains.
RULES = [
    LicenseRule("MIT", "permissive", f"{_COPYRIGHT_PREFIX} mit-grant mit-notice"),
    LicenseRule("MIT-0", "permissive", f"{_COPYRIGHT_PREFIX} mit-grant mit-warranty"),
    LicenseRule("BSD-4-Clause", "permissive", f"{_BSD_START} bsd-advertising"),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_START} bsd-endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_START} bsd-warranty"),
    LicenseRule("ISC", "permissive", f"{_COPYRIGHT_PREFIX} isc-grant isc-notice"),
    LicenseRule("0BSD", "permissive", f"{_COPYRIGHT_PREFIX} isc-grant"),
    LicenseRule(
        "Zlib", "permissive", f"{_COPYRIGHT_PREFIX} zlib-warranty unknown? zlib-grant"
    ),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        f"{_COPYRIGHT_PREFIX} names-Apache-2.0 apache-compliance",
    ),
    LicenseRule("Apache-2.0", "permissive", "apache-title"),
    LicenseRule("GPL-2.0-only", "copyleft", "gpl-2-title copyright? gnu-verbatim"),
    LicenseRule("GPL-3.0-only", "copyleft", "gpl-3-title copyright? gnu-verbatim"),
    LicenseRule("LGPL-2.1-only", "copyleft", "lgpl-2.1-title copyright? gnu-verbatim"),
    LicenseRule("LGPL-3.0-only", "copyleft", "lgpl-3-title copyright? gnu-verbatim"),
    LicenseRule("AGPL-3.0-only", "copyleft", "agpl-3-title copyright? gnu-verbatim"),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant"),
    *(
        LicenseRule(license_id, family, f"names-{license_id}")
        for license_id, (_, family) in _NAMED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-public-domain", "public-domain", "public-domain"),
    LicenseRule("LicenseRef-all-rights-reserved", "reserved", "all-rights-reserved"),
]
