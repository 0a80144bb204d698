"""License detection tests. The copyright holders are fictional."""

import textwrap

from canvass.llm import jobs
from canvass.llm.license_catalogue import RULES, SENTENCE_PATTERNS, LicenseRule
from canvass.llm.licenses import UNKNOWN, find_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.folders import read_rows
from tests.support.plans import get_query_plan

COPYRIGHT_NOTICE = "Copyright (c) 2019 Example, Inc. and others. All rights reserved."
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
MIT_WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD_PREAMBLE = (
    f"{COPYRIGHT_NOTICE} Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met:"
)
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ADVERTISING_CLAUSE = (
    "3. All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: made by Example."
)
BSD_ENDORSEMENT_CLAUSE = (
    "4. No names may be used to endorse or promote products derived from this software without "
    "specific prior written permission."
)
BSD_WARRANTY = (
    "IT IS PROVIDED BY EXAMPLE ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES GO."
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted"
)
GNU_TEXT = (
    "GNU {}GENERAL PUBLIC LICENSE\n Version {}\n\n Copyright (C) 2007 Free Software Foundation\n"
    " Everyone is permitted to copy and distribute verbatim copies\n of this license document."
)

CASES = {
    f"{COPYRIGHT_NOTICE} {MIT_GRANT} {MIT_NOTICE} {MIT_WARRANTY}": ["MIT"],
    f"{MIT_GRANT} {MIT_WARRANTY}": ["MIT-0"],
    f"{MIT_NOTICE} {MIT_GRANT}": [],
    f"{MIT_GRANT} This license ends if you sell it. {MIT_NOTICE}": [],
    f"{BSD_PREAMBLE} {BSD_SOURCE_CLAUSE} {BSD_BINARY_CLAUSE} {BSD_WARRANTY}": [
        "BSD-2-Clause"
    ],
    f"{BSD_PREAMBLE} {BSD_SOURCE_CLAUSE} {BSD_BINARY_CLAUSE} {BSD_ENDORSEMENT_CLAUSE} {BSD_WARRANTY}": [
        "BSD-3-Clause"
    ],
    f"{BSD_PREAMBLE} {BSD_SOURCE_CLAUSE} {BSD_BINARY_CLAUSE} {BSD_ADVERTISING_CLAUSE} {BSD_ENDORSEMENT_CLAUSE}": [
        "BSD-4-Clause"
    ],
    f"{BSD_PREAMBLE} {BSD_BINARY_CLAUSE} {BSD_SOURCE_CLAUSE} {BSD_WARRANTY}": [
        "LicenseRef-all-rights-reserved"
    ],
    f"{ISC_GRANT}.": ["0BSD"],
    f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in "
    "all copies.": ["ISC"],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License.": ["Apache-2.0"],
    "You can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version.": ["GPL-2.0-or-later"],
    "Distributed under the GNU Lesser General Public Licence (LGPL), v2.1.": [
        "LGPL-2.1-only"
    ],
    "Available under GPLv3 or later": ["GPL-3.0-or-later"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0-only"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": [
        "CC-BY-NC-SA-4.0"
    ],
    "Released under CC0. The maps are licensed under CC BY-SA 3.0!": [
        "CC-BY-SA-3.0",
        "CC0-1.0",
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "This is not licensed under the MIT License. It isn't released under the GPL.": [],
    "She studied at MIT, and lost her driving licence under a bridge.": [],
}


def collect_licenses(spark, texts, **options):
    result = find_licenses(make_documents(spark, enumerate(texts)), **options)
    licenses_by_id = dict(to_sorted_tuples(result.select("doc_id", "licenses")))
    return [licenses_by_id[doc_id] for doc_id in range(len(texts))]


def test_detects_licenses_by_sentence_sequence_regardless_of_formatting(spark):
    assert dict(zip(CASES, collect_licenses(spark, list(CASES)))) == CASES
    comments = [
        textwrap.indent(textwrap.fill(text.upper(), 30), " * ") for text in CASES
    ]
    assert dict(zip(CASES, collect_licenses(spark, comments))) == CASES


def test_detects_full_license_texts_by_heading(spark):
    texts = [
        GNU_TEXT.format("", "3, 29 June 2007"),
        GNU_TEXT.format("LESSER ", "2.1, February 1999"),
    ]
    assert collect_licenses(spark, texts) == [["GPL-3.0-only"], ["LGPL-2.1-only"]]


def test_reports_evidence_and_most_restrictive_family(spark):
    text = "Released under the MIT License. Ask for permission first.\nLicensed under CC BY-NC 4.0"
    evidence = ["names-MIT", UNKNOWN, "names-CC-BY-NC-4.0"]
    expected = [(1, ["CC-BY-NC-4.0", "MIT"], "non-commercial", evidence, 1)]
    assert (
        to_sorted_tuples(find_licenses(make_documents(spark, [(1, text)]))) == expected
    )


def test_supports_custom_catalogue(spark):
    catalogue = {
        "sentences": {"staff": "for staff only", "print": "staff may print it"},
        "rules": [LicenseRule("House-1", "internal", "staff print")],
        "cues": ["staff"],
    }
    texts = [
        "For staff only. Staff may print it.",
        "Staff may print it. For staff only.",
    ]
    assert collect_licenses(spark, texts, **catalogue) == [["House-1"], []]


def test_rules_reference_only_defined_sentence_patterns():
    referenced = {name.rstrip("?") for rule in RULES for name in rule.sentences.split()}
    assert referenced <= {*SENTENCE_PATTERNS, UNKNOWN}


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, sample_dir):
    notices = {
        "apache license, version 2.0": "Apache-2.0",
        "cc by-nc 4.0": "CC-BY-NC-4.0",
        "gnu general public license, version 3": "GPL-3.0-only",
        "all rights reserved": "LicenseRef-all-rights-reserved",
        "under the mit license": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            [name for notice, name in notices.items() if notice in row["text"].lower()],
        )
        for row in read_rows(sample_dir, "documents")
    ]
    result = jobs.license_scan(spark, sample_dir)
    assert_same_rows(result.select("doc_id", "licenses"), expected)
    assert not any(
        node in get_query_plan(result) for node in ("Python", "Arrow", "Exchange")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (None, LONG_TEXT + " released under the MIT license")]
    )
    expected = [(doc_id, [], None, [], 0) for doc_id, _ in EDGE_CASE_ROWS]
    expected.append((None, ["MIT"], "permissive", ["names-MIT"], 0))
    assert_same_rows(find_licenses(docs), expected)
    assert to_sorted_tuples(find_licenses(make_documents(spark, []))) == []
