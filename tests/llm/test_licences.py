"""Test licence detection on notices as they appear in files. The copyright holders are fictional."""

import re

import pytest

from ampyard.llm.licence_rules import RULES, SENTENCE_PATTERNS
from ampyard.llm.licences import scan_licences
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

BSD = [
    " * Copyright (c) 2001 A. Nobody. All rights reserved.\n *",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted:",
    " * 1. Redistributions of source code must retain the above copyright notice.",
    " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.",
    " * 3. The name of the author may not be used to endorse or promote products\n"
    " *    derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GNU = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU {}General Public License as published by the Free Software Foundation; either version {} of the License,
# or (at your option) any later version."""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"
ZLIB = """Permission is granted to anyone to use this software for any purpose, subject to these restrictions:

1. The origin of this software must not be misrepresented."""
CASES = [
    ("\n".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD[:4]), ["BSD-2-Clause"], "permissive"),
    ("\n".join([BSD[3], BSD[2], BSD[1]]), [], "unclear"),
    (
        "\n".join([*BSD[1:3], "Commercial distribution is forbidden.", BSD[3]]),
        [],
        "unclear",
    ),
    ("\n\n".join(MIT), ["MIT"], "permissive"),
    (" ".join(MIT[::2]), ["MIT-0"], "permissive"),
    (f"{ISC} is hereby granted, {ISC_CONDITION}. {MIT[2]}", ["ISC"], "permissive"),
    (f"{ISC} is hereby granted. {MIT[2]}", ["0BSD"], "permissive"),
    (ZLIB, ["Zlib"], "permissive"),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"], "permissive"),
    ("License GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    (
        "Use it under the terms of version 2 of the GNU General Public License.",
        ["GPL-2.0"],
        "copyleft",
    ),
    ("This plugin is released under the GNU GPL.", ["GPL"], "copyleft"),
    ("It is under the GNU Lesser General Public License.", ["LGPL"], "weak_copyleft"),
    (
        "Text under the GNU Free Documentation License, Version 1.3.",
        ["GFDL-1.3"],
        "copyleft",
    ),
    (
        "Made available under the terms of the Eclipse Public License v1.0.",
        ["EPL-1.0"],
        "weak_copyleft",
    ),
    (
        "The software needs Python 3.8 or later. Under it, sales rose by 4.0 percent.",
        [],
        "none",
    ),
    (GNU.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "This work is licenced under the GNU General Public Licence, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"], "permissive"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"], "non_commercial"),
    ("Photo: CC BY 3.0", ["CC-BY-3.0"], "permissive"),
    (
        "Code under the MIT License. Data under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    ("© 2020 Nobody Ltd. ALL RIGHTS RESERVED", ["All-Rights-Reserved"], "reserved"),
    (
        "It is not licensed under the MIT License, but under the GPL v3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("They got a driving licence at MIT, right under the dome.", [], "none"),
    (
        f"{generate_text(0, 30_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)}.\n{case[0]}\n{generate_text(doc_id, 20)}",
        )
        for doc_id, case in enumerate(CASES)
    ]
    return scan_licences(documents(spark, rows + make_edge_case_rows())).collect()


@pytest.mark.parametrize("key", range(len(CASES)))
def test_reports_licences_and_most_restrictive_category(found, key):
    assert [(row.licences, row.category) for row in found if row.doc_id == key] == [
        CASES[key][1:]
    ]


def test_sentence_ids_are_in_document_order(found):
    assert next(row.sentence_ids for row in found if row.doc_id == 4) == [
        "MIT_GRANT",
        "MIT_NOTICE",
        "AS_IS",
    ]


def test_edge_case_rows_have_no_licence(spark, found):
    edge_case_results = [
        row[1:] for row in found if row.doc_id is None or row.doc_id >= 900
    ]
    assert (
        edge_case_results == [([], "none", [])] * len(make_edge_case_rows())
        and scan_licences(documents(spark, [])).isEmpty()
    )


def test_rules_use_only_known_sentences():
    assert {
        name for rule in RULES for name in rule.sentences.split()
    } <= SENTENCE_PATTERNS.keys()


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    scan_licences(
        spark.range(3).selectExpr("id as doc_id", "string(id) as text")
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
