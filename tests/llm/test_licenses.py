from __future__ import annotations

from loglens.llm.license_texts import FULL_TEXTS, long_texts
from loglens.llm.licenses import find_licenses


def test_texts_and_notices(spark):
    mit = FULL_TEXTS["MIT"]
    rows = [
        (1, "Copyright (c) 2021 Some One\n\n" + mit.replace("sublicense", "sub-license").upper()),
        (2, "Intro.\n# This file is released under the MIT licence!\nSPDX-License-Identifier: Apache-2.0\nEnd."),
        (3, mit + " And one more condition."),
        (4, None),
        (5, "(c) 2021 Some One"),
        (6, "We licensed under the MIT License a thing"),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, digest string")
    got = {r.doc_id: (r.whole_license, r.licenses) for r in find_licenses(docs).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["Apache-2.0", "MIT"]), 3: (None, []), 4: (None, []), 5: (None, []), 6: (None, [])}


def test_titles_long_texts_and_notices_after_a_copyright(spark):
    def titled(title, name):
        return f"{title}\n\nCopyright (c) 2021, Some One\nAll rights reserved.\n\n{FULL_TEXTS[name]}"

    whole = [
        ("MIT", titled("MIT License", "MIT")),
        ("MIT", titled("The MIT License (MIT)\n=====", "MIT")),
        ("ISC", titled("ISC License", "ISC")),
        ("BSD-3-Clause", titled('BSD 3-Clause "New" or "Revised" License', "BSD-3-Clause")),
        ("BSD-3-Clause", FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder nor", "Some Project nor").replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* ")),
        *long_texts().items(),
        ("GPL-3.0-only", long_texts()["GPL-3.0-only"].replace("https:", "http:").replace("licenses/why-not", "philosophy/why-not")),
        ("Apache-2.0", long_texts()["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "{yyyy} {name of copyright owner}")),
        ("Apache-2.0", " ".join(long_texts()["Apache-2.0"].partition("   APPENDIX:")[0].split())),
    ]
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in whole}
    lines = [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file'),
        ("MIT", "Copyright 2024 X. Licensed under the MIT License.\nHello"),
        (None, "Copyright 2024 X. Not licensed under the MIT License.\nHello"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(whole + lines)], "doc_id long, text string")
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert [got[i].whole_license for i in range(len(whole))] == [name for name, _ in whole]
    assert [got[len(whole) + i].licenses for i in range(len(lines))] == [[name] if name else [] for name, _ in lines]


def test_own_list_repeated_ids_and_empty_table(spark):
    known = spark.createDataFrame([("House", "Use it kindly.")], "license string, text string")
    docs = spark.createDataFrame([(1, "use it, kindly"), (1, "other"), (None, "USE IT KINDLY")], "doc_id long, text string")
    assert {(r.doc_id, tuple(r.licenses)) for r in find_licenses(docs, known=known).collect()} == {(1, ("House",)), (None, ("House",))}
    assert find_licenses(docs.limit(0)).count() == 0
