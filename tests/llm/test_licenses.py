import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tardy.llm import licenses
from tardy.llm.license_texts import BSD_3, MIT
from tests.llm.corpora import documents


def test_licences_are_found_in_any_spelling(spark):
    wrapped = MIT.replace(" ", "\n", 30).replace("(the \"Software\")", "(THE 'SOFTWARE')").replace("sublicense", "sub-licence")
    texts = [MIT, f"Copyright (c) 2021 Jo Doe\nAll rights reserved.\n\n{wrapped}", f"MIT Licence\n\n© 1999-2003 X\n{MIT}\n", BSD_3, f"{MIT} and more",
             None, "", "Some words.\nReleased under the MIT License.\nmore words", "# licensed under the apache licence, version 2.0",
             "SPDX-License-Identifier: GPLv3\nLicensed under CC BY-NC 4.0."]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [found[i]["license"] for i in range(10)] == ["MIT", "MIT", "MIT", "BSD-3-Clause"] + [None] * 4 + ["Apache-2.0", None]
    assert [found[i]["notices"] for i in range(6, 10)] == [[], ["MIT"], ["Apache-2.0"], ["CC-BY-NC-4.0", "GPL-3.0"]]
    assert licenses.scan_licenses(documents(spark, texts).filter("doc_id < 0")).count() == 0


def test_copyright_lines_do_not_hide_a_licence(spark):
    # Made-up holders.
    lines = ["Copyright Jane Doe 2020", "(c) Jane Doe", "(c) jane doe, 2020", "Copyright The Foo Authors", "Portions Copyright (c) 2010 X", "# Copyright: Foo and others",
             "© Jane Doe", "COPYRIGHT 2001-2003 FOO INC.", "Copyright by Jane Doe. All rights reserved.", "(C) Copyright 2004 Jane Doe <jane@example.org>"]
    found = licenses.scan_licenses(documents(spark, [f"{line}\n\n{text}" for line in lines for text in (MIT, BSD_3)])).collect()
    assert {r["doc_id"]: r["license"] for r in found} == {i: ["MIT", "BSD-3-Clause"][i % 2] for i in range(2 * len(lines))}


def test_licence_wording_is_no_copyright_line(spark):
    wording = ["copyright notice and this list", "COPYRIGHT HOLDERS AND CONTRIBUTORS", "copyright owner that is granting", "copyright law", "copyright license to reproduce",
               "(c) You must retain, in the source form", "(c) under patent claims", "copyrighted by others", "copyright, patent and trademark notices"]
    kept = documents(spark, wording).select(licenses.canonical(F.col("text")).alias("text")).filter("text = ''")
    assert kept.count() == 0
    broken = [re.sub(r" (?=copyright)", "\n", text, flags=re.I) for text in (MIT, BSD_3)]
    assert sorted(r["license"] for r in licenses.scan_licenses(documents(spark, broken)).collect()) == ["BSD-3-Clause", "MIT"]


def test_long_licences_are_found_by_their_full_text(spark):
    folder = Path("/usr/share/common-licenses")
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    at_hand = {name: license for name, license in files.items() if (folder / name).exists()}
    if not at_hand:
        pytest.skip("no licence texts on this machine")
    texts = [(folder / name).read_text(encoding="utf-8") for name in at_hand]
    found = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(documents(spark, texts + [f"{t}\nand more" for t in texts])).collect()}
    assert [found[i] for i in range(2 * len(texts))] == [*at_hand.values()] + [None] * len(texts)


def test_very_long_lines_are_read(spark):
    long = ["(c) " + "Jane " * 100_000, "Copyright " + "Jane " * 100_000, "(c) " + "jane " * 100_000 + "2020"]
    found = licenses.scan_licenses(documents(spark, [f"{line}\n\n{MIT}" for line in long])).collect()
    assert {r["doc_id"]: r["license"] for r in found} == {0: "MIT", 1: "MIT", 2: None}
