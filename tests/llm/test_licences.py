"""Licences of whole texts, wrapped, indented or between other sentences."""

import re
import textwrap

from pyspark.sql import functions as F

from tastemap.llm.licences import ANCHORS, RULES, SENTENCE_END, SENTENCES, document_licences, with_licences


def test_every_sentence_has_an_anchor_and_a_rule():
    assert all(re.search(ANCHORS, s) for wordings in SENTENCES.values() for s in wordings)
    assert {name for _, sequence in RULES for name in sequence} == set(SENTENCES)


def test_every_wording_is_found(docs):
    wordings = [(name, w) for name, found in SENTENCES.items() for w in found]
    assert all(len(re.split(SENTENCE_END, w)) == 1 for _, w in wordings)
    alone = {sequence[0]: licence for licence, sequence in RULES if len(sequence) == 1}
    cases = [(textwrap.fill(f"Some words. {w}", 50) + "\n\nMore words.", [alone[name]]) for name, w in wordings if name in alone]
    found = {r.doc_id: r.licences for r in with_licences(docs(*[t for t, _ in cases])).collect()}
    assert found == dict(enumerate(x for _, x in cases))


def test_usual_headers(docs):
    cases = [
        ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
         "License. You may obtain a copy of the License at", ["Apache-2.0"]),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
         "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ["GPL-3.0-or-later"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
         "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
    ]
    given = docs(*["\n".join(" * " + line for line in textwrap.wrap(t, width)) for t, _ in cases for width in (40, 75)])
    found = {r.doc_id: r.licences for r in with_licences(given).collect()}
    assert found == dict(enumerate(x for _, x in cases for _ in range(2)))


def test_holders_and_versions(docs):
    bsd = " ".join(SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; {}"
    later = "either version {} of the License, or (at your option) any later version."
    rest = "may be used to endorse or promote products derived from this software without specific prior written permission."
    cases = [
        (f"{bsd} Neither the name of Example Inc. nor the names of its contributors {rest}", ["BSD-3-Clause"]),
        (f"{bsd} Neither the name of the University of Somewhere, Elsewhere nor the names of any contributors {rest}", ["BSD-3-Clause"]),
        (bsd, ["BSD-2-Clause"]),
        (gnu.format("General", later.format("2")), ["GPL-2.0-or-later"]), (gnu.format("General", "version 2 of the License."), ["GPL-2.0-only"]),
        (gnu.format("Lesser General", later.format("2.1")), ["LGPL-2.1-or-later"]), (gnu.format("Affero General", later.format("3")), ["AGPL-3.0-or-later"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        (SENTENCES["isc-grant"][0], ["ISC"]), (SENTENCES["epl2-name"][0] + "\n\nMore words.", ["EPL-2.0"]),
    ]
    given = docs(*["\n\n".join("\n".join("# " + x for x in textwrap.wrap(p, 60)) for p in t.split("\n\n")).replace("\n\n", "\n#\n") for t, _ in cases])
    assert {r.doc_id: r.licences for r in with_licences(given).collect()} == dict(enumerate(x for _, x in cases))


def test_variants(docs):
    bsd = [SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")]
    bsd[3] += " This product includes software developed by the University of Somewhere."
    cases = [
        ("\n".join(bsd[:1] + [f" {k}. {s}" for k, s in enumerate(bsd[1:], 1)]), ["BSD-4-Clause"]),
        ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]), ("/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) */", ["BSD-3-Clause", "GPL-2.0-only"]),
        ("SPDX-License-Identifier: Unheard-Of-1.0", []), ("This software is licensed under the MIT license.", ["MIT"]),
        ("This program is distributed under the terms of the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("The source code is available under the ISC License.", ["ISC"]), ("This is not licensed under the MIT License.", []),
    ]
    found = {r.doc_id: r.licences for r in with_licences(docs(*[t for t, _ in cases])).collect()}
    assert found == dict(enumerate(x for _, x in cases))


def test_rules(docs):
    mit = "MIT License\n\nCopyright (c) 2020 Someone\n\n" + SENTENCES["mit-grant"][0] + "\n\n" + SENTENCES["mit-notice"][0]
    bsd = [SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    cases = [
        ("\n\n".join(textwrap.fill(x, 60) for x in mit.split("\n\n")), ["MIT"]),
        (SENTENCES["mit-notice"][0] + " " + SENTENCES["mit-grant"][0], []),
        ("\n".join(bsd[:1] + [f" {k}. {s}" for k, s in enumerate(bsd[1:])]), ["BSD-3-Clause"]),
        ("\n".join("# " + line for line in textwrap.wrap(" ".join(bsd[:3]), 50)), ["BSD-2-Clause"]),
        ("no full stop here\nLicensed under CC BY-NC 4.0.\nReleased under  the MIT license", ["CC-BY-NC-4.0", "MIT"]),
        ("We talk about the Apache License, Version 2.0.", []),
        (None, []), ("", []), ("word " * 50000 + ". Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ]
    given = docs(*[t for t, _ in cases], licences=F.lit(1))
    assert {r.doc_id: r.licences for r in with_licences(given).collect()} == dict(enumerate(x for _, x in cases))
    assert with_licences(given.limit(0)).count() == 0


def test_whole_table(spark, sf01):
    lines = {"This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0"}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    found = {r.doc_id: r.licences for r in document_licences(spark, sf01).collect()}
    assert found == {i: sorted({lines[x] for x in t.split("\n") if x in lines}) for i, t in texts.items()}
    assert sum(map(len, found.values())) > 5
