"""Recognise the licence of a text from its sentences.

Each known licence sentence has an identifier. A text becomes the sequence of identifiers of the
licence sentences in it, and a rule names the licence for which that sequence must contain the
rule's identifiers, one right after the other. Copyright lines and other sentences in between do
not matter. Everything is a row-wise expression, so no row leaves its partition.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.blocks import table

#: Where one sentence ends and the next begins. "v. 2.0" is one number, and "; either version 2" goes on with the sentence.
SENTENCE_END = r"(?<=[.!?:])(?<!\b[vV]\.)\s+|(?<=;)\s++(?!(?:either\s+|only\s+)?version\s+\d)|\n\s*\n"

#: Licence sentences by identifier, each without any sentence end inside.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.",
                 "This project is licensed under the MIT License."],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                  "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                  "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                   "of the Software."],
    "apache-name": ["Licensed under the Apache License, Version 2.0.",
                    "Licensed under the Apache License, Version 2.0 (the \"License\");",
                    "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\");"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                  "the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                   "following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                   "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following acknowledgement:",
                        "All advertising materials mentioning features or use of this software must display the following acknowledgment:"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission.",
                  "The name of the author may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission."],
    "mpl2-name": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "isc-name": ["Released under the ISC License.", "Licensed under the ISC License.", "This project is licensed under the ISC License."],
    "isc-grant": [f"Permission to use, copy, modify, {joined} distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies."
                  for joined in ("and/or", "and")],
    "epl1-name": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
                  "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
                  "Licensed under the Eclipse Public License 1.0.", "Licensed under the Eclipse Public License, version 1.0."],
    "epl2-name": [*["This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                    f"{rest}" for rest in ("2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
                                           "2.0 which is available at http://www.eclipse.org/legal/epl-2.0/",
                                           "v2.0 which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-v20.html",
                                           "v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.")],
                  "Licensed under the Eclipse Public License 2.0.", "Licensed under the Eclipse Public License, version 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: Licence (SPDX identifier) and the sentences that it takes, in order. Of rules that begin alike the longest holds.
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-name"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MPL-2.0", ["mpl2-name"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("ISC", ["isc-name"]),
    ("ISC", ["isc-grant"]),
    ("EPL-1.0", ["epl1-name"]),
    ("EPL-2.0", ["epl2-name"]),
    ("Unlicense", ["unlicense"]),
]

# The GNU licences share their wordings.
for _licence, _name, _version in [
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]:
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _published = "as published by the Free Software Foundation"
    SENTENCES[f"{_licence}-only"] = [
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"Licensed under the GNU {_name} Public License, version {_version}.",
        f"Licensed under the GNU {_name} Public License v{_licence.split('-')[1]}.",
        f"{_terms} version {_version} {_published}.", f"{_terms} {_published}, version {_version}.",
        f"{_terms} {_published}, version {_version} of the License."]
    SENTENCES[f"{_licence}-or-later"] = [
        f"{_terms} {_published}, either version {_version} of the License, or (at your option) any later version."]
    RULES += [(_name_of, [_name_of]) for _name_of in (f"{_licence}-only", f"{_licence}-or-later")]

#: Every licence sentence has one of these; a text without them needs no closer look.
ANCHORS = "(?i)licen[sc]e|redistribut|copyright|permission|unencumbered|advertising materials"

#: The holder in the last BSD sentence, whose name may contain full stops; every name stands for "the copyright holder".
HOLDER = r"(?i)\bneither[\s*#/]+the[\s*#/]+names?[\s*#/]+of\s[^;:]{1,500}?\s(may[\s*#/]+be[\s*#/]+used[\s*#/]+to[\s*#/]+endorse)\b"


#: Ways to say that something is licensed; all stand for "licensed under".
GRANTED = (r"^(?:(?:this|the) (?:\w+ ){1,3}is |it is )?(?:licensed|released|distributed|published|available|made available) "
           r"under (?:the terms of )?")

#: A line that states a licence expression.
SPDX_LINE = r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n*/]+)"


def _normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with single spaces between them."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " ")), GRANTED, "licensed under ")


def _known_wordings() -> dict[str, str]:
    """The identifier of every licence sentence, by its words as :func:`_normalised` gives them."""
    words = [(re.sub("[^a-z0-9]+", " ", s.lower()).strip(), name) for name, wordings in SENTENCES.items() for s in wordings]
    return {re.sub(GRANTED, "licensed under ", w): name for w, name in words}


def _stated(text: Column) -> Column:
    """The licences that SPDX lines name."""
    known = F.create_map(*[F.lit(x) for name in dict.fromkeys(licence for licence, _ in RULES) for x in (name.lower(), name)])
    named = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_LINE), 1), lambda line: F.split(F.lower(line), r"[\s()]+")))
    return F.array_compact(F.transform(named, lambda name: F.try_element_at(known, name)))


def _sentences(text: Column) -> Column:
    """Sentences end at . ! ? : or ; before white space or at an empty line; list markers don't count."""
    return F.split(F.regexp_replace(text, r"(?m)^\s*(?:[*#/-]+|\d+\.|\(?[a-z]\))\s+", " "), SENTENCE_END)


def _identifiers(sentences: Column) -> Column:
    """The identifiers of the licence sentences, in order, as text with a bar around each."""
    by_wording = F.create_map(*[F.lit(x) for pair in _known_wordings().items() for x in pair])
    found = F.transform(sentences, lambda s: F.try_element_at(by_wording, _normalised(s)))
    return F.concat(F.lit("|"), F.array_join(found, "||"), F.lit("|"))


def _licences(identifiers: Column) -> Column:
    """The licences whose rule the identifiers meet."""
    matches = []
    for licence, sequence in RULES:
        met = identifiers.contains("|" + "||".join(sequence) + "|")
        longer = [identifiers.contains("|" + "||".join(s) + "|") for _, s in RULES if len(s) > len(sequence) and s[:len(sequence)] == sequence]
        matches.append(F.when(reduce(lambda a, b: a & ~b, longer, met), licence))
    return F.array_compact(F.array(*matches))


def with_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licences``: the SPDX identifiers of the licences that a whole text states, in ascending order.

    Sentences are looked for both in the text as a whole, where they may run over several lines, and
    line by line, where the line before may lack its full stop. Lines with an SPDX expression name
    licences too, if a rule knows them. A null or empty text has none. A
    column that is already called licences is replaced.
    """
    named = F.regexp_replace(F.col(text), HOLDER, "Neither the name of the copyright holder nor the names of its contributors $1")
    whole = _licences(_identifiers(_sentences(F.regexp_replace(named, r"[ \t]*\n[ \t]*(?:[*#/]+[ \t]*)?", "\n"))))
    lines = _licences(_identifiers(F.flatten(F.transform(F.split(named, r"\n"), _sentences))))
    found = F.when(F.col(text).rlike(ANCHORS), F.array_sort(F.array_union(F.array_union(whole, lines), _stated(F.col(text)))))
    return docs.withColumn("licences", F.coalesce(found, F.array().cast("array<string>")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document of a data folder states."""
    return with_licences(table(spark, data_dir, "documents")).select("doc_id", "licences", F.size("licences").alias("n_licences"))
