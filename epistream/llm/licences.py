"""Licences named or quoted in texts, recognised sentence by sentence.

Every sentence is normalised and looked up among known licence sentences. Each
licence is an ordered sequence of sentence identifiers; it is found where its
sequence occurs, with nothing but unknown sentences in between. Rules are tried
from the longest to the shortest and use up the sentences that they match.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from epistream.llm import tables as T

#: Licences that texts usually name in one sentence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0",
                     "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL-2.0"],
    "ISC": ["ISC License", "ISC"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License", "Zlib"],
}
#: How sentences name a licence.
FORMS = ["licensed under {}", "licensed under the {}", "released under {}", "released under the {}",
         "licensed under a {}", "distributed under {}", "distributed under the {}", "licensed under the terms of the {}",
         "released under the terms of the {}", "distributed under the terms of the {}", "SPDX-License-Identifier: {}"]
#: Titles of licence texts, and notices that name a licence in a form of their own.
NOTICES = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    # The stop of "v. 2.0" ends a sentence; earlier versions have another notice.
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v.",
                "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License - v 2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International Public License"],
}
#: GNU notices name the licence and its version apart, in one sentence or in two.
GNU = {"GPL-2.0": ("General", 2), "GPL-3.0": ("General", 3), "LGPL-3.0": ("Lesser General", 3),
       "AGPL-3.0": ("Affero General", 3)}
GNU_TERMS = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
             "the Free Software Foundation")
GNU_VERSION = "either version {} of the License, or (at your option) any later version"
#: Sentences of licence texts and notices.
SENTENCES = {
    "grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
             "and associated documentation files (the \"Software\"), to deal in the Software without "
             "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
             "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
             "Software is furnished to do so, subject to the following conditions:",
    "notice": "The above copyright notice and this permission notice shall be included in all copies or "
              "substantial portions of the Software.",
    "redistribution": "Redistribution and use in source and binary forms, with or without modification, are "
                      "permitted provided that the following conditions are met:",
    "source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
              "and the following disclaimer.",
    "binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
              "conditions and the following disclaimer in the documentation and/or other materials provided "
              "with the distribution.",
    "endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to "
                   "endorse or promote products derived from this software without specific prior written "
                   "permission.",
    "compliance": "you may not use this file except in compliance with the License.",
}
#: Sequences of those sentences that make a licence.
TEXTS = [("BSD-3-Clause", ["redistribution", "source", "binary", "endorsement"]),
         ("BSD-2-Clause", ["redistribution", "source", "binary"]),
         ("MIT", ["grant", "notice"])]

_END = re.compile(r"(?<=[.;!?])\s+|(?<=:)[ \t]*\n|\n\s*\n")
_MARKS = re.compile(r"^[ \t]*(?:#+|//+|/?\*+/?|--|;+|\d+\.(?!\d)|-)[ \t]*", re.MULTILINE)
_OTHER = re.compile(r"[^0-9a-z.+]+")
#: Every known sentence holds one of these, so texts without them are done at once.
CUES = ("licen", "released", "distributed", "permission", "copyright", "redistribution", "cc0")
#: How normalised sentences may open: with the licensed thing, or with the holder's name, however long.
_THING = re.compile(
    r"this (?:\w+ )?(?:project|software|program|library|package|repository|module|file|code|work|document) is "
    r"(?:free software ?|(?=licensed |released |distributed ))")
_HOLDER = re.compile(r"neither the names? of ")
_OTHERS = re.compile(r"\bnor the names of (?:its|their|any) (?=contributors may be used )")
#: How they may close, after naming a licence.
CLOSING = " the license"


def normalised(sentence: str) -> str:
    """Lower case, single spaces, no punctuation but dots and pluses inside words."""
    words = _OTHER.sub(" ", sentence.lower()).split()
    return " ".join(w for w in (word.strip(".") for word in words) if w)


def _opening(text: str, at: int, others: list[int]) -> int:
    """Where the sentence that begins at ``at`` goes on after what varies.

    ``others`` are the places after "nor the names of its" and the like.
    """
    if found := _THING.match(text, at) or _OTHERS.match(text, at):
        return found.end()
    after = bisect_right(others, at) if _HOLDER.match(text, at) else len(others)
    return others[after] if after < len(others) else at


def _knowledge() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    known = {text: name for name, text in SENTENCES.items()}
    rules = TEXTS + [(licence, [f"names {licence}"]) for licence in NAMES]
    for licence, names in NAMES.items():
        known |= {form.format(name): f"names {licence}" for name in names for form in FORMS}
        known |= {notice: f"names {licence}" for notice in NOTICES.get(licence, [])}
    for licence, (kind, version) in GNU.items():
        terms, later = GNU_TERMS.format(kind), GNU_VERSION.format(version)
        known |= {terms: f"terms {kind}", later: f"version {version}", f"{terms}, {later}": f"names {licence}"}
        rules.append((licence, [f"terms {kind}", f"version {version}"]))
    sentences = {normalised(text): name for text, name in known.items()}
    return ({text[_opening(text, 0, [m.end() for m in _OTHERS.finditer(text)]):]: name for text, name in sentences.items()},
            sorted(rules, key=lambda r: -len(r[1])))


KNOWN, RULES = _knowledge()
#: Known sentences by their first word, the longest first.
BY_WORD = {word: sorted((k for k in KNOWN if k.split(" ", 1)[0] == word), key=len, reverse=True)
           for word in {k.split(" ", 1)[0] for k in KNOWN}}


def known_sentences(text: str) -> Iterator[str]:
    """Identifiers of the known sentences in prose and comments, across wrapped lines, in order.

    Lines that are a sentence by themselves also count where no stop ends the one
    before; of several sentences that begin at a line, the longest counts. The time
    grows in proportion to the text, however short its lines are.
    """
    for stretch in _END.split(_MARKS.sub("", text)):
        lines = [n for n in map(normalised, stretch.split("\n")) if n]
        whole, starts = " ".join(lines), list(accumulate((len(n) + 1 for n in lines), initial=0))
        ends, others, done = {s - 1 for s in starts}, [m.end() for m in _OTHERS.finditer(whole)], 0
        for start in starts[:-1]:
            if start < done:
                continue
            body = _opening(whole, start, others)
            space = whole.find(" ", body)
            for known in BY_WORD.get(whole[body:space if space >= 0 else None], ()):
                end = body + len(known)
                closed = end + len(CLOSING) if whole.startswith(CLOSING, end) else end
                if (end in ends or closed in ends) and whole.startswith(known, body):
                    done = closed if closed in ends else end
                    yield KNOWN[known]
                    break


def recognised(text: str | None) -> tuple[list[str], list[str]]:
    """Identifiers of the licence sentences in a text, and the licences they make up."""
    lower = (text or "").lower()
    if not any(cue in lower for cue in CUES):
        return [], []
    found = list(known_sentences(text))
    left, licences = list(found), []
    for licence, sequence in RULES:
        at = 0
        while at + len(sequence) <= len(left):
            if left[at:at + len(sequence)] == sequence:
                left[at:at + len(sequence)] = [""]
                licences.append(licence)
            at += 1
    return found, sorted(set(licences))


def with_licences(docs: DataFrame) -> DataFrame:
    """Add ``sentence_ids``, in order, and ``licences``, sorted SPDX identifiers.

    Both are empty for null and empty texts and where nothing is recognised.
    Columns of these names are replaced.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [recognised(t) for t in batch.column("text").to_pylist()]
            kind = pa.list_(pa.string())
            yield T.with_arrays(batch, sentence_ids=pa.array([f[0] for f in found], kind),
                                licences=pa.array([f[1] for f in found], kind))

    return docs.mapInArrow(run, T.extended(docs.schema, "sentence_ids array<string>, licences array<string>"))
