"""Licence sentences in prose, comments and wrapped notices."""

from __future__ import annotations

import time

from epistream.llm import licences as L


def test_every_known_sentence_has_a_cue():
    texts = [*L.SENTENCES.values(), *(f.format(n) for f in L.FORMS for names in L.NAMES.values() for n in names)]
    assert [t for t in texts if not any(c in t.lower() for c in L.CUES) and t != L.SENTENCES["compliance"]] == []


def test_licences(spark):
    notice = "\n".join(f" * {line}" for s in ("grant", "notice") for line in L.SENTENCES[s].replace(", ", ",\n").split("\n"))
    bsd = "\n\n".join(f"{n}. {L.SENTENCES[s]}" for n, s in enumerate(("redistribution", "source", "binary"), 1))
    rows = [
        (1, "Some prose. Released under the MIT License. More", ["MIT"]),
        (2, "line without stop\nLicensed under CC BY-NC 4.0.\nend", ["CC-BY-NC-4.0"]),
        (3, notice, ["MIT"]), (4, bsd, ["BSD-2-Clause"]),
        (5, bsd + "\n\n" + L.SENTENCES["endorsement"], ["BSD-3-Clause"]),
        (6, "This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        (7, "// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]),
        (8, "I have a driving licence. Permission denied.", []), (9, None, []), (10, "", []),
        (11, "word " * 100000 + ". Licensed under the Apache License, Version 2.0.", ["Apache-2.0"])]
    df = spark.createDataFrame([(i, t, 1) for i, t, _ in rows], "doc_id long, text string, licences int")
    assert {r.doc_id: r.licences for r in L.with_licences(df).collect()} == {i: x for i, _, x in rows}
    assert L.with_licences(df.limit(0)).count() == 0


def test_common_notices():
    apache = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in\n' \
             "compliance with the License."
    gnu = "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU " \
          "General Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n" \
          "(at your option) any later version."
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was"
    bsd = "\n".join(L.SENTENCES[s] for s in ("redistribution", "source", "binary", "endorsement"))
    mit = "Copyright (c) 2020 A. Name\n\n" + L.SENTENCES["grant"].replace(", ", ",\n") + "\n\n" + L.SENTENCES["notice"]
    cases = [(apache, "Apache-2.0"), (gnu.format(":", ",", 3), "GPL-3.0"), (gnu.format(";", ";", 2), "GPL-2.0"),
             (gnu.format(":", ",", 3).replace("General", "Affero General"), "AGPL-3.0"), (mpl, "MPL-2.0"), (mit, "MIT"),
             (bsd.replace("the copyright holder nor", "Example Inc. nor"), "BSD-3-Clause"),
             (bsd.replace("the copyright holder nor", "the University nor"), "BSD-3-Clause"),
             ("This project is licensed under the MIT License.", "MIT"), ("Released\nunder the\nMIT", "MIT")]
    for text, licence in cases:
        for mark in ("", "# ", " * ", "// "):
            marked = "\n".join(mark + line for line in text.split("\n"))
            assert L.recognised(marked)[1] == [licence], marked
    assert L.recognised("This project is not licensed under the MIT License.")[1] == []


def test_more_licence_texts():
    isc = "Copyright (c) 2021, A. Name\n\n" + L.NOTICES["ISC"][0].replace("software for", "software\nfor")
    zlib = "This software is provided 'as-is'.\n\n" + L.NOTICES["Zlib"][0].replace(", and", ",\nand") + "\n\n1. The origin"
    for text, licence in ((isc, "ISC"), (zlib, "Zlib"), (L.NOTICES["Unlicense"][0], "Unlicense"),
                          ("Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING", "EPL-2.0")):
        assert L.recognised(text)[1] == [licence]
    holder = "the " + "very " * 300 + "long name of a company nor"
    bsd = "\n".join(L.SENTENCES[s] for s in ("redistribution", "source", "binary", "endorsement"))
    assert L.recognised(bsd.replace("the copyright holder nor", holder))[1] == ["BSD-3-Clause"]


def test_time_grows_with_length_alone():
    """A megabyte of short lines, and of lines that begin as known sentences do."""
    for line in ("abc", "licensed under", "neither the name of", "this software is", "permission is hereby"):
        text = "licence\n" + f"{line}\n" * (1_000_000 // (len(line) + 1))
        began = time.process_time()
        assert L.recognised(text + "\nReleased under the MIT License.")[1] == ["MIT"]
        assert time.process_time() - began < 10
