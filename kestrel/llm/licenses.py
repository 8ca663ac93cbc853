"""Finds license notices in texts by how well known notices help to compress them.

Around every word that licenses use, a block of text is compressed with the notices of each license as a
raw dictionary. Starting with the license that saves most, they are compared word by word, however the
lines are broken. A passage counts as a notice only if few words differ, and no version number and no word that
tells licenses apart or denies the notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: Usual notices of licenses, by SPDX identifier where there is one.
NOTICES = {
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License, or (at your option) any later version."],
    "LGPL-2.0": ["This work is licensed under the GNU Library General Public License, version 2.",
                 "under the terms of the GNU Library General Public License as published by the Free Software Foundation; "
                 "either version 2 of the License, or (at your option) any later version."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "dedicated to the public domain"],
    "all-rights-reserved": ["All rights reserved.", "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados."],
}
#: Titles of license texts, which count where they stand on lines of their own.
TITLES = {
    "MIT": r"(?:The )?MIT License(?: \(MIT\))?",
    "ISC": r"(?:The )?ISC License",
    "Apache-2.0": r"Apache License\s+Version 2\.0(?:, January 2004)?",
    "MPL-2.0": r"Mozilla Public License,?\s+Version 2\.0",
    "GPL-3.0": r"GNU General Public License\s+Version 3(?:, 29 June 2007)?",
    "GPL-2.0": r"GNU General Public License\s+Version 2(?:, June 1991)?",
    "LGPL-3.0": r"GNU Lesser General Public License\s+Version 3(?:, 29 June 2007)?",
    "LGPL-2.1": r"GNU Lesser General Public License\s+Version 2\.1(?:, February 1999)?",
    "AGPL-3.0": r"GNU Affero General Public License\s+Version 3(?:, 19 November 2007)?",
    "BSD-3-Clause": r"(?:The )?BSD 3-Clause License",
    "BSD-2-Clause": r"(?:The )?BSD 2-Clause License",
}
#: Words that tell one license from another or turn a notice round: none of them may be missing or added.
TELLING = set("lesser affero noncommercial nc noderivatives noderivs nd sharealike sa apache mit isc mozilla gnu eclipse not never no".split())
_DENIED = re.compile(r"(?:\b(?:not|never|no longer|cannot)|n['’]t)(?:\s+[\w-]+){0,2}\s+\Z", re.I)
#: The BSD licenses begin alike. What follows their first two conditions tells which one it is.
BSD_CLAUSES = {"BSD-4-Clause": "all advertising materials", "BSD-3-Clause": "neither the name|may not be used to endorse",
               "BSD-2-Clause": "this software is provided"}
_BSD_CLAUSE = re.compile("|".join(f"({words})" for words in BSD_CLAUSES.values()).replace(" ", r"[\s*#/]+"), re.I)
#: Characters from the end of the BSD notice within which its conditions end.
_BSD_REACH = 2000
_CUE = re.compile(r"licen[sc]e|permission (?:is|to use)|redistribution|rights reserved|rechte vorbehalten|droits réservés|derechos reservados|"
                  r"under cc0?\b|public domain", re.I)
#: Characters looked at on each side of a cue, for each one of the longest notice: room for added words and indented lines.
REACH = 2
#: The most differing words for each word of a notice.
DIFFERENT = 0.2


def _words(text: str) -> list[tuple[str, int, int]]:
    """Lower-case words with their places; "GNU Library", the old name of another license, is one word."""
    return [(m[0].lower().strip(".,;:()\"'"), m.start(), m.end()) for m in re.finditer(r"gnu\s+library\b|\S+", text, re.I)]


def wording(notice: str, block: str) -> tuple[int, int, list[str]] | None:
    """Where ``block`` holds ``notice``, and the words missing (-) or added (+); None if too many differ."""
    known, found = _words(notice), _words(block)
    a, b = [w for w, *_ in known], [w for w, *_ in found]
    core = SequenceMatcher(None, a, b, autojunk=False).find_longest_match()
    low = max(0, core.b - core.a - 2)
    b = b[low:core.b + len(a) - core.a + 2]
    steps = [s for s in SequenceMatcher(None, a, b, autojunk=False).get_opcodes()]
    equal = [s for s in steps if s[0] == "equal"]
    if not equal:
        return None
    first, last = equal[0][3], equal[-1][4]  # words outside the first and last equal ones aren't part of the notice
    changes = [f"-{w}" for op, i, j, *_ in steps if op != "equal" for w in a[i:j]]
    changes += [f"+{w}" for op, _, _, i, j in steps if op != "equal" for w in b[max(i, first):min(j, last)]]
    if len(changes) > DIFFERENT * len(a) or any(c.isdigit() for change in changes for c in change):
        return None
    if any(TELLING.intersection(change[1:].split("-")) for change in changes) or _DENIED.search(block, 0, found[low + first][1]):
        return None
    return found[low + first][1], found[low + last - 1][2], changes


class Scanner:
    """Compressors primed with each license's notices."""

    def __init__(self, notices: dict[str, list[str]]):
        self.notices = notices
        self.plain = zstandard.ZstdCompressor(level=3)
        self.primed = {name: zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            "\n".join(texts).lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, texts in notices.items()}
        self.titles = {name: re.compile(rf"^[ \t#*=/-]*({TITLES[name]})[ \t#*=/.-]*$", re.I | re.M) for name in notices if name in TITLES}
        self.reach = REACH * max((len(notice) for texts in notices.values() for notice in texts), default=0)
        self.look = lru_cache(10_000)(self._look)

    def _saved(self, text: str, names: Iterable[str]) -> dict[str, float]:
        """The share of bytes that the notices of each license save."""
        raw = text.lower().encode()
        alone = len(self.plain.compress(raw))
        return {name: 1 - len(self.primed[name].compress(raw)) / alone for name in names}

    def _look(self, block: str) -> tuple[str, float, int, int, list[str]] | None:
        saved = self._saved(block, self.notices)
        for name in sorted(saved, key=lambda name: (-saved[name], name)):
            fits = [w for notice in self.notices[name] if (w := wording(notice, block))]
            if name in self.titles:
                fits += [(*title.span(1), []) for title in self.titles[name].finditer(block)]
            if fits:
                begin, end, changes = min(fits, key=lambda w: (len(w[2]), w[0] - w[1]))
                return name, self._saved(block[begin:end], [name])[name], begin, end, changes
        return None

    def scan(self, text: str) -> list[tuple[str, int, int, float, list[str]]]:
        """License, begin, end, share of bytes saved and differing words of each notice in a text."""
        out, done = [], 0
        for cue in _CUE.finditer(text):
            if cue.start() < done:
                continue
            begin, end = max(done, cue.start() - self.reach), cue.end() + self.reach
            first = None
            while found := self.look(text[begin:end]):
                name, saved, a, b, changes = found
                first = name, begin + a, begin + b, saved, changes
                if begin + a <= cue.start():
                    break
                end = begin + a  # The cue may belong to another notice before this one, which has a cue of its own.
            if first:
                if first[0] == "BSD-3-Clause" and "redistribution" in text[first[1]:first[2]].lower():
                    clause = _BSD_CLAUSE.search(text, first[2], first[2] + _BSD_REACH)
                    titled = [n[0] for n in out[-2:] if n[0] in BSD_CLAUSES]
                    first = (list(BSD_CLAUSES)[clause.lastindex - 1] if clause else titled[-1] if titled else first[0], *first[1:])
                out.append(first)
                done = max(first[2], cue.end())
        return out


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row (id, license, begin, end, notice, saved, differences) per notice found in a text.

    ``begin`` and ``end`` count characters from 0. Null, empty and unlicensed texts have no rows; repeated rows
    have theirs each time.
    """
    notices = notices or NOTICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        for batch in batches:
            rows = [(k, name, a, b, text[a:b], saved, changes) for k, text in enumerate(batch.column(1).to_pylist()) if text
                    for name, a, b, saved, changes in scanner.scan(text)]
            where, *columns = map(list, zip(*rows)) if rows else [[] for _ in range(7)]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(where, pa.int64())), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                                             [id_column, "license", "begin", "end", "notice", "saved", "differences"])
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column), F.col(text_column).cast("string"))
            .mapInArrow(run, f"`{id_column}` {kind}, license string, begin long, end long, notice string, saved double, differences array<string>"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(read_table(spark, sf_dir, "documents"))
