"""Licence notices in texts: known sentences first, then rules on their order.

Texts and known sentences are compared word by word, in lower case and without
punctuation or line breaks.  A sentence counts where it begins and ends at a
sentence or line boundary.  Each has an identifier, and a licence is a rule: the
identifiers that must follow one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import text_arrays as ta

#: Names that notices give to licences.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0", "Apache-2.0"),
    "MIT": ("the MIT License", "the MIT licence", "MIT"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2.0", "GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU General Public License v3.0", "GPLv3"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"),
}

#: How notices of one sentence begin.
OPENINGS = (
    "Licensed under", "Released under", "Distributed under", "Available under", "Published under",
    "This work is licensed under", "This text is licensed under", "This project is licensed under",
    "This software is licensed under", "This software is released under", "This file is licensed under",
)

#: Sentences of full licence texts; ``[...]`` stands for a name of a few words.
SENTENCES = {
    "mit-grant": "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
                 "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
             "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "Neither the name of [...] may be used to endorse or promote products derived from this software without specific prior "
                 "written permission",
    "bsd-author": "The name of [...] may not be used to endorse or promote products derived from this software without specific prior "
                  "written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies",
    "isc-old-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
                     "provided that the above copyright notice and this permission notice appear in all copies",
    "isc-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\" AND [...] DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
                 "WARRANTIES OF MERCHANTABILITY AND FITNESS",
    "mpl-title": "Mozilla Public License Version 2.0",
    "mpl-contributor": "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software",
    "mpl-file": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at [...] mozilla.org/MPL/2.0",
    "gnu-copies": "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-laws": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-terms": "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "apache-file": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
}

#: Sentences that name their licence by themselves: file headers of the GNU licences, and the terms of Creative Commons.
NAMING = {
    name: tuple(
        f"{opening}you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software "
        f"Foundation, {version}{later}"
        for opening in ("This program is free software: ", "This library is free software: ", "")
        for version in (f"either version {number} of the License", f"version {number} of the License", f"version {number}")
        for later in ("", ", or (at your option) any later version"))
    for name, kind, number in (("GPL-2.0", "General", 2), ("GPL-3.0", "General", 3), ("LGPL-3.0", "Lesser General", 3), ("AGPL-3.0", "Affero General", 3))
} | {
    name: (f"You accept and agree to be bound by the terms and conditions of this Creative Commons {kind} 4.0 International Public License",)
    for name, kind in (("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
                       ("CC-BY-NC-4.0", "Attribution-NonCommercial"), ("CC-BY-ND-4.0", "Attribution-NoDerivatives"))
}

#: Sentences that must follow one another, and their licence; longer rules go first.
RULES = {
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert"): "BSD-4-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-names"): "BSD-4-Clause",
    ("mit-grant", "mit-notice", "as-is"): "MIT",
    ("isc-grant",): "ISC",
    ("isc-old-grant",): "ISC",
    ("isc-grant", "isc-as-is"): "ISC",
    ("isc-old-grant", "isc-as-is"): "ISC",
    ("mpl-title", "mpl-contributor"): "MPL-2.0",
    ("mpl-file", "mpl-copy"): "MPL-2.0",
    ("gpl-2-title", "gnu-copies"): "GPL-2.0",
    ("gpl-3-title", "gnu-copies"): "GPL-3.0",
    ("lgpl-3-title", "gnu-copies"): "LGPL-3.0",
    ("agpl-3-title", "gnu-copies"): "AGPL-3.0",
    ("cc0-title", "cc0-laws"): "CC0-1.0",
    ("apache-title", "apache-terms"): "Apache-2.0",
    ("apache-file", "apache-copy"): "Apache-2.0",
}

#: Most words that ``[...]`` stands for.
NAME_WORDS = 30

_HEAD = 2
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_PARTS = np.zeros(256, bool)
_PARTS[list(b"\n\r.,;:!?\"'()*#/")] = True


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in lower case without punctuation: hash, start, end and document."""
    plain = np.where(_INSIDE[data], ta.LOWER[data], 0x20).astype(np.uint8)
    start, end, doc = ta.words(plain, bounds)
    return ta.stretch_hash(ta.prefix_sums(plain), start, end), start, end, doc


class SentenceRules:
    """Known sentences by their words, and the rules on their order."""

    def __init__(self) -> None:
        texts = {f"{name}: {i}": f"{opening} {said}" for name, all_said in NAMES.items()
                 for i, (opening, said) in enumerate((o, s) for o in OPENINGS for s in all_said)} | SENTENCES
        texts |= {f"{name}: full {i}": text for name, all_said in NAMING.items() for i, text in enumerate(all_said)}
        self.rules = sorted([((key,), key.split(":")[0]) for key in texts if ":" in key] + list(RULES.items()),
                            key=lambda r: -len(r[0]))
        self.sentences: dict[tuple[int, ...], list[tuple[str, bytes, bytes]]] = {}
        for key, text in texts.items():
            words, _, rest = (self._hashes(x) for x in text.partition("[...]"))
            self.sentences.setdefault(tuple(words[:_HEAD].tolist()), []).append((key, words.tobytes(), rest.tobytes()))
        self.first = np.unique(np.array([head[0] for head in self.sentences], np.uint64))

    @staticmethod
    def _hashes(text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode(), np.uint8)
        return _words(raw, np.array([0, len(raw)]))[0]

    def find(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
        """Document, licence, and first and last byte of each notice."""
        word, start, end, doc = _words(data, bounds)
        if not len(word):
            return
        at = np.minimum(np.searchsorted(self.first, word), len(self.first) - 1)
        said: dict[int, list[tuple[str, int, int]]] = {}
        past = 0
        for i in np.flatnonzero(self.first[at] == word).tolist():
            # What stands inside a known sentence is part of it.
            known = self.sentences.get(tuple(word[i : i + _HEAD].tolist()), ()) if i >= past else ()
            if not known or not (i == 0 or doc[i - 1] != doc[i] or _PARTS[data[end[i - 1] : start[i]]].any()):
                continue
            longest = None
            for key, words, rest in known:
                stop = i + len(words) // 8
                if stop > len(word) or doc[stop - 1] != doc[i] or word[i:stop].tobytes() != words:
                    continue
                if rest:
                    size = len(rest) // 8
                    stop = next((at + size for at in range(stop, stop + NAME_WORDS + 1) if word[at : at + size].tobytes() == rest), len(word) + 1)
                    if stop > len(word) or doc[stop - 1] != doc[i]:
                        continue
                closed = stop == len(word) or doc[stop] != doc[i] or _PARTS[data[end[stop - 1] : start[stop]]].any()
                if closed and (longest is None or stop > longest[1]):
                    longest = key, stop
            if longest:
                past = longest[1]
                said.setdefault(int(doc[i]), []).append((longest[0], int(start[i]), int(end[longest[1] - 1])))
        for number, found in said.items():
            place = 0
            while place < len(found):
                for ids, name in self.rules:
                    if tuple(x[0] for x in found[place : place + len(ids)]) == ids:
                        yield number, name, found[place][1] - int(bounds[number]), found[place + len(ids) - 1][2] - int(bounds[number])
                        place += len(ids)
                        break
                else:
                    place += 1


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``license``, ``start`` and ``end`` in bytes of the UTF-8 text.

    Documents without a notice, and null or empty texts, have no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = SentenceRules()
        for batch in ta.slices(batches, "text"):
            found = list(rules.find(*ta.flat_bytes(batch.column("text"))))
            rows, names, starts, ends = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
            ], ["doc_id", "license", "start", "end"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, start long, end long")
