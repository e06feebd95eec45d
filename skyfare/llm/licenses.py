"""Licence statements in texts, recognised by word differences and conditional compression.

The words around each mention of rights or licences are compressed with every
known wording as a dictionary. Wordings are ranked by what they save, and word
differences then confirm the best ones: all that save about as much as the
first, and the others in turn for as long as none is confirmed.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections import Counter
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known wordings by licence, as they stand in notices and file headers.
WORDINGS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": """Released under the MIT License.
Licensed under the MIT License.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction""",
    "BSD-3-Clause": """Released under the BSD 3-Clause License.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:""",
    "GPL-2.0": """This work is licensed under the GNU General Public License, version 2.
This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This work is licensed under the GNU General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0": """This work is licensed under the GNU Lesser General Public License, version 3.
This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "CC0-1.0": """Released into the public domain under CC0 1.0.
To the extent possible under law, the author has waived all copyright and related rights to this work.""",
    "CC-BY-4.0": """Licensed under CC BY 4.0.
This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "CC-BY-SA-4.0": """Licensed under CC BY-SA 4.0.
This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.""",
    "CC-BY-NC-4.0": """Licensed under CC BY-NC 4.0.
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
    "CC-BY-ND-4.0": """Licensed under CC BY-ND 4.0.
This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.""",
    "All-rights-reserved": """All rights reserved.
Copyright. All rights reserved. No part of this work may be reproduced without permission.""",
}
#: Words around which statements are sought; single ones, as a line may end after any.
CUES = r"(?i)licen[cs]e|copyright|reserved|domain|permission|redistribution"
#: Share of a wording's words that a statement must keep.
LEAST_LIKENESS = 0.8
#: Share of the best saving under which a wording is no rival of one that is confirmed.
CLEARLY_LESS = 0.5

_CUE = re.compile(CUES)
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Comment marks made of letters; others are no words anyway.
_MARK = re.compile(r"(?im)^[^\S\n]*(?:rem|dnl)(?=\s)")
_CLOSING = re.compile(r"[^\w\s]*")
FOUND = "doc_id bigint, line int, license string, likeness double, saved double, differences array<string>, statement string"


class Statement(NamedTuple):
    """A confirmed wording in a text; ``first`` and ``last`` count the text's words, ``start`` and ``end`` its characters."""

    excess: float
    first: int
    last: int
    license: str
    likeness: float
    saved: float
    differences: list[str]
    start: int
    end: int


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _alignment(wording: list[str], words: list[str], cue: int) -> list[tuple[int, int]]:
    """Places (in the wording, in the words) of the equal words where a wording fits best around the word ``cue``.

    The best fit has the most equal words less ``LEAST_LIKENESS`` for each
    word added between them, so a fit that is like enough is never passed over.
    """
    places: dict[str, list[int]] = {}
    for i, word in enumerate(wording):
        places.setdefault(word, []).insert(0, i)
    # By the last equal word's place in the wording: worth of the fit, raised by its place in the words to compare fits that end apart.
    worth, paths = [float("-inf")] * len(wording), [None] * len(wording)
    best, best_path = 0.0, None
    for j, word in enumerate(words):
        for i in places.get(word, ()):
            before = max(range(i), key=worth.__getitem__, default=None)
            value, path = (float("-inf"), None) if before is None else (worth[before] - LEAST_LIKENESS * (j - 1), paths[before])
            if j - i <= cue and value <= 0:
                value, path = 0.0, None
            value += 1
            if value + LEAST_LIKENESS * j > worth[i]:
                worth[i], paths[i] = value + LEAST_LIKENESS * j, (i, j, path)
                if value > best and j + len(wording) - 1 - i >= cue:
                    best, best_path = value, paths[i]
    pairs = []
    while best_path:
        i, j, best_path = best_path
        pairs.append((i, j))
    return pairs[::-1]


class Recogniser:
    """The known wordings, each line of them a statement of its own, ready to compress with."""

    def __init__(self, wordings: dict[str, str]):
        lines = [(name, _words(line)) for name, text in wordings.items() for line in text.splitlines()]
        self.known = [(name, words, Counter(words), self._compressor(words)) for name, words in lines if words]
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        #: Most words that a statement can span.
        self.reach = int(max((len(words) for _, words, _, _ in self.known), default=0) / LEAST_LIKENESS)

    @staticmethod
    def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
        raw = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False)

    def _saved(self, compressor: zstandard.ZstdCompressor, words: list[str]) -> float:
        """Share of the compressed bytes that a wording saves."""
        data = " ".join(words).encode()
        return 1 - len(compressor.compress(data)) / len(self.plain.compress(data))

    def _around(self, words: list[str], cue: int) -> tuple | None:
        """The best confirmed wording around the word ``cue``: all of a Statement but its characters."""
        counts, best = Counter(words), None
        likely = [k for k in self.known if (k[2] & counts).total() >= LEAST_LIKENESS * len(k[1])]
        ranked = sorted(((self._saved(k[3], words), k) for k in likely), key=lambda r: -r[0])
        for saving, (name, wording, _, compressor) in ranked:
            if best and saving < CLEARLY_LESS * ranked[0][0]:
                break
            if not (pairs := _alignment(wording, words, cue)):
                continue
            first, last = pairs[0][1], pairs[-1][1]
            kept, equal = {i for i, _ in pairs}, {j for _, j in pairs}
            added = [words[j] for j in range(first, last) if j not in equal]
            likeness = len(pairs) / (len(wording) + len(added))
            excess = round(len(pairs) - LEAST_LIKENESS * (len(wording) + len(added)), 9)
            if likeness < LEAST_LIKENESS:
                continue
            saved = self._saved(compressor, words[first : last + 1])
            if best is None or (excess, saved) > (best[0], best[5]):
                differences = [f"-{w}" for i, w in enumerate(wording) if i not in kept] + [f"+{w}" for w in added]
                best = (excess, first, last, name, likeness, saved, differences)
        return best

    def recognise(self, text: str) -> list[Statement]:
        """All statements in a text, in order. Where two overlap, the one with more words beyond the least likeness stands."""
        cues = [m.start() for m in _CUE.finditer(text)]
        if not cues:
            return []
        starts, ends = array("q"), array("q")
        for m in _WORD.finditer(_MARK.sub(lambda m: " " * len(m[0]), text)):
            starts.append(m.start())
            ends.append(m.end())
        pending = sorted({bisect_right(starts, c) - 1 for c in cues} - {-1})
        found: list[Statement] = []
        while pending:
            hits = []
            for cue in pending:
                at = bisect_right(found, cue, key=lambda s: s.first)
                low = max(cue - self.reach, found[at - 1].last + 1 if at else 0)
                high = min(cue + self.reach + 1, found[at].first if at < len(found) else len(starts))
                if hit := self._around([text[starts[k] : ends[k]].lower() for k in range(low, high)], cue - low):
                    excess, first, last, *rest = hit
                    end = _CLOSING.match(text, ends[low + last]).end()
                    hits.append((cue, Statement(excess, low + first, low + last, *rest, starts[low + first], end)))
            pending = []
            for cue, hit in sorted(hits, key=lambda h: (-h[1].excess, h[1].first)):
                at = bisect_right(found, hit.last, key=lambda s: s.first)
                if not at or found[at - 1].last < hit.first:
                    found.insert(at, hit)
                elif not any(s.first <= cue <= s.last for s in found[max(at - 2, 0) : at]):
                    pending.append(cue)
        return found


def scan(docs: DataFrame, wordings: dict[str, str] | None = None) -> DataFrame:
    """One row per licence statement in ``docs`` (doc_id, text).

    A statement may run over several lines, with or without comment marks,
    and a line may hold several. ``line`` is the one it starts in, counted
    from 0; ``likeness`` is 1 for the known wording itself, whatever stands
    around it, and ``differences`` lists its missing (-) and added (+) words.
    Null texts and texts without a statement give no row; repeated rows
    repeat theirs.
    """
    wordings = wordings or WORDINGS

    def recognised(batches):
        recogniser = Recogniser(wordings)
        for batch in batches:
            found = []
            for doc_id, text in batch.itertuples(index=False):
                line, counted = 0, 0
                for s in recogniser.recognise(text):
                    line, counted = line + text.count("\n", counted, s.start), s.start
                    found.append((doc_id, line, s.license, s.likeness, s.saved, s.differences, text[s.start : s.end]))
            yield pd.DataFrame(found, columns=["doc_id", "line", "license", "likeness", "saved", "differences", "statement"])

    return docs.select("doc_id", "text").where(F.col("text").rlike(CUES)).mapInPandas(recognised, FOUND)
