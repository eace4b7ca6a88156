"""License notices found by template markup.

A template is a notice in which ``<<optional>> ... <</optional>>`` encloses
words that may be left out and ``<<any N>>`` stands for up to N words of any
kind. It is compiled into an automaton over words and accepts a text in which
all its other words stand in order, with nothing else between them. Beside the
templates, short phrases label a text wherever their words stand together.

Words are runs of digits, letters and characters beyond ASCII, with A-Z in
lower case. Null and empty texts have no words, no labels and a score of 0;
repeated rows get the same labels each; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fuelscope.llm.common import documents_table, text_slices
from fuelscope.session import ship_package

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label -> (words that every text with this notice has together, template).
TEMPLATES = {
    "apache-2.0": ("apache license", "licensed under the apache license version 2 0"
                   "<<optional>> the license<</optional>>"),
    "gpl-3.0": ("gnu general public license", "<<optional>>this <<any 3>> is<</optional>> licensed under the"
                " gnu general public license version 3"),
    "cc-by-nc-4.0": ("cc by nc", "licensed under <<optional>>a <</optional>>cc by nc 4 0"),
    "cc-by-4.0": ("cc by 4", "licensed under <<optional>>a <</optional>>cc by 4 0"),
    "mit-notice": ("mit license", "<<optional>>released<</optional>><<optional>>licensed<</optional>>"
                   " under the mit license"),
    "mit-text": ("permission is hereby granted free of charge", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including
        without limitation the rights to use copy modify merge publish distribute sublicense and or sell
        copies of the software and to permit persons to whom the software is furnished to do so subject to
        the following conditions the above copyright notice and this permission notice
        <<optional>>including the next paragraph<</optional>> shall be included in all copies or substantial
        portions of the software the software is provided as is without warranty of any kind express or
        implied including but not limited to the warranties of merchantability fitness for a particular
        purpose and noninfringement in no event shall <<any 10>> be liable for any claim damages or other
        liability whether in an action of contract tort or otherwise arising from out of or in connection
        with the software or the use or other dealings in the software"""),
}

_BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met <<any 1>> redistributions of source code must retain the above copyright notice <<any 3>>
    this list of conditions and the following disclaimer <<any 1>> redistributions in binary form must reproduce the above
    copyright notice this list of conditions and the following disclaimer in the documentation and or other materials
    provided with the distribution"""
_ENDORSE = """<<any 25>> used to endorse or promote products derived from this software without
    <<optional>>specific<</optional>> prior written permission"""


def _gnu_notices() -> Iterator[tuple[str, str, str]]:
    for label, name, version in [
            ("gpl-2.0", "general", "2"), ("gpl-3.0", "general", "3"), ("agpl-3.0", "affero general", "3"),
            ("lgpl-2.0", "library general", "2"), ("lgpl-2.0", "lesser general", "2 of the license"),
            ("lgpl-2.1", "lesser general", "2 1"), ("lgpl-3.0", "lesser general", "3")]:
        key = f"gnu {name} public license"
        yield label, key, f"""under the terms of the {key} <<optional>>gpl<</optional>> as published by the free software
            foundation <<any 3>> version {version}"""
        yield label, key, f"""under <<optional>>the terms of<</optional>> the {key}
            <<optional>>gpl<</optional>><<optional>>lgpl<</optional>><<optional>>agpl<</optional>>
            <<optional>>v<</optional>><<optional>>version<</optional>> {version}"""
        yield label, key, f"under <<optional>>the terms of<</optional>> the {key} v{version}"
        yield label, key, f"under the terms of version {version} of the {key}"
        yield label, key, f"{key} version {version} <<any 3>> copyright <<any 4>> free software foundation"


def _creative_commons_notices() -> Iterator[tuple[str, str, str]]:
    alike, trade, fixed = ["sharealike", "share alike"], ["noncommercial", "non commercial"], [
        "noderivatives", "no derivatives", "noderivs"]
    for short, parts in [("by", []), ("by sa", [alike]), ("by nd", [fixed]), ("by nc", [trade]),
                         ("by nc sa", [trade, alike]), ("by nc nd", [trade, fixed])]:
        for version in ("4 0", "3 0", "2 5", "2 0"):
            label = f"cc-{short.replace(' ', '-')}-{version.replace(' ', '.')}"
            yield label, f"cc {short} {version}", f"under <<any 2>> cc {short} {version}"
            yield label, "creativecommons org licenses", f"creativecommons org licenses {short} {version}"
            for words in product(["creative commons attribution"], *parts):
                yield label, "creative commons attribution", f"""{' '.join(words)} <<optional>>international<</optional>>
                    <<optional>>public<</optional>> <<optional>>license<</optional>> <<optional>>cc {short}<</optional>>
                    <<optional>>version<</optional>> {version}"""


# (label, words as above, template) of the standard notices and texts.
NOTICES = [
    *_gnu_notices(),
    *_creative_commons_notices(),
    ("cc0-1.0", "cc0 1 0", "cc0 1 0 universal"),
    ("cc0-1.0", "publicdomain zero 1 0", "creativecommons org publicdomain zero 1 0"),
    ("apache-2.0", "apache license", "under <<optional>>the terms of<</optional>> the apache license <<any 1>> 2 0"),
    ("apache-2.0", "apache license", "apache license version 2 0 january 2004"),
    ("apache-2.0", "apache 2 0", "under the apache 2 0 license"),
    ("bsd-2-clause", "redistribution and use in source and binary forms", f"{_BSD} this software is provided by"),
    ("bsd-3-clause", "redistribution and use in source and binary forms", f"{_BSD} {_ENDORSE}"),
    ("bsd-4-clause", "redistribution and use in source and binary forms", f"""{_BSD} <<any 1>> all advertising materials
        mentioning features or use of this software must display the following <<any 40>> {_ENDORSE}"""),
    ("bsd-2-clause", "bsd 2 clause", "under <<any 2>> bsd 2 clause"),
    ("bsd-3-clause", "bsd 3 clause", "under <<any 2>> bsd 3 clause"),
    ("bsd-notice", "bsd license", "under <<any 1>> bsd license"),
    ("bsd-notice", "bsd style license", "governed by a bsd style license"),
    ("isc", "for any purpose with or without fee is hereby granted", """permission to use copy modify <<any 2>> distribute this
        software <<any 3>> for any purpose with or without fee is hereby granted provided that the above copyright notice and
        this permission notice appear in all copies"""),
    ("isc", "isc license", "under the isc license"),
    ("mpl-2.0", "mozilla public license", "the terms of the mozilla public license <<any 1>> 2 0"),
    ("mpl-2.0", "mozilla public license", "under the mozilla public license <<any 1>> 2 0"),
    ("mpl-2.0", "mozilla public license", "mozilla public license version 2 0 <<any 1>> 1 definitions"),
    ("mpl-1.1", "mozilla public license", "subject to the mozilla public license version 1 1"),
]

# Every byte outside a word becomes a blank; A-Z become a-z. Bytes from 128 on
# belong to characters beyond ASCII.
_FOLD = bytes(b if b >= 128 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if 65 <= b <= 90 else 32
              for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Automaton:
    """States 0..n stand between words; ``None`` as a word accepts any."""

    words: list[bytes | None] = field(default_factory=list)
    jumps: dict[int, list[int]] = field(default_factory=dict)
    required: list[int] = field(default_factory=lambda: [0])

    @classmethod
    def compile(cls, template: str) -> Automaton:
        made, opened = cls(), []
        for markup, word in re.findall(r"<<(.+?)>>|([^\s<>]+)", template):
            if word:
                made._add(word.encode(), not opened)
            elif markup == "optional":
                opened.append(len(made.words))
            elif markup == "/optional":
                made.jumps.setdefault(opened.pop(), []).append(len(made.words))
            else:
                first, count = len(made.words), int(markup.split()[1])
                for _ in range(count):
                    made._add(None, False)
                for state in range(first, first + count):
                    made.jumps.setdefault(state, []).append(first + count)
        return made

    def _add(self, word: bytes | None, required: bool) -> None:
        self.words.append(word)
        self.required.append(self.required[-1] + required)

    def _reach(self, states: Iterable[int]) -> set[int]:
        reached, todo = set(), list(states)
        while todo:
            state = todo.pop()
            if state not in reached:
                reached.add(state)
                todo += self.jumps.get(state, [])
        return reached

    def share(self, text: list[bytes]) -> float:
        """Largest share of the required words met in order from any start; 1.0 if accepted."""
        end, best, begin = len(self.words), 0, self._reach([0])
        heads = {self.words[s] for s in begin if s < end}
        for start, word in enumerate(text):
            if None not in heads and word not in heads:
                continue
            states, at = begin, start
            while states:
                best = max(best, *(self.required[s] for s in states))
                if end in states:
                    return 1.0
                if at == len(text):
                    break
                states = self._reach(s + 1 for s in states if s < end and self.words[s] in (None, text[at]))
                at += 1
        return best / self.required[-1]


_COMPILED: dict[bytes, list[tuple[str, Automaton]]] = {}


def _compiled() -> dict[bytes, list[tuple[str, Automaton]]]:
    """The templates by the words that their texts have together."""
    if not _COMPILED:
        for label, key, template in [*((label, *t) for label, t in TEMPLATES.items()), *NOTICES]:
            _COMPILED.setdefault(f" {key} ".encode(), []).append((label, Automaton.compile(template)))
    return _COMPILED


def scan_text(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        key = f" {phrase} ".encode()
        at = joined.find(key)
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = joined.find(key, at + 1)
    found, score = set(base), 0.0
    for key, templates in _compiled().items():
        for label, automaton in templates if key in joined else ():
            share = automaton.share(words)
            score = max(score, share)
            if share == 1.0:
                found.add(label)
    first, last = (joined.count(b" ", 0, f(starts)) if starts else None for f in (min, max))
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(found)), score


def license_labels(docs: DataFrame) -> DataFrame:
    """Labels of every document by phrase and template.

    Returns ``doc_id, n_words, n_base`` (places of phrases), ``first_word,
    last_word`` (where the first and last such place starts), ``base_labels``,
    ``labels`` and ``score``: the largest share of a template's required words.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (keys,), texts in text_slices(batches):
            columns = [keys, *zip(*map(scan_text, texts))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
             "base_labels string, labels string, score double")


def license_labels_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return license_labels(documents_table(spark, base_dir))
