"""License scan with marked-up templates.

A template is license wording with two kinds of marked regions: ``[[...]]`` may be
missing, ``{{n}}`` stands for up to n words of any kind (names, years). It is
compiled to an automaton over words. A text is accepted where all mandatory
wording stands, word for word and in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradewise.llm.texts import BYTE_CODES, Rolling, Texts, mix, pieces

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# GNU licenses: label, name, short name, versions.
GNU = (("gpl", "general public license", "gpl", ("1", "2", "3")),
       ("lgpl", "lesser general public license", "lgpl", ("2 1", "3")),
       ("lgpl", "library general public license", "library gpl", ("2",)),
       ("agpl", "affero general public license", "agpl", ("3",)))
# Creative Commons terms after "attribution", by the letters that stand for them.
TERMS = {"sa": ("sharealike", "share alike"), "nd": ("noderivatives", "noderivs", "no derivatives"),
         "nc": ("noncommercial", "non commercial")}


def gnu_templates() -> Iterator[tuple[str, str]]:
    """Notices that name a GNU license and its version, in either order."""
    for family, name, short, versions in GNU:
        for version in versions:
            label = f"{family}-{version.replace(' ', '.')}"
            for number in (f"version {version}", f"v{version}", f"v {version}", version):
                yield label, f"""gnu {name} [[{short}]] [[as published by the free software foundation]] [[either]]
                    {number}"""
                yield label, f"gnu {short} {number}"
            yield label, f"version {version} [[0]] [[of the license]] [[or any later version]] of the gnu {name}"
            yield label, f"license identifier {short} {version}"
            for before in ("the", "under", "gnu", "license"):
                yield label, f"{before} {short}v{version}"


def creative_commons_templates() -> Iterator[tuple[str, str]]:
    """Notices of the attribution licenses, written out or in letters.

    A version or the word license ends the terms, so that a license is not taken for one with fewer terms.
    """
    for letters in ("", "sa", "nd", "nc", "nc sa", "nc nd"):
        label = "-".join(["cc-by", *letters.split()])
        names = [""]
        for part in letters.split():
            names = [f"{name} {term}" for name in names for term in TERMS[part]]
        for end in ("license", "licence", "1 0", "2 0", "2 5", "3 0", "4 0"):
            yield label, f"cc by {letters} {end}"
            for name in names:
                yield label, f"creative commons attribution {name} {end}"


# Public license notices and texts: (label, template). Holders' names are replaceable.
TEMPLATES = (
    ("mit", "[[released]] under the [[terms of the]] mit license"),
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
        software and to permit persons to whom the software is furnished to do so subject to the following
        conditions the above copyright notice and this permission notice [[including the next paragraph]] shall be
        included in all copies or substantial portions of the software"""),
    ("mit", """without warranty of any kind express or implied including but not limited to the warranties of
        merchantability fitness for a particular purpose and noninfringement in no event shall {{15}} be liable for any
        claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in
        connection with the software or the use or other dealings in the software"""),
    ("isc", """permission to use copy modify and [[or]] distribute this software for any purpose with or without fee
        is hereby granted provided that the above copyright notice and this permission notice appear in all
        copies"""),
    ("bsd", """redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met [[1]] redistributions of source code must retain the above copyright
        notice this list of conditions and the following disclaimer"""),
    ("bsd", """redistributions in binary form must reproduce the above copyright notice this list of conditions and the
        following disclaimer in the documentation and or other materials provided with the distribution [[3]] [[4]]
        neither the name of {{15}} nor the names of [[its]] [[their]] contributors may be used to endorse or promote
        products derived from this software without specific prior written permission"""),
    ("bsd", """all advertising materials mentioning features or use of this software must display the following
        acknowledgement this product includes software developed by {{15}} neither the name of"""),
    ("bsd", "under [[a]] [[the]] bsd license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("apache-2", "apache license [[version]] 2 [[0]] [[the license]]"),
    ("apache-2", "apache 2 0 license"),
    ("apache-2", """copyright {{15}} licensed under the apache license version 2 0 the license you may not use this file
        except in compliance with the license"""),
    ("mpl-1.1", "mozilla public license [[version]] 1 1"),
    ("mpl-2", "mozilla public license [[version]] [[v]] 2 [[0]]"),
    ("mpl-2", "mozilla public license v2 [[0]]"),
    ("epl-1", "eclipse public license [[version]] [[v]] 1 [[0]]"),
    ("epl-2", "eclipse public license [[version]] [[v]] 2 [[0]]"),
    ("boost-1", "boost software license [[version]] 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", """this software is provided as is without any express or implied warranty in no event will {{15}} be held
        liable for any damages arising from the use of this software"""),
    ("hpnd", """permission notice appear in supporting documentation and that the name of {{15}} not be used in advertising
        or publicity pertaining to distribution of the software without specific [[written]] prior [[written]]
        permission"""),
    ("postgresql", """and this paragraph and the following two paragraphs appear in all copies in no event shall {{15}} be
        liable to any party for direct indirect special incidental or consequential damages"""),
    ("zlib", """permission is granted to anyone to use this software for any purpose including commercial applications
        and to alter it and redistribute it freely"""),
    ("cc0", "creative commons [[cc0]] [[1 0]] [[universal]] public domain dedication"),
    ("cc0", "cc0 1 0"),
    *gnu_templates(),
    *creative_commons_templates(),
    ("cc-by-nc", "licensed under [[a]] [[the]] [[creative commons]] cc by nc [[4 0]]"),
    ("cc-by-nc", """licensed under [[a]] [[the]] creative commons attribution noncommercial [[4 0]] [[international]]
        license"""),
)

# Every ASCII character but digits and letters parts words.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
SEED_WORDS = 2


class Step(NamedTuple):
    """One state: reads ``word`` (None: any word) and goes on; ``skip`` leads on without reading."""

    word: str | None
    skip: int | None


def compile_template(template: str) -> list[Step]:
    """The automaton's states in order; the state after the last accepts."""
    steps: list[Step] = []
    for optional, gap, words in re.findall(r"\[\[(.*?)\]\]|\{\{(\d+)\}\}|((?:(?!\[\[|\{\{).)+)", template, re.S):
        if gap:
            steps += [Step(None, len(steps) + int(gap))] + [Step(None, len(steps) + int(gap))] * (int(gap) - 1)
        else:
            for i, word in enumerate((optional or words).split()):
                steps.append(Step(word, len(steps) + len(optional.split()) if optional and not i else None))
    return steps


def reach(steps: list[Step], states: set[int]) -> set[int]:
    """The states and all that they lead to without reading a word."""
    todo, seen = list(states), set(states)
    while todo:
        at = todo.pop()
        to = steps[at].skip if at < len(steps) else None
        if to is not None and to not in seen:
            seen.add(to)
            todo.append(to)
    return seen


def accepts(steps: list[Step], words: list[str]) -> int:
    """How many words the longest accepted run from the first word on has; 0 if none."""
    states, longest = reach(steps, {0}), 0
    for i, word in enumerate(words, 1):
        states = reach(steps, {s + 1 for s in states if s < len(steps) and steps[s].word in (None, word)})
        if not states:
            break
        if len(steps) in states:
            longest = i
    return longest


def seed(steps: list[Step]) -> tuple[int, int, tuple[str, ...]]:
    """The longest-lettered run of SEED_WORDS mandatory words, with the least and most words before it.

    Long words are rare, so fewer places need the automaton.
    """
    optional = {i for at, step in enumerate(steps) if step.skip is not None for i in range(at, step.skip)}
    runs = [at for at in range(len(steps) - SEED_WORDS + 1) if not optional & set(range(at, at + SEED_WORDS))]
    if not runs:
        raise ValueError(f"a template needs {SEED_WORDS} mandatory words in a row")
    at = max(runs, key=lambda at: sum(len(s.word) for s in steps[at:at + SEED_WORDS]))
    return at - len(optional & set(range(at))), at, tuple(s.word for s in steps[at:at + SEED_WORDS])


def phrase_code(words: tuple[str, ...]) -> np.uint64:
    return word_codes(Texts(pa.array([" ".join(words)]), lower=True))[1].span(np.array([0]), np.array([len(words)]))[0]


def word_codes(texts: Texts) -> tuple[tuple[np.ndarray, np.ndarray], Rolling]:
    start, end = texts.words(SEPARATORS)
    return (start, end), Rolling(mix(Rolling(BYTE_CODES[texts.data]).span(start, end)))


def license_report(docs: DataFrame, templates=TEMPLATES, phrases=PHRASES) -> DataFrame:
    """Licenses named in each row of ``doc_id, text``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of plain
    phrases; ``labels`` adds accepted templates. ``score`` is 1 if a template is
    accepted, 0.5 for a phrase alone, else 0. A NULL or empty text names none;
    repeated rows are each reported; other columns are ignored.
    """
    compiled = [(label, steps := compile_template(t), *seed(steps)) for label, t in templates]
    seeds = [(phrase_code(words), label, steps, least, most) for label, steps, least, most, words in compiled]
    seed_codes = np.unique(np.array([s[0] for s in seeds], np.uint64))
    plain = [(phrase_code(tuple(p.split())), len(p.split()), label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = Texts(batch.column("text"), lower=True)
            (start, end), rolling = word_codes(texts)
            owner, n = texts.owner(start), len(start)
            counts = texts.per_text(owner)
            first = np.concatenate([[0], np.cumsum(counts)])
            found: dict[int, list[tuple[int, str]]] = {}
            labels: dict[int, set[str]] = {}

            def places(code: np.uint64, length: int) -> list[int]:
                at = np.arange(max(n - length + 1, 0))
                at = at[rolling.span(at, at + length) == code]
                return at[owner[at] == owner[at + length - 1]].tolist()

            for code, length, label in plain:
                for at in places(code, length):
                    found.setdefault(int(owner[at]), []).append((at - int(first[owner[at]]), label))
            at = np.arange(max(n - SEED_WORDS + 1, 0))
            at = at[owner[at] == owner[at + SEED_WORDS - 1]]
            spans = rolling.span(at, at + SEED_WORDS)
            hit = np.flatnonzero(seed_codes[np.minimum(np.searchsorted(seed_codes, spans), len(seed_codes) - 1)] == spans)
            at_seed: dict[int, list[int]] = {}
            for code, place in zip(spans[hit].tolist(), at[hit].tolist()):
                at_seed.setdefault(code, []).append(place)
            for code, label, steps, least, most in seeds:
                for at in at_seed.get(int(code), ()):
                    text = int(owner[at])
                    for begin in range(max(at - most, int(first[text])), at - least + 1):
                        to = min(begin + len(steps), int(first[text + 1]))
                        words = [texts.data[start[i]:end[i]].tobytes().decode() for i in range(begin, to)]
                        if accepts(steps, words):
                            labels.setdefault(text, set()).add(label)
                            break
            rows = []
            for i in range(texts.n):
                base = found.get(i, [])
                names = {label for _, label in base}
                spots = [at for at, _ in base]
                rows.append((len(base), min(spots, default=None), max(spots, default=None), ",".join(sorted(names)),
                             ",".join(sorted(names | labels.get(i, set()))),
                             1.0 if i in labels else 0.5 if base else 0.0))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
                                 "first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document in ``folder``."""
    return license_report(spark.read.parquet(f"{folder}/documents.parquet"))
