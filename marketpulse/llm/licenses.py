"""Licence scan: find licence tags and notice phrases, and evaluate licence expressions.

One Aho-Corasick automaton finds all phrases in a single pass over a text's words. Where it meets an identifier
tag, the expression behind the tag is parsed with the shunting-yard method ("with" binds closest, then "and",
then "or") and evaluated against the licences that the corpus may use.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are counted and located, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Longer notices that name a licence exactly.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license version 2 0": "mpl-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc0 1 0": "cc0-1.0",
}
TAG = "spdx license identifier"
#: Labels that name no licence: beside a licence expression they forbid nothing.
NO_LICENCE = frozenset({"reserved"})
#: Licences that allow use of the text; every other label does not.
ALLOWED = frozenset({"apache-2.0", "mit", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc-by", "cc-by-4.0", "cc0-1.0"})

REPORT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "allowed boolean, score double"
)

_TAG_TEXT = re.compile(rb"spdx-license-identifier:([^\n]*)")
_TOKEN = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+-]*)")
_BINDING = {"or": 1, "and": 2, "with": 3}
#: Lower-cases A to Z and turns every ASCII character that is no letter or digit into a space.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def parse_expression(text: str) -> list[str]:
    """The longest valid licence expression at the start of a text, in postfix order; empty if there is none."""
    output: list[str] = []
    waiting: list[str] = []
    best: list[str] = []
    operand_next, at = True, 0
    while match := _TOKEN.match(text, at):
        token, at = match[1], match.end()
        if token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")":
            if operand_next or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif token in _BINDING:
            if operand_next:
                break
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            if not operand_next:
                break
            output.append(token)
            operand_next = False
        if not operand_next and "(" not in waiting:
            best = output + waiting[::-1]
    return best


def evaluate(postfix: list[str], allowed: frozenset[str] = ALLOWED) -> tuple[bool, set[str]]:
    """Whether the expression allows use, and the licences it names. An exception after "with" only adds rights."""
    stack: list[tuple[bool, set[str]]] = []
    for token in postfix:
        if token in _BINDING:
            (right, more), (left, names) = stack.pop(), stack.pop()
            both = names if token == "with" else names | more
            stack.append(({"or": left or right, "and": left and right, "with": left}[token], both))
        else:
            stack.append((token in allowed, {token}))
    return stack.pop()


def _unnamed(base: set[str], notices: set[str], identifiers: set[str]) -> set[str]:
    """The licences of phrases and notices that no identifier of an expression names.

    `gpl-2.0-only` names the notice `gpl-2.0`. A base phrase is less exact: `gpl` also stands in the name of the LGPL.
    """
    exact = [f"{x.replace('+', '-')}-" for x in identifiers]
    left = {x for x in notices if not any(y.startswith(f"{x}-") for y in exact)}
    return left | {x for x in base - NO_LICENCE if not any(f"{x}-" in y for y in exact)}


class Scanner:
    def __init__(self, base: dict[str, str], notices: dict[str, str], allowed: frozenset[str]):
        self.base, self.notices, self.allowed = base, notices, allowed
        self.automaton = ahocorasick.Automaton()
        for phrase in {*base, *notices, TAG}:
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def __call__(self, text: str | None) -> tuple:
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.translate(_TO_WORDS).split()
        line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
        places: list[int] = []
        base: set[str] = set()
        noticed: set[str] = set()
        stated: set[str] = set()
        usable, mentioned, word, done = True, False, 0, 0
        for end, phrase in self.automaton.iter(line):
            if phrase in self.base:
                word += line.count(" ", done, end)
                done = end
                places.append(word - phrase.count(" ") - 1)
                base.add(self.base[phrase])
            if phrase in self.notices:
                noticed.add(self.notices[phrase])
            mentioned |= phrase == TAG
        for match in _TAG_TEXT.finditer(raw.lower()) if mentioned else ():
            if postfix := parse_expression(match[1].decode("utf-8", "replace")):
                allowed, found = evaluate(postfix, self.allowed)
                usable &= allowed
                stated |= found
        labels = base | noticed | stated
        usable &= (_unnamed(base, noticed, stated) if stated else labels) <= self.allowed
        score = 1.0 if stated else 0.9 if noticed else 0.5 if base else 0.0
        first, last = (min(places), max(places)) if places else (None, None)
        return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), usable, score


def scan_licenses(
    docs: DataFrame,
    base: dict[str, str] = BASE_PHRASES,
    notices: dict[str, str] = NOTICES,
    allowed: frozenset[str] = ALLOWED,
) -> DataFrame:
    """Per row of `docs`: its doc_id and what the scan found.

    `n_base`, `first_word` and `last_word` count and locate the base phrases (null when there are none). `labels`
    adds the licences named by notices and tags; `allowed` tells whether they let the text be used (true when
    none is named): every expression must, and so must each licence that only a notice or phrase names. `score` is how exact the evidence is: 1 a valid tag, 0.9 a notice, 0.5 a base phrase, else 0.
    A null text is an empty one; repeated rows each get a result; other columns aren't read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(base, notices, allowed)
        names = [x.split()[0] for x in REPORT.split(", ")]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.bool_(), pa.float64()]
        for batch in batches:
            found = list(zip(*(scan(x.as_py()) for x in batch.column(1)))) or [()] * len(kinds)
            columns = [pa.array(x, kind) for x, kind in zip(found, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, {REPORT}")
