"""Licences named in texts: notices found by Aho-Corasick, expressions evaluated.

One automaton looks for all phrases at once in a text's words.  Some phrases are
notices, which name a licence themselves.  Others are tags that a licence
expression follows, such as ``SPDX-License-Identifier: MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``.  A shunting-yard parser evaluates these to the duty
that they put on whoever reuses the text: ``OR`` leaves the choice, ``AND`` binds
to both, and an exception eases the licence before ``WITH``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtcast.llm.batches import add_columns

# Phrases whose places are counted, with their labels.
COUNTED = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notices: licence names and opening words of licence texts.
NOTICES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "bsd license": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc0 1 0": "cc0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
# A licence expression follows these after a colon.
TAGS = ["spdx license identifier", "license expression", "packagelicensedeclared", "packagelicenseconcluded"]

# What reuse demands: nothing, naming the authors, sharing changes to the files,
# sharing the whole work, sharing it with users of a network too or no free use.
FREE, NOTICE, FILES, WORK, NETWORK = 0.1, 0.25, 0.5, 0.75, 1.0
DUTIES = {
    "0bsd": FREE, "cc0": FREE, "unlicense": FREE,
    "apache": NOTICE, "bsd": NOTICE, "bsl": NOTICE, "cc-by": NOTICE, "isc": NOTICE, "mit": NOTICE, "zlib": NOTICE,
    "epl": FILES, "lgpl": FILES, "mpl": FILES,
    "cc-by-sa": WORK, "eupl": WORK, "gpl": WORK,
    "agpl": NETWORK, "cc-by-nc": NETWORK, "cc-by-nd": NETWORK, "licenseref": NETWORK,
}
BINDS = {"or": 1, "and": 2, "with": 3}

# ASCII letters in lower case and digits stay, other ASCII becomes a blank.
FLAT = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)", re.ASCII)
COLON = re.compile(rb"[\"']?[ \t]*:[ \t]*[\"']?")


@cache
def automaton() -> ahocorasick.Automaton:
    """All phrases, with whether they are counted, their label (none for tags) and number of words."""
    found = ahocorasick.Automaton()
    labelled = [(p, True, label) for p, label in COUNTED.items()] + [(p, False, label) for p, label in NOTICES.items()]
    for phrase, counted, label in labelled + [(tag, False, None) for tag in TAGS]:
        found.add_word(f" {phrase} ", (counted, label, len(phrase.split())))
    found.make_automaton()
    return found


def family(identifier: str) -> str | None:
    """The label of a licence identifier: the longest known one that it begins with."""
    parts = identifier.rstrip("+").split("-")
    known = ("-".join(parts[:n]) for n in range(len(parts), 0, -1))
    return next((name for name in known if name in DUTIES), None)


def tokens(line: str) -> Iterator[str]:
    """The expression that a lower-case line begins with, up to where it can't go on."""
    at, depth, operand, exception = 0, 0, True, False
    while match := TOKEN.match(line, at):
        token, at = match[1], match.end()
        if token in BINDS or token == ")":
            if operand or (token == ")" and not depth):
                return
            depth -= token == ")"
            operand, exception = token != ")", token == "with"
        elif not operand or (exception and token == "(") or not (exception or token == "(" or family(token)):
            return
        else:
            depth += token == "("
            operand = token == "("
            exception = False
        yield token


def evaluate(line: str) -> tuple[list[str], float] | None:
    """Labels and duty of the licence expression that ``line`` begins with, by two stacks.

    None if there is none, or if it breaks off after an operator or within brackets.
    """
    labels: list[str] = []
    duties: list[float | None] = []
    waiting: list[str] = []

    def apply() -> None:
        right, left = duties.pop(), duties.pop()
        kind = waiting.pop()
        duties.append(min(left, FILES) if kind == "with" else min(left, right) if kind == "or" else max(left, right))

    last = "("
    for token in tokens(line.lower()):
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                apply()
            waiting.append(token)
        elif last == "with":
            duties.append(None)
        else:
            labels.append(family(token))
            duties.append(DUTIES[labels[-1]])
        last = token
    if last in BINDS or last == "(" or "(" in waiting:
        return None
    while waiting:
        apply()
    return labels, duties[0]


def scan(text: bytes) -> tuple[int, list[dict], float]:
    """Number of words, licences by place, and the greatest duty of a UTF-8 text."""
    flat = text.translate(FLAT)
    words = flat.split()
    joined = f" {b' '.join(words).decode(errors='replace')} "
    places, duty, word, seen, ends = [], 0.0, -1, 0, None
    for end, (counted, label, length) in automaton().iter(joined):
        word += joined.count(" ", seen, end)  # the phrase's last word
        seen = end
        start = word - length + 1
        if label:
            places.append({"label": label, "word": start, "counted": counted})
            duty = max(duty, DUTIES[label])
            continue
        if ends is None:
            ends = [match.end() for match in re.finditer(rb"[^ ]+", flat)]
        colon = COLON.match(text, ends[word])
        stop = text.find(b"\n", ends[word])
        if colon and (found := evaluate(text[colon.end():stop if stop >= 0 else None].decode(errors="replace"))):
            places += [{"label": name, "word": start, "counted": False} for name in found[0]]
            duty = max(duty, found[1])
    return len(words), places, duty


def find_licences(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with n_words, licences and duty in place of columns of these names.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as a-z.  ``licences`` lists label, first word (from 0) and
    whether the phrase is a counted one, by place, for every notice and every
    licence of an expression.  ``duty`` is what reuse demands, from 0 (no licence
    found) to 1, by the strictest notice or expression.  A null or empty text has
    no words.  Rows that repeat are scanned one by one.
    """
    place = T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("word", T.LongType()),
        T.StructField("counted", T.BooleanType()),
    ])
    arrow_place = pa.struct([("label", pa.string()), ("word", pa.int64()), ("counted", pa.bool_())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        counts, places, duties = zip(*(scan(t or b"") for t in texts.cast(pa.binary()).to_pylist()))
        return [
            pa.array(counts, pa.int64()), pa.array(places, pa.list_(arrow_place)), pa.array(duties, pa.float64())
        ]

    return add_columns(df, text, [
        T.StructField("n_words", T.LongType()),
        T.StructField("licences", T.ArrayType(place)),
        T.StructField("duty", T.DoubleType()),
    ], compute, keep_source=False)
