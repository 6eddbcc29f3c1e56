"""Licence scans: notice phrases and identifier tags in documents.

A text becomes lower-case words, and one Aho-Corasick automaton finds all notice
phrases in a single pass. Where it finds an identifier tag
(``SPDX-License-Identifier:``), the licence expression behind it is read with a
shunting-yard parser: ``or`` gives the freest of its licences, ``and`` the
strictest, ``with`` an exception that loosens a licence.

``score`` says how free the text is to use, from 0 (reserved) to 1 (permissive),
by the strictest notice found (a notice inside a longer one doesn't count); texts without any notice get ``UNKNOWN``.

Defined results: null and wordless texts have no notices; broken expressions
count as far as their licences can be read.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.llm.tables import read_corpus
from kairos.session import ship_package

#: Phrases whose every place is counted, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further notice phrases.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
    # How the texts of common licences begin.
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: How free texts under a licence are to use, by the start of its identifier.
FREEDOM = {
    "0bsd": 1.0, "agpl": 0.2, "apache": 1.0, "bsd": 1.0, "cc-by": 0.9, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.6,
    "cc0": 1.0, "epl": 0.5, "gpl": 0.3, "isc": 1.0, "lgpl": 0.5, "mit": 1.0, "mpl": 0.6, "public-domain": 1.0,
    "reserved": 0.0, "unlicense": 1.0, "zlib": 1.0,
}
UNKNOWN = 0.5
EXCEPTION = 0.2

TAG = "spdx license identifier"
_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*((?:(?!spdx-license-identifier:)[^\r\n])+)", re.IGNORECASE | re.ASCII)
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

#: Maps every ASCII character that is no letter or digit to a space, and A-Z to a-z.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _known_start(licence: str) -> str | None:
    name = licence.lower()
    return max((k for k in FREEDOM if name == k or re.match(rf"{re.escape(k)}[-0-9.+]", name)), key=len, default=None)


def freedom(licence: str) -> float:
    """The value of the longest known start of an identifier."""
    return FREEDOM.get(_known_start(licence), UNKNOWN)


def _is_identifier(word: str) -> bool:
    """Whether a word behind an operator goes on with the expression, and not with prose (``or later``)."""
    return _known_start(word) is not None or re.fullmatch(r"(?=.*[a-z])[a-z0-9.+:]+-[a-z0-9.+:-]+", word) is not None


def evaluate_expression(expression: str) -> tuple[list[str], float | None]:
    """Licences named by an expression, and its freedom; ``None`` if it names none."""
    names: list[str] = []
    values: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        if operator in _PRECEDENCE and len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append({"or": max, "and": min, "with": lambda a, _: min(1.0, a + EXCEPTION)}[operator](left, right))

    was_value = False
    for symbol in _SYMBOL.findall(expression):
        word = symbol.lower()
        if word in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            was_value = False
        elif symbol == "(":
            if was_value:
                break
            operators.append(symbol)
        elif symbol == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
            was_value = True
        elif was_value:  # two names in a row: prose has begun
            break
        elif operators and operators[-1] != "(" and not _is_identifier(word):
            operators.pop()
            break
        else:
            if not operators or operators[-1] != "with":
                names.append(word)
            values.append(freedom(word))
            was_value = True
    while operators:
        apply()
    return names, values[0] if values else None


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None) -> dict:
    """Notices of one text; see :func:`scan_licenses`."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    spaced = (b" " + b" ".join(words) + b" ").decode("utf-8", "surrogatepass")
    label_of = {**BASE_PHRASES, **NOTICE_PHRASES}
    starts, base, found, tagged = [], set(), [], False
    for end, phrase in _automaton().iter(spaced):
        start = end - len(phrase) - 1
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            starts.append(start)
            base.add(BASE_PHRASES[phrase])
        found.append((start, -end, label_of[phrase]))
    labels, values, reached = {label for _, _, label in found}, [], 0
    for _, end, label in sorted(found):
        if -end > reached:
            values.append(freedom(label))
            reached = -end
    for expression in _TAG_LINE.findall(text) if tagged else []:
        names, value = evaluate_expression(expression)
        labels.update(names)
        values += [value] if value is not None else []
    return {
        "n_words": len(words), "n_base": len(starts),
        "first_word": spaced.count(" ", 0, min(starts)) if starts else None,
        "last_word": spaced.count(" ", 0, max(starts)) if starts else None,
        "base_labels": sorted(base), "labels": sorted(base | labels), "score": min(values, default=UNKNOWN),
    }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``licenses``.

    ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and
    ``last_word`` (their first and last start, in words), ``base_labels``,
    ``labels`` and ``score``.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
                  "labels array<string>, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan_text(t) for t in texts], columns=[
            "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("licenses", scan("text"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of base notices, all licence labels, and how free the text is to use."""
    x = "licenses"
    return scan_licenses(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[f"{x}.{c}" for c in ("n_words", "n_base", "first_word", "last_word")],
        F.array_join(f"{x}.base_labels", ",").alias("base_labels"), F.array_join(f"{x}.labels", ",").alias("labels"),
        f"{x}.score")
