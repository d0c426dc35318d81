"""Licence scans: known licence sentences, then ordered rules over their identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

# Identifier and pattern of licence sentences, as they read once normalised: lower case,
# everything but letters, digits, dots inside numbers and hyphens turned to single spaces.
SENTENCES = (
    ("apache-name", r"licensed under the apache license version (?P<v>\d(?:\.\d)?)"),
    ("apache-comply", r"you may not use this file except in compliance with the license"),
    ("apache-asis", r"distributed under the license is distributed on an as is basis"),
    ("mit-name", r"(?:released|licensed|available|distributed) under the mit license"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-notice", r"copyright notice and this permission notice shall be included in all copies"),
    ("bsd-name", r"(?:released|licensed|available|distributed) under the (?:new |simplified |2-clause |3-clause )?bsd license"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-endorse", r"neither the name of .* nor the names of its contributors may be used to endorse"),
    ("as-is", r"(?:software|material) is provided .*as is"),
    ("lgpl-name", r"gnu (?:lesser|library) general public license(?: as published by the free software foundation)?(?: either)?(?: version (?P<v>\d(?:\.\d)?))?"),
    ("agpl-name", r"gnu affero general public license(?: as published by the free software foundation)?(?: either)?(?: version (?P<v>\d))?"),
    ("gpl-name", r"gnu general public license(?: as published by the free software foundation)?(?: either)?(?: version (?P<v>\d))?"),
    ("gpl-later", r"or at your option any later version"),
    ("mpl-name", r"subject to the terms of the mozilla public license(?: v\.?| version)? ?(?P<v>\d\.\d)"),
    ("cc-name", r"(?:licensed|released|available) under (?:a |the )?(?:cc|creative commons) (?P<v>(?:by|zero|0)(?:-[a-z]{2})*(?: \d\.\d)?)"),
    ("cc-title", r"creative commons (?P<v>attribution(?:[- ](?:non-?commercial|share-?alike|no-?derivatives|no-?derivs))*(?: \d\.\d)?)"),
    ("cc0-name", r"cc0(?: (?P<v>\d\.\d))?"),
    ("isc-grant", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("boost-name", r"boost software license(?: -)?(?: version (?P<v>\d\.\d))?"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("epl-name", r"eclipse public license(?: -)?(?: v| version)?(?: ?(?P<v>\d\.\d))?"),
    ("spdx", r"spdx-license-identifier"),
    ("public-domain", r"(?:released|dedicated|placed) (?:in)?to the public domain"),
    ("reserved", r"all rights reserved"),
)
# Licence and the identifiers that show it, in this order and with nothing required between; the
# first rule that fits at a place wins, so longer ones stand before their own beginnings.
RULES = (
    ("Apache", ("apache-name", "apache-comply", "apache-asis")), ("Apache", ("apache-name",)),
    ("MIT", ("mit-grant", "mit-notice", "as-is")), ("MIT", ("mit-grant",)), ("MIT", ("mit-name",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")), ("BSD", ("bsd-name",)),
    ("LGPL-or-later", ("lgpl-name", "gpl-later")), ("LGPL", ("lgpl-name",)),
    ("AGPL-or-later", ("agpl-name", "gpl-later")), ("AGPL", ("agpl-name",)),
    ("GPL-or-later", ("gpl-name", "gpl-later")), ("GPL", ("gpl-name",)),
    ("MPL", ("mpl-name",)), ("CC", ("cc-name",)), ("CC", ("cc-title",)), ("CC0", ("cc0-name",)),
    ("ISC", ("isc-grant",)), ("BSL", ("boost-name",)), ("Zlib", ("zlib-grant",)), ("EPL", ("epl-name",)), ("", ("spdx",)),
    ("Public-Domain", ("public-domain",)), ("Proprietary", ("reserved",)),
)
_PATTERNS = tuple((name, re.compile(r"(?<![0-9a-z])" + pattern)) for name, pattern in SENTENCES)
# Each sentence holds one of these words, so that a passage without them needs no closer look.
TRIGGERS = re.compile(r"licen[sc]e|permi(?:ssion|tted)|redistribution|public\s+domain|provided|later\s+version|"
                      r"contributors|rights\s+reserved|creative\s+commons|\bcc0|under\W+(?:(?:a|the)\W+)?cc\b", re.I)
# "v. 2.0", "; either version 2" and what an SPDX line names belong to the sentence before.
_BREAK = re.compile(r"(?<=[.;:!?])(?<!\W[vV]\.)(?<!License-Identifier:)\s+(?!\s|either\b)|\n\s*\n")
_SPDX = re.compile(r"SPDX-License-Identifier:?[ \t]*([^\r\n]*)", re.I)
_CC_PARTS = (("attribution", "by"), ("non-?commercial", "nc"), ("share-?alike", "sa"), ("no-?deriv(?:ative)?s", "nd"))
_NOISE = re.compile(r"(?:[^0-9a-z.\-]|(?<!\d)\.|\.(?!\d))+")


def normalise(sentence: str) -> str:
    return _NOISE.sub(" ", sentence.lower()).strip()


def _spdx_names(expression: str) -> list[str]:
    """The licences of an SPDX expression, without exceptions to them."""
    return re.findall(r"(?!(?:AND|OR|WITH)\b)[A-Za-z0-9][A-Za-z0-9.+\-]*[A-Za-z0-9+]", re.sub(r"\bWITH\s+\S+|\*/.*|-->.*", "", expression))


def _version(name: str, version: str) -> str:
    if name == "cc-title":
        for words, short in _CC_PARTS:
            version = re.sub("[- ]?" + words, "-" + short, version)
    return version.strip("-").upper()


def sentence_ids(text: str) -> list[tuple[str, str, str]]:
    """(identifier, version, sentence) of the known licence sentences, in the order of the text."""
    if not TRIGGERS.search(text):
        return []
    found = []
    for sentence in _BREAK.split(text):
        if not TRIGGERS.search(sentence):
            continue
        plain, taken, expressions = normalise(sentence), [], iter(_SPDX.findall(sentence))
        for name, pattern in _PATTERNS:
            for m in pattern.finditer(plain):
                versions = _spdx_names(next(expressions, "")) if name == "spdx" else [_version(name, m.groupdict().get("v") or "")]
                taken += [(m.start(), name, version) for version in versions]
        found += [(name, version, sentence.strip()) for _, name, version in sorted(taken)]
    return found


def match_rules(ids: list[tuple[str, str, str]]) -> list[str]:
    """Licences in order of appearance; at each place the first rule whose identifiers all follow there."""
    out, i, names = [], 0, tuple(x[0] for x in ids)
    while i < len(names):
        for licence, sequence in RULES:
            if names[i:i + len(sequence)] == sequence:
                version = next((v for _, v, _ in ids[i:i + len(sequence)] if v), "")
                out.append("-".join(x for x in (licence, version.replace(" ", "-")) if x))
                i += len(sequence)
                break
        else:
            i += 1
    # A notice that states the version often names the licence again without it.
    return [x for x in dict.fromkeys(out) if not any(y.startswith(x + "-") for y in out)]


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as ``row`` with ``licenses``, ``sentence_ids`` and ``sentences``, all in text order.

    Whole texts are split into sentences; normalised ones that match a known
    licence sentence give its identifier, and ordered rules turn the sequence
    of identifiers into licences, each named once, with its version if stated.
    Identifiers that complete no rule stay visible in ``sentence_ids``. Null texts and those
    without licence sentences have empty arrays. Rows are neither moved nor merged.
    """
    @F.pandas_udf("licenses array<string>, sentence_ids array<string>, sentences array<string>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = [sentence_ids(t or "") for t in texts]
            yield pd.DataFrame({"licenses": [match_rules(x) for x in ids], "sentence_ids": [[n for n, _, _ in x] for x in ids],
                                "sentences": [[s for _, _, s in x] for x in ids]})

    return docs.select(F.struct("*").alias("row"), scanned(F.col(text)).alias("s")).select("row", "s.*")
