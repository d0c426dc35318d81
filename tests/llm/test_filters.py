"""URL filters, quality rules, benchmark windows and licence scans, against plain re-statements and worked cases."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from ledgerfold.llm import decontaminate, text_rules, urls
from ledgerfold.llm.decontaminate import find_hits, words_hit
from ledgerfold.llm.licenses import RULES, SENTENCES, TRIGGERS, match_rules, scan_licenses, sentence_ids


def test_url_verdicts(spark):
    rows = {
        "https://www.Example.ORG/es/1?x=/en/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://shop.com/de/#top": ("shop.com", "/de/", "com/de/", "block"),
        "http://shop.com/DE/": ("shop.com", "/DE/", None, "allow"),
        "http://m.casino-win.com/fr/3": ("m.casino-win.com", "/fr/3", "com/fr/", "allow"),
        "http://m.casino-win.com/en/3": ("m.casino-win.com", "/en/3", None, "block"),
        "http://better.com/casino": ("better.com", "/casino", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.org?b=c://d.org/": ("a.org", "", None, "allow"),
        "://x.org/a\nb": ("x.org", "/a\nb", "org/", "allow"),
        "no scheme.org/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "x") for u in rows] * 2, "url string, host string")
    got = urls.filter_urls(df).collect()
    assert len(got) == 2 * len(rows)
    assert {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in got} == rows
    assert urls.filter_urls(df.limit(0)).count() == 0


def test_rules_are_filed_under_their_rarest_token_and_none_is_missed():
    rules = [*urls.DEFAULT_RULES, urls.Rule("digits", "block", r"\d{9}", (), False)]
    index, rest = urls.index_rules(rules, {"example": 9, "org": 5, "es": 1, "en": 7})
    assert [r.name for r, _ in index["es"]] == ["example.org/es/"]
    assert [r.name for r, _ in rest] == ["digits"]
    rng = random.Random(1)
    for _ in range(3000):
        url = "http://" + ".".join(rng.choices(["www", "example", "bets", "x-poker", "org", "com"], k=rng.randint(1, 4))) + rng.choice(["", "/"]) + "/".join(
            rng.choices(["es", "en", "1", "12", "de", "fr", "123456789"], k=rng.randint(0, 3)))
        where = "".join(urls.split_url(url))
        fits = [r for r in rules if re.search(r.pattern, where)]
        listed = max((r.name for r in fits if r.listed), key=len, default=None)
        verdict = next((r.verdict for r in fits if r.name == listed), "block" if fits else "allow")
        assert urls.judge(url, index, rest)[2:4] == (listed, verdict), url


def test_base_counts_equal_a_plain_count():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices(["a ", "b ", "é# ", "c\n", "\n", "\t", "<d> ", "\u00a0", "a b c "], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        seen, copies = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                copies += line in seen
                seen.add(line)
        got = text_rules.measure(text)
        assert got[:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(inside),
                           len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_lines_are_cleaned_before_documents_are_judged(spark):
    prose = "\n".join(" ".join(f"word{i}x{k}" for k in range(12)) + "." for i in range(6))
    menu = "\n".join(f"Home{i} | Page{i} | Contact{i}" for i in range(30))
    df = spark.createDataFrame([(1, prose + "\nHome | News | About\nAll rights reserved."), (2, prose + "\n" + menu), (3, "WIN!! NOW!! " * 40 + "."), (4, None), (5, "")],
                               "kept int, text string")
    got = {r.row.kept: r for r in text_rules.apply_rules(df).collect()}
    assert {k: r.kept for k, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert got[1].clean_text == prose and (got[1].lost_navigation, got[1].lost_boilerplate) == (5, 3)
    assert not got[2].base_failed and got[4].n_words == 0 and got[4].base_failed
    assert [text_rules.line_fault(x) for x in ("A title", "Sign in", "no stop at the end of this", "He said so.”", "")] == [None, "navigation", "punctuation", None, None]


def plain_hits(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        size = min(13, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def benchmark_case():
    rng = random.Random(6)
    words = lambda n: " ".join(rng.choices(["Ab", "cd", "éf", "gh", "ij", "kl9"], k=n))
    items = [(i, words(n)) for i, n in enumerate([4, 5, 6, 7, 9, 11, 12, 13, 14, 20, 30, 30])] + [(50, None), (51, "--"), (52, ""), (9, words(6))]
    docs = [(i, words(rng.randint(0, 90))) for i in range(60)]
    for i in range(60, 130):
        item = rng.choice([t for _, t in items if t]).split()
        at = rng.randrange(len(item))
        docs.append((i, f"{words(rng.randint(0, 30))}; {re.sub('[a-z]', lambda m: m[0].upper(), ', '.join(item[at // 2:]))}! {words(rng.randint(0, 30))}"))
    return docs + [(200, None), (201, ""), (202, ". "), (docs[70]), (None, docs[75][1])], items


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_benchmark_hits_equal_a_search_of_every_window(spark, benchmark_case, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast_rows)
    docs, items = benchmark_case
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id int, text string, gram string, length int")
    got = find_hits(df, spark.createDataFrame(items, "item_id int, text string"))
    got = [(r.doc_id, r.n_words, r.n, r.items) for r in got.withColumn("n", words_hit(got.spans)).collect()]
    want = [(d, *plain_hits(t, items)) for d, t in docs]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(w[2] > 0 for w in want) > 30


def test_contaminated_documents_or_spans_go(spark):
    item = "the quick brown fox jumps over the lazy dog while seven cats look on"
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, f"{item}.", 1), (2, f"({long}) {item.upper()}. End, of it.", 2), (3, "clean", 3), (4, None, 4), (1, f"{item}.", 1)]
    docs, items = spark.createDataFrame(rows, "doc_id int, text string, n_words int"), spark.createDataFrame([(0, item)], "item_id int, text string")
    kept = decontaminate.decontaminate(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    cut = decontaminate.decontaminate(docs, items, remove="spans")
    assert sorted(map(tuple, cut.collect())) == [(1, "", 1), (1, "", 1), (2, f"({long}) End, of it.", 2), (3, "clean", 3), (4, None, 4)]
    none = decontaminate.decontaminate(docs, items.limit(0))
    assert none.count() == 5 and decontaminate.decontaminate(docs.limit(0), items).count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_licences_follow_from_sentence_sequences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this work. The above copyright notice and this\n"
           "permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY.")
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3"],
        "Text.\nLicensed under CC BY-NC 4.0.\nMore.": ["CC-BY-NC-4.0"],
        "Licensed under the Apache License, Version 2.0. Released under the MIT License.": ["Apache-2.0", "MIT"],
        mit: ["MIT"],
        "GNU General Public License, version 2, or (at your option) any later version.": ["GPL-or-later-2"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted.": [],
        "A driving licence is needed.": [], "": [], None: [],
    }
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, licenses string")
    got = {r.row.text: r for r in scan_licenses(df).collect()}
    assert {t: r.licenses for t, r in got.items()} == texts
    assert got[mit].sentence_ids == ["mit-grant", "mit-notice", "as-is"]
    assert {i for _, ids in RULES for i in ids} <= {name for name, _ in SENTENCES}


@pytest.mark.parametrize("notice, licences", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", ["CC-BY-NC-SA-4.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed", ["MPL-2.0"]),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or "
     "(at your option) any later version.\n\nSee the GNU General Public License for more details.", ["GPL-or-later-2"]),
    ("// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;", ["Apache-2.0", "MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */", ["GPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided", ["ISC"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it", ["Zlib"]),
    ("made available under the terms of the Eclipse Public License v. 2.0 which", ["EPL-2.0"]),
])
def test_standard_notices_name_their_licence(notice, licences):
    assert match_rules(sentence_ids(notice)) == licences


def test_every_licence_sentence_has_a_trigger():
    examples = {"apache-name": "licensed", "cc-name": "released under cc by", "reserved": "all rights reserved", "as-is": "software is provided as is",
                "gpl-later": "or, at your option, any later version", "public-domain": "placed in the public\ndomain", "bsd-endorse": "nor the names of its contributors"}
    assert all(TRIGGERS.search(text) for text in examples.values())
    assert all(TRIGGERS.search(re.sub(r"[\\(?:)|]", " ", pattern)) for name, pattern in SENTENCES if name not in examples)


def test_lines_of_other_scripts_and_wrapped_prose_are_clean_and_menus_are_not():
    import textwrap

    def lost(text: str) -> float:
        """The share of a text's words that stand in lines that break a rule."""
        words, *_, punctuation, navigation, boilerplate, _ = text_rules.measure(text)
        return (punctuation + navigation + boilerplate) / words

    # Made-up texts of like sentences.
    number = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
    prose = " ".join(f"the {a} of the {b} was seen near {a}{b}, and nobody there could say why." for a, b in zip(number, number[1:]))
    texts = {"hindi": "\n".join(f"यह {w} एक छोटा वाक्य है।" for w in number), "urdu": "\n".join(f"یہ {w} ایک چھوٹا جملہ ہے۔" for w in number),
             "thai": "\n".join(f"นี่คือ {w} ประโยค สั้น ๆ ใน ภาษา ไทย" for w in number), "wrapped": textwrap.fill(prose, 72)}
    assert {name: lost(text) for name, text in texts.items()} == dict.fromkeys(texts, 0)
    menu = "\n".join(f"Home {a} {b} Products Services" for a, b in zip(number, number[1:]))
    assert lost(menu) == 1
