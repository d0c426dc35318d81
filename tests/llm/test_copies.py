"""Near copies of documents and lines, against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerfold.llm import line_copies
from ledgerfold.llm.bits import majority_bits
from ledgerfold.llm.graph import connected_groups
from ledgerfold.llm.line_copies import dedup_lines
from ledgerfold.llm.near_copies import link_fingerprints, near_copies
from support import in_one_crowd, lines_with_a_slip

SCHEMA = "doc_id long, text string, fp string, component_id int"


def groups_of(n: int, linked) -> list[int]:
    """The smallest member of each item's connected group, by repeated scans."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(n):
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def plain_simhash(text: str | None) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_majority_bits_counts_long_groups_exactly():
    rng = np.random.default_rng(1)
    lengths = np.array([0, 1, 2, 255, 256, 700, 0])
    hashes = rng.integers(0, 2**64, lengths.sum(), dtype=np.uint64)
    hashes[-300:] |= np.uint64(1)
    want, at = [], 0
    for n in lengths:
        part, at = [int(h) for h in hashes[at:at + n]], at + n
        want.append(sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in part) > n))
    assert majority_bits(hashes, lengths).tolist() == want


def test_groups_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    random.Random(3).shuffle(chain)
    links = spark.createDataFrame([*chain, *star, *ring, (300, 300), (None, 5), (1, 0)], "a long, b long")
    got = {r.node: r.root for r in connected_groups(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 209), 200)}
    assert connected_groups(links.limit(0)).count() == 0


def test_grid_join_finds_every_pair_within_three_bits(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1, 0x5555555555555555]
    values = set(base)
    for b in base:
        for bits in (1, 2, 3, 3, 4, 5):
            near = b
            for k in rng.sample(range(64), bits):
                near ^= 1 << k
            values.add(near)
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    got = {r.node: r.root for r in link_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long")).collect()}
    want = groups_of(len(values), lambda a, b: ((values[a] ^ values[b]) & (2**64 - 1)).bit_count() <= 3)
    assert [got.get(v, v) for v in values] == [values[r] for r in want]


def test_near_copies_equal_all_pairs_and_take_odd_rows(spark):
    rng = random.Random(8)
    prose = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(400)) for _ in range(4)]
    texts = [None, "", " \n", "One", "one", "Two\twords", *prose]
    for p in prose:
        words = p.split()
        for i in (7, 90, 200):
            texts.append(" ".join(words[:i] + ["other"] + words[i + 1:]))
    texts += [prose[0].upper(), prose[1] + " end"]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    rows += [(2, " \n", "x", 0), (None, prose[0], None, None)]
    got = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [plain_simhash(t) for t in texts]
    want = groups_of(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id is not None) == sorted(
        [(i, f"{prints[i]:016x}", want[i]) for i in range(len(texts))] + [(2, "0" * 16, 0)])
    assert [r.component_id for r in got if r.doc_id is None] == [want[6]]
    assert len({want[i] for i in range(6, len(texts))}) < len(texts) - 6
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_edits_equal_a_full_distance_table():
    rng = random.Random(9)
    for _ in range(2000):
        a = "".join(rng.choices("abé ", k=rng.randint(0, 12)))
        b = "".join(rng.choices("abé ", k=rng.randint(0, 12))) if rng.random() < 0.5 else a[:5] + rng.choice(["", "x", "yz"]) + a[rng.randint(4, 7):]
        distance = plain_edits(a, b)
        assert line_copies.edits(a, b) == distance, (a, b)
        assert all((line_copies.edits(a, b, most) <= most) == (distance <= most) for most in range(13)), (a, b)


def test_quick_acceptance_equals_the_edit_distance():
    rng = random.Random(10)
    left, right = [], []
    for _ in range(1500):
        a = rng.choices("abcdé 一", k=rng.choice([0, 5, 64, 65, 130, 300]))
        b = list(a)
        for _ in range(rng.randint(0, len(a) // 3)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randint(0, 1)] = rng.choices("abcx", k=rng.randint(0, 1))
        left.append("".join(a))
        right.append("".join(b))
    want = [line_copies.edits(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9 for a, b in zip(left, right)]
    assert [line_copies.near_equal(a, b) for a, b in zip(left, right)] == want
    assert 300 < sum(want) < 1450
    assert all(line_copies._aligned(a, b, 1e9) >= line_copies.edits(a, b) for a, b in zip(left, right))


@pytest.mark.parametrize("align", [True, False])
def test_lines_compared_together_give_what_each_pair_gives(align):
    rng = random.Random(12)
    left, right = [], []
    for letters in ("ab", "abcdefgh ", "xyz\U0001F600\u00e9") * 300:
        line = rng.choices(letters, k=rng.randrange(120))
        other = [c for c in line if rng.random() > 0.1]
        for _ in range(rng.randrange(len(line) // 6 + 1)):
            other.insert(rng.randrange(len(other) + 1), rng.choice(letters))
        left.append("".join(line))
        right.append("".join(other))
    left, right = [*left, "", "c" * 5000], [*right, "", "c" * 4500 + "d" * 400]
    want = [line_copies.edits(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9 for a, b in zip(left, right)]
    assert 100 < sum(want) < len(want) - 100
    assert line_copies.near_equals(left, right, align).tolist() == want
    assert line_copies.near_equals([], []).tolist() == []


def test_lines_keep_their_first_occurrence(spark):
    rng = random.Random(2)
    line = " ".join("".join(rng.choices("abcdefghiklmnorstu", k=6)) for _ in range(60)) + "."
    variant = line[:203] + "x" + line[204:]
    other = "A quite different line, with seven words."
    rows = [(3, f"{line}\nshort one\n{other}", "n", 1), (1, f"Short one\n{variant}", "n", 1), (2, f"{other.upper()}\nshort one\nNew text that stands here once.", "n", 1),
            (4, line, "n", 1), (5, None, "n", 1), (6, "", "n", 1), (7, "one two three four five\none two three four five", "n", 1),
            (7, "one two three four five\none two three four five", "n", 1), (None, "only a row without any id", "n", 1)]
    got = {(r.row.doc_id, r.clean_text, r.n_lines, r.n_removed) for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(3, "short one", 3, 2), (1, f"Short one\n{variant}", 2, 0), (2, f"{other.upper()}\nshort one\nNew text that stands here once.", 3, 0),
                   (4, "", 1, 1), (5, None, 0, 0), (6, "", 1, 0), (7, "one two three four five", 2, 1), (None, "only a row without any id", 1, 0)}
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_in_a_crowd_are_found_whatever_splits_it(spark, monkeypatch):
    monkeypatch.setattr(line_copies, "_candidates", in_one_crowd(line_copies._candidates))
    rows = lines_with_a_slip(8)
    got = {r.row.doc_id: r.clean_text for r in dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {i: text if i < 8 else "" for i, text in rows}


def test_compared_lines_with_other_words_stay(spark, monkeypatch):
    def all_pairs(nodes):
        b = nodes.select(F.col("node").alias("b"))
        return (nodes.select(F.col("node").alias("a")).join(b, F.col("a") < F.col("b")),
                spark.createDataFrame([], "crowd long, lead long, node long"))

    texts = ["alpha beta gamma delta epsilon", "zeta eta theta iota kappa lambda", "zeta eta theta iota kappa lambdas"]
    monkeypatch.setattr(line_copies, "_candidates", all_pairs)
    monkeypatch.setattr(line_copies, "MAX_BITS", 64)
    got = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted(r.clean_text for r in got) == ["", *texts[:2]]


@pytest.mark.parametrize("removed, left", [([0, 1, 2], ""), ([1], "a" * 8100 + "\nc"), ([0], "b\nc"), ([], "a" * 8100 + "\nb\nc")])
def test_texts_lose_whole_lines(removed, left):
    assert line_copies.without("a" * 8100 + "\nb\nc", removed) == left


def test_long_lines_are_compared_whole(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghiklmnorstu", k=6)) for _ in range(3000)]
    line = " ".join(words)
    changed = " ".join("other" if i % 100 == 50 else w for i, w in enumerate(words))
    half = " ".join(words[:1500] + words[:1500:-1])
    rows = [(1, line), (2, "A sentence of some words that stands in front. " + line), (3, changed), (4, half)]
    got = {r.row.doc_id: (r.clean_text, r.n_removed) for r in dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: (line, 0), 2: ("", 1), 3: ("", 1), 4: (half, 0)}


def test_lines_without_spaces_are_compared_by_characters(spark):
    rng = random.Random(7)
    line = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(60))  # made up for the test
    changed = line[:20] + "一二" + line[22:45] + "三" + line[45:]
    other = "".join(rng.sample(line, 60))
    rows = [(1, f"{line}\n目录"), (2, f"{line}\n目录"), (3, changed), (4, other), (5, "internationalisation considerations"), (6, "Internationalisation considerations")]
    got = {r.row.doc_id: r.clean_text for r in dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: f"{line}\n目录", 2: "目录", 3: "", 4: other, 5: "internationalisation considerations", 6: ""}


@pytest.mark.parametrize("n_words, replaced", [(10, 1), (20, 1), (20, 2), (50, 5)])
def test_lines_with_a_few_other_words_are_near_copies(spark, n_words, replaced):
    rng = random.Random(n_words + replaced)
    word = lambda: "".join(rng.choices("abcdefghiklmnorstu", k=6))
    rows = []
    for i in range(100):
        words = [word() for _ in range(n_words)]
        rows.append((i, " ".join(words)))
        for k in rng.sample(range(n_words), replaced):
            words[k] = word()
        rows.append((100 + i, " ".join(words)))
    got = {r.row.doc_id: r.n_removed for r in dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert sum(got[i] for i in range(100)) == 0
    assert sum(got[100 + i] for i in range(100)) >= 90
