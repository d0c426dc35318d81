"""Token files: exact round trips, random access and order."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.llm import token_files as T

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), T.VOCABULARY)


@pytest.mark.parametrize("top", [1, 200, 60_000, 2**32 - 1])
def test_any_part_of_a_file_equals_the_ids_written(scratch, top):
    pick = np.random.default_rng(top)
    ids = np.where(pick.random(5000) < 0.5, pick.integers(0, top, 5000, endpoint=True), pick.integers(0, min(top, 300), 5000, endpoint=True)).astype(np.uint32)
    path = os.path.join(scratch, "a.tokens")
    T.write_file(path, ids, pa.RecordBatch.from_pydict({"id": ["x", None], "end": [4000, 5000]}))
    file = T.TokenFile(path)
    assert len(file) == 5000 and file.documents().to_pydict() == {"id": ["x", None], "end": [4000, 5000]}
    assert (file.ids(0, 5000) == ids).all() and len(file.ids(7, 7)) == 0
    for start in [0, 511, 512, 513, 4999, *pick.integers(0, 5000, 50)]:
        stop = int(pick.integers(start, 5000, endpoint=True))
        assert (file.ids(int(start), stop) == ids[start:stop]).all()
        assert file.ids(int(start), int(start) + 1)[0] == ids[start]
    with pytest.raises(IndexError):
        file.ids(0, 5001)


def test_a_single_token_reads_few_bytes(scratch):
    path = os.path.join(scratch, "a.tokens")
    T.write_file(path, np.full(1_000_000, 50_000, dtype=np.uint32), pa.RecordBatch.from_pydict({"id": [1], "end": [1_000_000]}))
    file, read = T.TokenFile(path), []

    class Counted:
        def __init__(self, held):
            self.held = held

        def read_at(self, size, at):
            read.append(size)
            return self.held.read_at(size, at)

    file.file = Counted(file.file)
    assert file.ids(987_654, 987_655)[0] == 50_000
    assert sum(read) < 100


def test_words_apart_equal_whole_texts():
    encoder, pick = T.Encoder(VOCABULARY), random.Random(1)
    assert encoder.by_word
    some = ["a", "B", "é", "'s", "'ll", "1", "!", ".", "<|endoftext|>", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "​", "　", "日", "ab", "_", "😀", "\r"]
    for _ in range(5000):
        text = "".join(pick.choices(some, k=pick.randint(0, 12)))
        assert encoder.encode(text) == encoder.whole(text), repr(text)


def test_documents_come_back_in_order_of_id(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(VOCABULARY)
    rows = [(i, f"Text number {i}.\n\nÜber  it's {i * 7919} 日本") for i in range(60)] + [(60, None), (61, ""), (62, "again"), (62, "again"), (None, "no id"), (70, "long word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 id", "2 start", "3 row").repartition(4)
    folder = T.write_tokens(docs, file_tokens=200)
    assert T.token_files(spark, folder).count() > 3
    got = sorted(T.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *range(62), 62, 62, 70]
    texts, place = {**dict(rows)}, 0
    for r in got:
        ids = np.frombuffer(r.ids, dtype="<u4")
        assert r.start == place
        assert list(ids) == plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [T.END_ID]
        place += len(ids)
    all_ids = np.concatenate([np.frombuffer(r.ids, dtype="<u4") for r in got])
    places = [0, 1, 499, 500, 777, place - 1, place, -1, None]
    found = T.tokens_at(spark.createDataFrame([(p,) for p in places], "position long"), folder).collect()
    assert {r.row.position: r.token for r in found} == {p: int(all_ids[p]) if p is not None and 0 <= p < place else None for p in places}


def test_an_empty_table_gives_no_documents(spark):
    folder = T.write_tokens(spark.createDataFrame([], "doc_id long, text string"))
    assert T.read_tokens(spark, folder).count() == 0
