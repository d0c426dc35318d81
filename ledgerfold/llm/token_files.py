"""Token ids in binary files that give any token without decoding those before it.

A file holds directly addressable codes. The lowest byte of every id is in level 0. A bitmap
marks the ids that go on; their next bytes are in level 1, and so on. A directory holds the
number of marks before every 512th bit, so the place of an id's next byte is found with
three small reads. Frequent tokens have low ids in most vocabularies and take one byte.

After the levels come the documents (an Arrow stream of their ids and end positions), a footer in
JSON that says where each part lies, its length in 8 bytes, and the format's mark.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from .storage import shared_dir, stored

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2  # follows every document
FILE_TOKENS = 1 << 24  # after which a task begins another file
MARK = b"DACTOK01"
_STEP = 512  # bits between two entries of a directory
_KNOWN = 1 << 23  # characters of words whose ids are remembered
_READ = 1 << 20  # tokens read at once
# Parts that such vocabularies encode alike on their own: white space (as Unicode has it) with what follows, up to the next
# white space or the end of a run of letters that only ASCII characters follow.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ʯ]"
ONE_WORD = re.compile(f" ?{_LETTERS}+")
PARTS = re.compile(rf"[{_SPACE}]*(?:{_LETTERS}++(?![^\x00-\x7F])|[^{_SPACE}]+)|[{_SPACE}]+")


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_file(path: str, ids: np.ndarray, documents: pa.RecordBatch) -> None:
    """Write token ids (unsigned, up to 32 bits) and a table of the documents that they make up."""
    system, name = _opened(path)
    with system.open_output_stream(name) as out:
        levels = []

        def put(data: bytes) -> int:
            at = out.tell()
            out.write(data)
            return at

        size = len(ids)
        while True:
            level = {"bytes": put((ids & 255).astype(np.uint8).tobytes())}
            levels.append(level)
            ids = ids >> 8
            more = ids > 0
            if not more.any():
                break
            bits = np.packbits(more, bitorder="little")
            ones = np.add.reduceat(more, np.arange(0, len(more), _STEP), dtype=np.uint64)
            level |= {"more": put(bits.tobytes()), "ones": put((np.cumsum(ones) - ones).astype("<u8").tobytes())}
            ids = ids[more]
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_batch(documents)
        table = sink.getvalue()
        footer = json.dumps({"tokens": size, "levels": levels, "documents": [put(table), table.size]}).encode()
        out.write(footer + len(footer).to_bytes(8, "little") + MARK)


class TokenFile:
    """Reads parts of one file."""

    def __init__(self, path: str):
        system, name = _opened(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        end = self.file.read_at(16, size - 16)
        if end[8:] != MARK:
            raise ValueError(f"{path} is not a token file")
        length = int.from_bytes(end[:8], "little")
        self.footer = json.loads(self.file.read_at(length, size - 16 - length))

    def __len__(self) -> int:
        return self.footer["tokens"]

    def documents(self) -> pa.Table:
        at, size = self.footer["documents"]
        return pa.ipc.open_stream(self.file.read_at(size, at)).read_all()

    def _bits(self, level: dict, start: int, stop: int) -> np.ndarray:
        first = start // 8
        held = np.frombuffer(self.file.read_at((stop + 7) // 8 - first, level["more"] + first), dtype=np.uint8)
        return np.unpackbits(held, bitorder="little")[start - 8 * first:stop - 8 * first].astype(bool)

    def _ones_before(self, level: dict, place: int) -> int:
        entry = place // _STEP
        known = int.from_bytes(self.file.read_at(8, level["ones"] + 8 * entry), "little")
        return known + int(self._bits(level, entry * _STEP, place).sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``; only their own bytes and three directory entries are read."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"positions {start} to {stop} of {len(self)}")
        found, places = np.zeros(stop - start, dtype=np.uint32), slice(None)
        for depth, level in enumerate(self.footer["levels"]):
            if start == stop:
                break
            part = np.frombuffer(self.file.read_at(stop - start, level["bytes"] + start), dtype=np.uint8)
            found[places] |= part.astype(np.uint32) << np.uint32(8 * depth)
            if "more" in level:
                more = self._bits(level, start, stop)
                places = np.flatnonzero(more) if depth == 0 else places[more]
                start = self._ones_before(level, start)
                stop = start + int(more.sum())
        return found


def _bytes(ids: list[int]) -> bytes:
    """Four bytes for each id, the lowest first."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(dict):
    """Encodes texts to ids of four bytes each, and holds those of the words that it has met.

    Byte-level vocabularies split texts into words before they merge bytes. For those, the tokenizer sees
    each distinct word once, and texts are put together from the words' ids. Others get whole texts.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.one_word, self.size = Tokenizer.from_file(file), Tokenizer.from_file(file), 0
        self.one_word.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)  # nothing to split
        kind = json.loads(self.tokenizer.to_str())
        split = kind["pre_tokenizer"] or {}
        self.by_word = (kind["model"]["type"] == "BPE" and not kind["normalizer"] and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split["add_prefix_space"]
                        and not any(re.search(r"^\w|\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in kind["added_tokens"]))

    def __missing__(self, word: str) -> bytes:
        self.size += len(word)
        if self.size > _KNOWN:
            self.clear()
            self.size = len(word)
        tokenizer = self.one_word if ONE_WORD.fullmatch(word) else self.tokenizer
        self[word] = found = self.whole(word, tokenizer)
        return found

    def whole(self, text: str, tokenizer=None) -> bytes:
        return _bytes((tokenizer or self.tokenizer).encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PARTS.findall(text))) if self.by_word else self.whole(text)


@lru_cache(maxsize=2)
def _encoder(file: str) -> Encoder:
    """Kept for all tasks of a Python process."""
    return Encoder(SparkFiles.get(file))


def write_tokens(docs: DataFrame, folder: str | None = None, vocabulary: str | None = None, end_id: int = END_ID, doc_id: str = "doc_id",
                 text: str = "text", file_tokens: int = FILE_TOKENS) -> str:
    """Encode every whole text, write the ids in ascending order of document id, and return the folder.

    ``folder`` must be new; without it, one is made in the session's checkpoint folder. ``vocabulary`` names a file of the tokenizers
    library; without it, the one in the folder TOKENIZER_DIR is taken. Strings of its special tokens get their ids.
    Null and empty texts are an ``end_id`` alone. Null ids come first; rows of equal id are ordered by their texts' hash.
    A task that runs again writes new files. The table ``files`` in the folder lists those that count.
    """
    spark = docs.sparkSession
    folder = folder or posixpath.join(shared_dir(spark), "corpus", f"tokens-{uuid.uuid4().hex}")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spark.sparkContext.addFile(vocabulary)
    file = os.path.basename(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder, number = TaskContext.get().partitionId(), _encoder(file), 0
        ids, parts, size, end = [], [], 0, _bytes([end_id])

        def finished() -> pa.RecordBatch:
            path = posixpath.join(folder, f"{task:06d}-{number:04d}-{uuid.uuid4().hex}.tokens")
            ends = np.cumsum([len(p) for p in parts]) // 4
            write_file(path, np.frombuffer(b"".join(parts), dtype="<u4"), pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(ends)], names=["id", "end"]))
            row = [task], [number], [path], ids[0].slice(0, 1), [len(parts)], [size]
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in row], names=schema.names)

        system, name = _opened(folder)
        system.create_dir(name, recursive=True)
        for batch in batches:
            begin = 0
            for i, text in enumerate(batch.column(1)):
                parts.append(encoder.encode(text.as_py() or "") + end)
                size += len(parts[-1]) // 4
                if size >= file_tokens:
                    ids.append(batch.column(0).slice(begin, i + 1 - begin))
                    yield finished()
                    ids, parts, size, number, begin = [], [], 0, number + 1, i + 1
            if begin < batch.num_rows:
                ids.append(batch.column(0).slice(begin))
        if parts:
            yield finished()

    # The last key splits rows that are equal in id and text.
    keys = ["id", F.xxhash64("text"), "row"]
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    whole = {name: StructField(name, LongType()) for name in ("task", "number", "documents", "tokens")}
    schema = StructType([whole["task"], whole["number"], StructField("path", StringType()), StructField("first_id", rows.schema["id"].dataType),
                         whole["documents"], whole["tokens"]])
    written = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "text").mapInArrow(write, schema)
    written.write.parquet(posixpath.join(folder, "files"))
    return folder


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder: ``path``, ``first_id``, ``documents``, ``tokens`` and ``start``, the number of tokens before each."""
    files = spark.read.parquet(posixpath.join(folder, "files"))
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    tasks = files.groupBy("task").agg(F.sum("tokens").alias("all"))  # a row for each task of the job that wrote them
    tasks = tasks.select("task", F.sum("all").over(before(Window.orderBy("task"))).alias("others"))
    own = F.sum("tokens").over(before(Window.partitionBy("task").orderBy("number")))
    start = F.coalesce("others", F.lit(0)) + F.coalesce("own", F.lit(0))
    return files.withColumn("own", own).join(tasks, "task").select("path", "first_id", "documents", "tokens", start.alias("start"))


def read_tokens(spark: SparkSession, folder: str, doc_id: str = "doc_id") -> DataFrame:
    """Every document of a folder: its id, ``start`` (its first token's position) and ``ids``, each in four bytes, the lowest first."""
    files = stored(token_files(spark, folder), "files")
    schema = StructType([StructField(doc_id, files.schema["first_id"].dataType), StructField("start", LongType()), StructField("ids", BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(row["path"])
            table = file.documents()
            ends, first = table.column("end").to_numpy(), 0
            while first < len(ends):
                start = int(ends[first - 1]) if first else 0
                stop = max(first + 1, int(np.searchsorted(ends, start + _READ, side="right")))
                edges = np.concatenate(([start], ends[first:stop]))
                data = file.ids(start, int(edges[-1])).astype("<u4").tobytes()
                held = pa.Array.from_buffers(pa.binary(), stop - first, [None, pa.py_buffer((4 * (edges - start)).astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([table.column("id").slice(first, stop - first).combine_chunks(),
                                                  pa.array(row["start"] + edges[:-1]), held], names=schema.names)
                first = stop

    return files.repartitionByRange(min(max(files.count(), 1), 20_000), "start").select("path", "start").mapInArrow(read, schema)


def tokens_at(positions: DataFrame, folder: str, position: str = "position") -> DataFrame:
    """``positions`` as ``row`` with ``token``, the id at that place of the whole folder; null outside it.

    Positions and files meet in stretches of ``_READ`` tokens. Each token is fetched by itself.
    """
    spark = positions.sparkSession
    files = stored(token_files(spark, folder), "files").filter("tokens > 0")
    stretches = files.select("path", "start", (F.col("start") + F.col("tokens")).alias("stop"),
                             F.explode(F.sequence(F.floor(F.col("start") / _READ), F.floor((F.col("start") + F.col("tokens") - 1) / _READ))).alias("stretch"))
    rows = positions.select(F.struct("*").alias("row"), F.col(position).alias("at"))
    found = rows.join(stretches, (F.floor(F.col("at") / _READ) == F.col("stretch")) & (F.col("at") >= F.col("start")) & (F.col("at") < F.col("stop")), "left")

    @F.pandas_udf("long")
    def fetched(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        opened = lru_cache(maxsize=16)(TokenFile)
        for paths, places in batches:
            yield pd.Series([int(opened(p).ids(int(i), int(i) + 1)[0]) if p else None for p, i in zip(paths, places)], dtype="Int64")

    return found.select("row", fetched("path", F.col("at") - F.col("start")).alias("token"))
