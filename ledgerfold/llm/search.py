"""Ranked search: the best documents for each text of a query set, scored by BM25 in whole numbers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from .storage import stored

QUERY_BYTES = 4 << 20  # of query texts that one pass over the documents answers
POSTINGS = 1 << 21  # that a task holds at once
_SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all characters beyond ASCII; A-Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACES).split()


def weight(documents: int, holding: int) -> int:
    """A term's weight among ``documents``, of which ``holding`` have it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Postings:
    """Some documents by term, each with what the term adds to its score."""

    def __init__(self, sizes: np.ndarray, owners: np.ndarray, found: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, documents: int, words: int):
        length = 25 + 75 * sizes * documents // words
        worth = weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * length[owners]))
        order = np.argsort(found, kind="stable")
        self.size, self.owners, self.worth = len(sizes), owners[order], worth[order]
        self.begins = np.searchsorted(found[order], np.arange(len(weights) + 1))

    def search(self, query: list[tuple[int, int]], k: int, known: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents with exact scores above 0; all that can be among the ``k`` best are there.

        ``query`` holds (term, occurrences), rarest first; ``known`` is a score that ``k``
        other documents reach. Terms are taken one after another. While those left could lift a new
        document to the kth partial score, every posting opens an accumulator or adds to one.
        After that, only documents that have one are updated.
        """
        spans = [(self.begins[term], self.begins[term + 1], times) for term, times in query]
        spans = [(a, b, times, times * int(self.worth[a:b].max())) for a, b, times in spans if a < b]
        left = sum(most for *_, most in spans)
        total = np.zeros(self.size, dtype=np.int64)
        open_ = None
        for a, b, times, most in spans:
            owners, worth = self.owners[a:b], self.worth[a:b] * times
            if open_ is None:
                kth = int(np.partition(total, -k)[-k]) if self.size >= k else 0
                if left < max(known, kth):
                    open_ = np.flatnonzero(total)
            if open_ is None:
                total[owners] += worth
            else:
                at = np.minimum(np.searchsorted(owners, open_), len(owners) - 1)
                total[open_] += np.where(owners[at] == open_, worth[at], 0)
            left -= most
        found = np.flatnonzero(total)
        return found, total[found]


def _vectors(docs: DataFrame, doc_id: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, counts)``: each document's number of terms, and its occurrences of the numbered ones."""
    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for one in texts:
                words = terms(one)
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                rows.append((len(words), list(held), list(held.values())))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return docs.select(F.col(doc_id).alias("id"), counted(F.col(text)).alias("v")).select("id", "v.*")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined until they hold ``POSTINGS`` postings."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= POSTINGS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _candidates(docs: DataFrame, queries: list[str], doc_id: str, text: str, k: int) -> DataFrame:
    """``(item, id, score)`` with the best documents of every task for each query, numbered by its place."""
    asked = [Counter(terms(q)) for q in queries]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    vectors = stored(_vectors(docs, doc_id, text, numbers), "terms")
    documents, words = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # no more than the queries' terms
    weights = np.array([weight(documents, holding.get(i, 0)) for i in range(len(numbers))], dtype=np.int64)
    plans = [sorted(((numbers[t], times) for t, times in query.items()), key=lambda q: (holding.get(q[0], 0), q[0])) for query in asked]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [0] * len(plans)
        for table in _blocks(batches):
            ids, found, counts = (table.column(c).combine_chunks() for c in ("id", "terms", "counts"))
            place = pc.rank(ids, null_placement="at_start", tiebreaker="first").to_numpy(zero_copy_only=False).astype(np.int64)
            owners = np.repeat(np.arange(len(ids)), pc.list_value_length(found).to_numpy(zero_copy_only=False))
            block = Postings(table.column("n").to_numpy(), owners, found.flatten().to_numpy(),
                             counts.flatten().to_numpy().astype(np.int64), weights, documents, words)
            for item, plan in enumerate(plans):
                rows, scores = block.search(plan, k, known[item])
                first = np.lexsort((place[rows], -scores))[:k]
                if len(first) == k:
                    known[item] = max(known[item], int(scores[first[-1]]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), item, dtype=np.int32)), ids.take(pa.array(rows[first])),
                                                  pa.array(scores[first])], names=["item", "id", "score"])

    return vectors.mapInArrow(best, StructType([StructField("item", IntegerType()), vectors.schema["id"], StructField("score", LongType())]))


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each item: its id, ``rank`` (from 1), the document's id and ``score``.

    Documents are split among tasks, and each task answers every item from its own postings;
    document frequencies and lengths are those of all documents. Equal scores are ranked by ascending
    document id, null first. Scores are above 0, so an item may have fewer than ``k`` documents, and one
    without terms has none. Items are answered in blocks of ``QUERY_BYTES``; the texts of rows that share
    an item id make one query, equal ones once. Repeated document rows are ranked each.
    """
    spark = docs.sparkSession
    queries = stored(items.groupBy(F.col(item_id)).agg(F.array_join(F.array_sort(F.collect_set(item_text)), "\n").alias("query")), "queries")
    parts = (queries.agg(F.sum(F.octet_length("query"))).first()[0] or 0) // QUERY_BYTES + 1
    answers = []
    for part in range(parts):
        block = queries.filter(F.pmod(F.xxhash64(item_id), F.lit(parts)) == part).collect()
        names = spark.createDataFrame([(i, q[0]) for i, q in enumerate(block)], StructType([StructField("item", IntegerType()), queries.schema[item_id]]))
        answers.append(_candidates(docs, [q[1] for q in block], doc_id, text, k).join(F.broadcast(names), "item"))
    order = Window.partitionBy("item_key").orderBy(F.desc("score"), "id")
    found = reduce(DataFrame.union, answers).select(F.col(item_id).alias("item_key"), "id", "score")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.col("item_key").alias(item_id), "rank", F.col("id").alias(doc_id), "score")
