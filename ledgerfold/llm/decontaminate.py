"""Benchmark decontamination: word windows of test items found in training texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerfold.operators.tables import broadcast_if_small

from .storage import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 2_000_000  # of the benchmark's n-grams, about 300 bytes each
BROADCAST_IDS = 500_000  # of documents to remove


def words(text: Column | str) -> Column:
    """Lower-cased (A-Z) runs of digits, letters and all characters beyond ASCII; null has none."""
    lowered = F.translate(text, UPPER, LOWER)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def _gram(length: int) -> int:
    """Words of the n-gram looked up for windows of this length; see ``_stride``."""
    return length // 2 + 1


def _stride(length: int) -> int:
    """Every window of ``length`` words holds a whole n-gram that starts at a multiple of the stride."""
    return length - _gram(length) + 1


def benchmark_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``(length, window, items)``: the distinct word windows and the ids, as text, of items with each.

    An item of fewer words than ``window``, but not none, is one window.
    """
    df = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("w")).filter(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    df = df.select("item", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("window"))
    return df.groupBy("length", "window").agg(F.collect_set("item").alias("items"))


def _lookup(windows: DataFrame) -> DataFrame:
    """The hash table: each n-gram of each window with its offset, which gives where the window begins."""
    gram = F.floor(F.col("length") / 2).cast("int") + 1
    offsets = F.sequence(F.lit(0), F.col("length") - gram)
    entry = lambda o: F.struct(F.xxhash64(F.slice("window", o + 1, gram)).alias("gram"), o.alias("offset"))
    return windows.select("length", "window", "items", F.explode(F.transform(offsets, entry)).alias("g")).select(
        "length", "window", "items", "g.gram", "g.offset")


def _scan(length: int) -> Column:
    """The n-grams of ``w`` at every stride, with the words around that any window on them can cover."""
    gram, stride = _gram(length), _stride(length)
    starts = F.when(F.size("w") >= length, F.sequence(F.lit(1), F.size("w") - gram + 1, F.lit(stride))).otherwise(F.array().cast("array<int>"))

    def entry(at: Column) -> Column:
        first = F.greatest(at - (stride - 1), F.lit(1))
        return F.struct(F.lit(length).alias("length"), F.xxhash64(F.slice("w", at, gram)).alias("gram"), at.alias("at"),
                        first.alias("first"), F.slice("w", first, at - first + length).alias("around"))

    return F.transform(starts, entry)


def find_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
              item_text: str = "text", window: int = 13) -> DataFrame:
    """Per document the benchmark windows in it: one row with its id, ``text_hash``, ``n_words``, ``spans``, ``items``.

    ``spans`` are the distinct (first word, words) of window occurrences in
    order, ``items`` the sorted ids, as text, of items with an occurring window.
    Texts are split once. Only every seventh 7-gram is looked up: a window of 13
    words always holds one whole. A found n-gram is compared word by word with
    each window that has it, so equal hashes cannot make a hit. The lookup table
    is broadcast if a count shows that it is within its bound; else both sides
    are shuffled. Null texts have no words; repeated rows stay repeated.
    """
    windows = benchmark_windows(items, item_id, item_text, window)
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most ``window`` numbers
    row = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("w"))
    own = F.array(F.struct(F.lit(0).alias("length"), F.xxhash64("id", "text_hash").alias("gram"), F.lit(0).alias("at"),
                           F.lit(0).alias("first"), F.array().cast("array<string>").alias("around")))
    grams = row.select("id", "text_hash", F.size("w").alias("n_words"),
                       F.explode(F.concat(own, *[_scan(n) for n in lengths])).alias("g"))
    grams = grams.select("id", "text_hash", "n_words", "g.*")
    table = broadcast_if_small(_lookup(windows).select(
        F.col("length").alias("len"), F.col("gram").alias("key"), "offset", "window", "items"), BROADCAST_ROWS)
    start = F.col("at") - F.col("offset")
    found = grams.join(table, (F.col("gram") == F.col("key")) & (F.col("length") == F.col("len"))
                       & (start >= F.col("first"))
                       & (F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("length")) == F.col("window")), "left")
    span = F.when(F.col("key").isNotNull(), F.struct(start.alias("start"), F.col("length").alias("words")))
    own_row = F.col("length") == 0
    per_doc = found.filter(own_row | F.col("key").isNotNull()).groupBy("id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.count_if(own_row).alias("rows"),
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return per_doc.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        F.col("id").alias(doc_id), "text_hash", "n_words", "spans", "items")


def words_hit(spans: Column) -> Column:
    """How many words the sorted ``spans`` cover, each counted once."""
    def step(state: Column, span: Column) -> Column:
        end = span.start + span.words
        return F.struct(F.greatest(state.upto, end).alias("upto"),
                        (state.n + F.greatest(end - F.greatest(state.upto, span.start), F.lit(0))).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), step, lambda s: s.n.cast("long"))


def contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether hit words are at least one in ``share`` of the document's words."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def decontaminate(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", remove: str = "documents",
                  share: int = 20, **options) -> DataFrame:
    """``docs`` in their own columns without contamination.

    ``remove="documents"`` drops documents of which hit words are at least one
    in ``share``; ``remove="spans"`` keeps every document and cuts all hit words
    with the separators after them. Documents without hits stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    hits = find_hits(docs, items, doc_id, text, **options).filter(F.size("spans") > 0).distinct()
    hits = hits.select(F.col(doc_id).alias("hit_id"), F.col("text_hash").alias("hit_hash"), "n_words", "spans")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("body"))
    same = rows.id.eqNullSafe(F.col("hit_id")) & (rows.text_hash == F.col("hit_hash"))
    if remove == "documents":
        bad = hits.filter(contaminated(words_hit(F.col("spans")), F.col("n_words"), share)).select("hit_id", "hit_hash")
        bad = broadcast_if_small(stored(bad, "contaminated"), BROADCAST_IDS)
        return rows.join(bad, same, "left_anti").select("row.*")
    pieces = F.regexp_extract_all("body", F.lit(r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|"
                                                r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    lead = F.col("body").rlike(r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]").cast("int")
    inside = lambda at: F.exists("spans", lambda s: (at >= s.start) & (at < s.start + s.words))
    cut = F.array_join(F.filter(pieces, lambda piece, i: ~inside(i + 1 - lead)), "")
    joined = rows.join(hits, same, "left").select("row", F.when(F.col("spans").isNull(), F.col("body")).otherwise(cut).alias("cut"))
    return joined.select(*[F.col("cut" if c == text else f"row.`{c}`").alias(c) for c in docs.columns])
