"""Groups of spelling variants: words one edit apart, found among sorted rotations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import stored

END = "$"  # marks where a rotated word ends; no word has it
LONG_KEY = 64  # characters; longer keys are replaced by their digest, so that one very long word stays affordable
_HELD = 1 << 19  # distinct words that a task counts before it passes them on

# Latin-1 letters (U+00C0 to U+00FF, and A-Z in lower case) stay, all else separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def count_words(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: runs of letters from A to ÿ, A-Z lower-cased, and how often each occurs in all texts.

    Shorter and rarer words are left out. Null texts have none. Tasks add up their own counts first.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], type=pa.string()),
                                               pa.array([counts[w] for w in words], type=pa.int64())], names=["word", "n"])

        counts = Counter()
        for batch in batches:
            for one in batch.column(0):
                counts.update((one.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(counts) > _HELD:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    found = docs.select(text).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _key(word: Column, head: Column, tail: Column) -> Column:
    """The rotation that starts after ``tail`` characters of the word and leaves out those between ``head`` and ``tail``."""
    rotated = F.concat(F.substring(word, tail + 1, F.length(word)), F.lit(END), F.substring(word, F.lit(1), head))
    return F.when(F.length(rotated) > LONG_KEY, F.sha2(rotated, 256)).otherwise(rotated)


def neighbours(words: DataFrame) -> DataFrame:
    """``(id, near_n, near_id, count)`` from ``(id, word, n)``: for words with near words in a group, the most frequent one (ties: least id).

    Words are near if one inserted, deleted or replaced character makes them equal. A word marked at its
    end and rotated behind the edited character is a prefix, one character short, of that rotation. All words
    that fit around one edited place share that prefix, and so does the word that lacks the character.
    Such a group has at most one word for each letter. Of equal letters in a row only the last is taken as
    inserted, so each pair meets in one group, and ``count`` can be added up.
    """
    at = words.select("id", "n", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    word, i = F.col("word"), F.col("at")
    whole = F.struct(_key(word, i, i).alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("again"))
    again = F.substring(word, i, F.lit(1)) == F.substring(word, i + 1, F.lit(1))
    short = F.when(i > 0, F.struct(_key(word, i - 1, i).alias("key"), F.lit(False).alias("whole"), again.alias("again")))
    rotations = at.select("id", "n", F.explode(F.array(whole, short)).alias("r")).filter("r is not null").select("id", "n", "r.*")
    group = F.collect_list(F.struct("id", "n", "whole", "again")).over(Window.partitionBy("key"))
    near = F.filter("group", lambda o: (o.id != F.col("id")) & F.when(o.whole == F.col("whole"), True).otherwise(~o.again & ~F.col("again")))
    met = rotations.withColumn("group", group).filter(F.size("group") > 1).select("id", near.alias("near")).filter(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda o: F.struct((-o.n).alias("less"), o.id.alias("id"))))
    return met.select("id", best.alias("best"), F.size("near").alias("count")).groupBy("id").agg(
        F.min("best").alias("best"), F.sum("count").alias("n_near")).select("id", F.col("best.id").alias("form_id"), (-F.col("best.less")).alias("form_n"), "n_near")


def _roots(forms: DataFrame) -> DataFrame:
    """``(id, root_id)`` from ``(id, form_id)``: each pass doubles the steps taken along the forms."""
    steps = stored(forms.select("id", F.col("form_id").alias("root_id")), "steps")
    while True:
        onward = steps.select(F.col("id").alias("from_id"), F.col("root_id").alias("to_id"))
        moved = stored(steps.join(onward, steps.root_id == onward.from_id, "left")
                       .select("id", F.coalesce("to_id", "root_id").alias("root_id"), F.col("to_id").isNotNull().alias("moved")), "steps")
        steps = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Every word of ``(word, n)`` with its likely standard spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it occurs at least
    ``times`` as often, ``root`` the end of the chain of forms, or the word itself. ``n_near`` counts near words.
    Words are distinct and not null; no words give no rows. ``times`` above 1 keeps chains from closing.
    """
    if times <= 1:
        raise ValueError(f"times is above 1, not {times!r}")
    # Numbered in order, so that ids compare as words do.
    words = stored(words.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = stored(neighbours(words), "near")
    forms = near.join(words.select("id", "n"), "id").filter(F.col("form_n") >= times * F.col("n")).select("id", "form_id", "form_n")
    forms = stored(forms, "forms")
    named = lambda kind: words.select(F.col("id").alias(f"{kind}_id"), F.col("word").alias(kind))
    chosen = forms.join(_roots(forms), "id").join(named("form"), "form_id").join(named("root"), "root_id").select("id", "form", "root", "form_n")
    return words.join(near.select("id", "n_near"), "id", "left").join(chosen, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
