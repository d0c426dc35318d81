"""Line-first cleaning: rules per line, then a limit on how much text a document may lose."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

SYMBOLS = re.compile(r"[#*$%&|<>]")
MIN_WORDS = 50
MAX_LOST = 0.5  # of a document's words, in lines that fail a rule

# Marks that end a sentence, with those of Hindi, Urdu, Arabic, Armenian, Ethiopic, Burmese and Khmer, and what may close after them.
# Thai and Lao (U+0E00 to U+0EFF) end sentences without a mark.
SENTENCE_END = re.compile(r"""(?:[.!?…:;。！？।॥۔؟։።။៕]["'”’»)\]]*|[\u0E00-\u0EFF])\s*$""")
# A word that carries a run of shouting or symbol marks.
MARKED_WORD = re.compile(rb"(?:[!?]{2}|[#*$%&|<>]{2})")
SEPARATOR_WORDS = {b"|", b">", "»".encode(), "›".encode(), "·".encode(), "•".encode()}
# Openings of menu lines.
NAVIGATION = re.compile(r"^\W*(?:home|menu|log ?in|sign (?:in|up)|next|previous|back to top|skip to (?:main )?content|read more|share|"
                        r"search|sitemap|contact us|about us)\b", re.I)
# Phrases of page furniture rather than text.
BOILERPLATE = re.compile(r"all rights reserved|privacy policy|cookie policy|uses? cookies|terms of (?:use|service)|enable javascript|"
                         r"lorem ipsum|subscribe to our newsletter|click here to", re.I)
MENU_WORDS = 8  # a menu line is at most so long
SHORT_LINE = 3  # headings and list items of up to so many words need no punctuation
WRAPPED = 40  # characters that a line has at least if its sentence goes on in the next


def line_fault(line: str, following: str = "") -> str | None:
    """The first rule that a line breaks: punctuation, navigation or boilerplate; None for a clean one.

    A long line needs no punctuation at its end if the ``following`` line goes on in lower case, as in text wrapped at a fixed width.
    """
    words = line.encode("utf-8", "surrogatepass").split()
    if not words:
        return None
    if 5 * sum(w in SEPARATOR_WORDS for w in words) >= len(words) and len(words) > 1:
        return "navigation"
    if len(words) <= MENU_WORDS and NAVIGATION.match(line) and not SENTENCE_END.search(line):
        return "navigation"
    if BOILERPLATE.search(line):
        return "boilerplate"
    if 4 * sum(MARKED_WORD.search(w) is not None for w in words) > len(words):
        return "punctuation"
    goes_on = len(line) >= WRAPPED and following[:1].islower()
    if len(words) > SHORT_LINE and not goes_on and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def repeated_words(words: list) -> int:
    """Words that lie in three-word windows found at least twice in the text."""
    counts = Counter(zip(words, words[1:], words[2:]))
    if len(counts) == max(0, len(words) - 2):
        return 0
    total = upto = 0
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        if counts[window] > 1:
            total += i + 3 - max(i, upto)
            upto = i + 3
    return total


def measure(text: str | None) -> tuple:
    """Word, symbol and repetition counts, whether they fail, the verdict, and the text of the clean lines."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = text.split("\n")
    worded = [line for line in lines if line.strip(" \t\n\r\x0b\x0c")]
    repeated = repeated_words(words)
    characters = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < MIN_WORDS or 100 * repeated > 50 * len(words)
    faults = Counter()
    clean = []
    for line, following in zip(lines, [*lines[1:], ""]):
        fault = line_fault(line, following)
        if fault:
            faults[fault] += len(line.encode("utf-8", "surrogatepass").split())
        else:
            clean.append(line)
    lost = sum(faults.values())
    kept = not failed and lost <= MAX_LOST * len(words)
    return (len(words), characters, symbols, len(worded) - len(set(worded)), repeated, failed, kept,
            faults["punctuation"], faults["navigation"], faults["boilerplate"], "\n".join(clean))


FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
          "lost_punctuation long, lost_navigation long, lost_boilerplate long, clean_text string")


def apply_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as ``row`` with counts over the whole text, the verdict ``kept`` and ``clean_text``.

    A document under 50 words, or with more than half of its words in repeated
    three-word windows, fails. Otherwise lines are judged first: those that
    break the punctuation, navigation or boilerplate rule are left out of
    ``clean_text``, and the document is kept unless they held more than half of
    its words (the ``lost_`` columns count them). Null, empty and blank texts have no
    words and fail. Rows are neither moved nor merged.
    """
    names = [f.split()[0] for f in FIELDS.split(", ")]

    @F.pandas_udf(FIELDS)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=names)

    return docs.select(F.struct("*").alias("row"), measured(F.col(text)).alias("m")).select("row", "m.*")
