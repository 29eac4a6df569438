"""Cleaning texts line by line, then rejecting those that lose too much.

Rules for punctuation, navigation and boilerplate judge each line on its own. Lines that
fail are removed, and a document is rejected if more than half of its words went with
them. Two rules on the whole text come first: it must have enough words, and few of them
may stand in repeated passages.

Defined results for odd rows: null text counts as empty; a text without words is rejected;
lines without words always stay; ids may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.llm.words import EXACT_CODES, mix, pieces, shingles, split_words, text_bytes

MIN_WORDS = 10
MAX_REPEATED = 0.2
MAX_LOST = 0.5
WINDOW = 5

_WORD = r"[^ \t-\r]+"
_SYMBOLS = "#*$%&|<>"
#: A line of more than a few words ends with one of these marks, or with a letter if it is long.
_SENTENCE_END = r"[.!?:;…。！？؟।\"'”’»)\]][ \t-\r]*$"
_SHORT_LINE, _LONG_LINE = 4, 20
#: Marks that no sentence has after every third word: symbols, and exclamation or question marks in a row.
_ODD_MARKS = r"[#*$%&<>=~^_\\]+|[!?]{2,}"
#: What stands between the entries of a menu or a path of pages.
_SEPARATORS = r"[ \t](?:\||»|›|>|·|•|/|::|→)(?:[ \t]|$)"
#: Phrases that page frames repeat, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "use cookies",
    "click here", "read more", "sign up", "sign in", "log in", "subscribe to", "share this", "enable javascript",
    "back to top", "skip to content", "powered by", "lorem ipsum",
)
_BOILERPLATE_WORDS = 30


def failing_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each line whether it breaks a rule, and how many words it has."""
    count = lambda pattern: pc.count_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
    words = count(_WORD)
    ends = pc.match_substring_regex(lines, _SENTENCE_END).to_numpy(zero_copy_only=False)
    unfinished = (words > _SHORT_LINE) & (words < _LONG_LINE) & ~ends
    noisy = 3 * count(_ODD_MARKS) > words
    navigation = 4 * count(_SEPARATORS) > words
    phrase = pc.match_substring_regex(lines, "|".join(BOILERPLATE), ignore_case=True).to_numpy(zero_copy_only=False)
    return (words > 0) & (unfinished | noisy | navigation | (phrase & (words <= _BOILERPLATE_WORDS))), words


def repeated_words(content: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them stand in a window of words that the text has twice or more."""
    words = split_words(content, first, byte_codes=EXACT_CODES)
    codes, begins = shingles(words, WINDOW)
    text = np.repeat(np.arange(len(first) - 1), np.diff(begins))
    _, which, times = np.unique(codes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    at = (np.arange(len(codes)) - begins[text] + words.first[text])[times[which] > 1]
    size = len(words.codes) + WINDOW + 1
    covered = np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + WINDOW, minlength=size)) > 0
    return np.diff(words.first), np.diff(np.concatenate(([0], np.cumsum(covered)))[words.first])


def _judged(batches: Iterator[pa.RecordBatch], min_words: int, max_repeated: float, max_lost: float) -> Iterator[pa.RecordBatch]:
    symbols = np.isin(np.arange(256), list(_SYMBOLS.encode()))
    letters = np.array([not (b == 32 or 9 <= b <= 13 or 128 <= b < 192) for b in range(256)])
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = piece.column("text").fill_null("")
            content, first = text_bytes(texts)
            total = lambda kind: np.diff(np.concatenate(([0], np.cumsum(kind[content])))[first])
            n_words, n_repeated = repeated_words(content, first)
            split = pc.split_pattern(texts, "\n")
            lines = split.flatten().dictionary_encode()
            which = lines.indices.to_numpy()
            text = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
            failed, words = (values[which] for values in failing_lines(lines.dictionary))
            per_text = lambda mask, weights=None: np.bincount(text[mask], weights, len(texts)).astype(np.int64)
            filled = words > 0
            distinct = np.unique(text[filled] * len(lines.dictionary) + which[filled]) // max(1, len(lines.dictionary))
            lost = per_text(failed, words[failed])
            base_failed = (n_words < min_words) | (n_repeated > max_repeated * n_words)
            left = np.concatenate(([0], np.cumsum(np.bincount(text[~failed], minlength=len(texts)))))
            cleaned = pa.ListArray.from_arrays(pa.array(left, pa.int32()), split.flatten().filter(pa.array(~failed)))
            columns = {
                "id": piece.column("id"),
                "n_words": n_words,
                "word_chars": total(letters),
                "n_symbols": total(symbols),
                "n_dup_lines": per_text(filled) - np.bincount(distinct, minlength=len(texts)),
                "n_repeat_words": n_repeated,
                "n_lost_words": lost,
                "base_failed": base_failed,
                "kept": ~base_failed & (lost <= max_lost * n_words),
                "cleaned": pc.binary_join(cleaned, "\n"),
            }
            yield pa.RecordBatch.from_pydict(columns)


def cleaned_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = MIN_WORDS,
    max_repeated: float = MAX_REPEATED,
    max_lost: float = MAX_LOST,
) -> DataFrame:
    """Every document without its failing lines, and whether enough of it is left.

    Returns the id, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``,
    ``n_lost_words`` (words in removed lines), ``base_failed``, ``kept`` and ``cleaned``, the
    text of the lines that passed.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"))
    return (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(
            partial(_judged, min_words=min_words, max_repeated=max_repeated, max_lost=max_lost),
            f"id {kind}, {counts}, base_failed boolean, kept boolean, cleaned string",
        )
        .withColumnRenamed("id", id_column)
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What the line rules say of each text of ``documents``."""
    return cleaned_lines(spark.read.parquet(f"{folder}/documents.parquet")).drop("cleaned")
