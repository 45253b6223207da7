"""Per-document statistics of words, symbols, repetition and layout.

They describe form, not topic, so models on them work alike in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from raidscope.llm.words import WHITE_SPACE, Words, groups, hash_words

SYMBOLS = "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Shares and means that models take as inputs.
MEASURES = [
    "log_words",
    "mean_word_chars",
    "symbols_per_word",
    "repeated_share",
    "duplicate_line_share",
    "distinct_share",
    "same_as_previous",
    "upper_share",
    "digit_share",
    "mark_share",
    "exclamations_per_word",
    "words_per_line",
]

SCHEMA = ", ".join([f"{c} long" for c in COUNTS] + [f"{m} double" for m in MEASURES])

_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_CONTINUED = (_BYTES & 0xC0) == 0x80  # second and later bytes of a character
_MARK = np.isin(_BYTES, [ord(c) for c in "!?,.;:|*#%&$-_=+/\\<>[](){}\"'"])


def _repeated_words(words: Words, texts: int) -> np.ndarray:
    """Words of each text that lie in a three-word window found twice or more in it."""
    hashes, first = words.windows(3)
    keys = hashes ^ (words.text[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = first[counts[inverse] > 1]
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[again + k] = True
    return np.bincount(words.text[covered], minlength=texts)


def _duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def text_statistics(texts: list[str]) -> pd.DataFrame:
    """One row of counts and measures for each text."""
    parts = [_statistics(texts[part]) for part in groups(texts)]
    return pd.concat(parts, ignore_index=True) if parts else _statistics([])


def _statistics(texts: list[str]) -> pd.DataFrame:
    n = len(texts)
    words = hash_words(texts)
    per_text = lambda table: np.add.reduceat(table[words.data].astype(np.int64), words.bounds[:-1]) if n else np.zeros(0)
    n_words = np.bincount(words.text, minlength=n)
    word_chars = per_text(~(WHITE_SPACE | _CONTINUED))
    symbols = per_text(_IS_SYMBOL)
    duplicates = np.array([_duplicate_lines(t) for t in texts], np.int64)
    lines = np.array([t.count("\n") + 1 for t in texts], np.int64)
    repeated = _repeated_words(words, n)
    same = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    own = np.unique(words.hashes ^ (words.text.astype(np.uint64) << np.uint64(40)), return_index=True)[1]
    at_least_one, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    return pd.DataFrame(
        {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": symbols,
            "n_dup_lines": duplicates,
            "n_repeat_words": repeated,
            "log_words": np.log1p(n_words),
            "mean_word_chars": word_chars / at_least_one,
            "symbols_per_word": symbols / at_least_one,
            "repeated_share": repeated / at_least_one,
            "duplicate_line_share": duplicates / np.maximum(lines, 1),
            "distinct_share": np.bincount(words.text[own], minlength=n) / at_least_one,
            "same_as_previous": np.bincount(words.text[1:][same], minlength=n) / at_least_one,
            "upper_share": per_text(_UPPER) / chars,
            "digit_share": per_text(_DIGIT) / chars,
            "mark_share": per_text(_MARK) / chars,
            "exclamations_per_word": per_text(_BYTES == ord("!")) / at_least_one,
            "words_per_line": np.log1p(n_words / np.maximum(lines, 1)),
        }
    )


def _series(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in parts:
        yield text_statistics(texts.fillna("").tolist())


def statistics_of(text: Column) -> Column:
    """A struct of all statistics of a text column; null counts as empty."""
    return F.pandas_udf(_series, SCHEMA)(text)
