"""Repetition inside texts, found with suffix arrays over their words.

The suffixes of many texts are sorted together by prefix doubling; each text's words are
symbols of their own, so no match crosses from one text to another. In sorted order the
longest repeat that begins at a word is the longer of its common prefixes with its two
neighbours. These repeats are united into spans, and a text is dropped if they cover too
much of it or if one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from .texts import documents, slices

WINDOW = 8  # words, a power of two
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def prefix_ranks(symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until all suffixes differ.

    ``ends`` has for each suffix where its text ends. Suffixes of equal rank share the prefix.
    """
    n, length, levels = len(symbols), 1, []
    rank, active = np.zeros(n, np.int64), np.arange(n)
    key = symbols
    while len(active):
        # Sorting splits each class of equal ranks; the rank is where the class begins.
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old, at = rank[active], np.arange(len(active))
        fresh = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
        size = np.diff(fresh, append=len(key))
        whole = np.flatnonzero(np.diff(old, prepend=-1))
        begins = np.repeat(whole, np.diff(whole, append=len(key)))
        rank = rank.copy()
        rank[active] = old + np.repeat(fresh, size) - begins[at]
        levels.append(rank)
        active = active[np.repeat(size, size) > 1]
        after = active + length
        follows = np.where(after < ends[active], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + follows
        length *= 2
    return levels


def longest_repeats(levels: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeated run of words that begins there, or 0 if under ``WINDOW``."""
    n = len(ends)
    order, windows = np.empty(n, np.int64), WINDOW.bit_length() - 1
    order[levels[-1]] = np.arange(n)
    if len(levels) <= windows:
        return np.zeros(n, np.int64)
    equal = levels[windows][order[:-1]] == levels[windows][order[1:]]
    left, right = order[:-1][equal], order[1:][equal]
    common = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        same = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        common += same.astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Whether each word lies in one of the spans that begin at the words and have these lengths."""
    reach = np.maximum.accumulate(np.arange(len(lengths)) + lengths)
    return reach > np.arange(len(lengths))


def repetition_counts(texts: list[str]) -> pd.DataFrame:
    """The figures ``COUNTS`` of each text."""
    words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    counts = pd.DataFrame(0, index=range(len(texts)), columns=list(COUNTS))
    counts["n_words"] = sizes
    counts["n_symbols"] = [sum(map(text.count, SYMBOLS)) for text in texts]
    for i, text in enumerate(texts):
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        counts.at[i, "n_dup_lines"] = len(lines) - len(set(lines))
        counts.at[i, "word_chars"] = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    if total := int(sizes.sum()):
        names = {w: i for i, w in enumerate(set().union(*words))}
        symbols = np.fromiter(map(names.__getitem__, chain.from_iterable(words)), np.int64, total)
        owner = np.repeat(np.arange(len(texts)), sizes)
        ends = np.cumsum(sizes)[owner]
        levels = prefix_ranks(owner * len(names) + symbols, ends)
        longest = longest_repeats(levels, ends)
        spans = np.flatnonzero(sizes)
        first = (np.cumsum(sizes) - sizes)[spans]
        # A window is found twice exactly if a repeat of its length or more begins with it.
        for name, lengths in (("n_repeat_words", np.minimum(longest, WINDOW)), ("covered_words", longest)):
            counts.loc[spans, name] = np.add.reduceat(covered(lengths).astype(np.int64), first)
        counts.loc[spans, "longest_repeat"] = np.maximum.reduceat(longest, first)
    return counts


def judge_repetition(docs: DataFrame, most_covered: float = 0.2, longest: int = 50) -> DataFrame:
    """Word, symbol, line and repetition counts of every text, and whether to keep it.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``base_failed`` marks texts of
    under 20 words and those with over 30 % of their words in repeated 8-word windows.
    ``kept`` also needs at most the fraction ``most_covered`` of words inside repeats of 8
    words or more, and no repeat of over ``longest`` words. A null or empty text has no
    words and fails. Rows are independent; an empty table gives an empty result.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in slices(texts):
                found = repetition_counts(texts[part])
                found.insert(0, "doc_id", batch["doc_id"][part].array)
                words, again = found["n_words"], found["n_repeat_words"]
                found["base_failed"] = (words < 20) | (100 * again > 30 * words)
                found["kept"] = ~(found["base_failed"] | (found["covered_words"] > most_covered * words)
                                  | (found["longest_repeat"] > longest))
                yield found

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInPandas(judge, schema)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return judge_repetition(documents(spark, folder, "doc_id", "text"))
