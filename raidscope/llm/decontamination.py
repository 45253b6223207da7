"""Finds documents that hold benchmark items, also in another order, by greedy string tiling.

Windows of five words, hashed as Karp-Rabin does, seed the matches between a document and
an item. The longest match that overlaps no earlier one is marked, again and again; the
marked share of the item's words is its coverage. Words are compared in lower case and
without punctuation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raidscope.llm.words import PUNCTUATION, Words, groups, hash_words
from raidscope.sources.tables import read_table

TILE_WORDS = 5
MIN_COVERAGE = 0.8
BLOCK_CHARACTERS = 16_000_000
_FILTER_BITS = 20
_NO_WORD = np.uint64(0)


class BenchmarkBlock:
    """A bounded block of benchmark items, indexed by their windows of ``TILE_WORDS`` words."""

    def __init__(self, item_ids: list, texts: list[str]):
        words = hash_words([t.lower() for t in texts], PUNCTUATION)
        hashes, first = words.windows(TILE_WORDS)
        begins = np.searchsorted(words.text, np.arange(len(texts)))
        self.item_ids = item_ids
        self.lengths = np.bincount(words.text, minlength=len(texts))
        self.item = words.text[first]
        self.place = first - begins[self.item]
        # Windows in order of their hash and the word before them, and of their hash and the word after.
        self.before = _Windows(hashes, _neighbour(words, first, -1))
        self.after = _Windows(hashes, _neighbour(words, first, TILE_WORDS))
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, texts: list[str]) -> pd.DataFrame:
        """The longest equal runs of words: ``text, item, text_word, item_word, length``.

        A run begins where two equal windows follow unequal words, and ends where they precede
        such. Only those pairs are built, so equal windows inside long runs take no memory.
        """
        words = hash_words([t.lower() for t in texts], PUNCTUATION)
        hashes, first = words.windows(TILE_WORDS)
        likely = self.seen[hashes >> np.uint64(64 - _FILTER_BITS)]
        hashes, first = hashes[likely], first[likely]
        ends = []
        for index, step in ((self.before, -1), (self.after, TILE_WORDS)):
            at, own = index.unequal_neighbours(hashes, _neighbour(words, first, step))
            text_word, item, item_word = first[at], self.item[own], self.place[own]
            # On a diagonal, beginnings and ends of runs alternate.
            order = np.lexsort((item_word, text_word - item_word, item, words.text[text_word]))
            ends.append((text_word[order], item[order], item_word[order]))
        (text_word, item, item_word), (_, _, last) = ends
        return pd.DataFrame(
            {
                "text": words.text[text_word],
                "item": item,
                "text_word": text_word,
                "item_word": item_word,
                "length": last - item_word + TILE_WORDS,
            }
        )

    def coverage(self, texts: list[str], least: float) -> Iterator[tuple[int, int, float]]:
        """Index of a text, index of an item, and coverage, where it is ``least`` or more."""
        for (text, item), found in self.matches(texts).groupby(["text", "item"], sort=True):
            size = int(self.lengths[item])
            begin, length = found["item_word"].to_numpy(), found["length"].to_numpy()
            change = np.bincount(begin, minlength=size + 1) - np.bincount(begin + length, minlength=size + 1)
            if np.count_nonzero(np.cumsum(change)) < least * size:
                continue
            share = tiled_words(begin, found["text_word"].to_numpy(), length) / size
            if share >= least:
                yield text, item, share


class _Windows:
    """Finds windows of items that equal a given one but have another neighbour."""

    def __init__(self, hashes: np.ndarray, neighbours: np.ndarray):
        self.hashes, own_hash = np.unique(hashes, return_inverse=True)
        self.neighbours, own_neighbour = np.unique(neighbours, return_inverse=True)
        codes = own_hash * len(self.neighbours) + own_neighbour
        self.order = np.argsort(codes, kind="stable")
        self.codes = codes[self.order]

    def unequal_neighbours(self, hashes: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of given windows, each beside the index of an item's window."""
        given = np.flatnonzero(np.isin(hashes, self.hashes))
        hashes, neighbours = hashes[given], neighbours[given]
        code = np.searchsorted(self.hashes, hashes) * len(self.neighbours)
        low, high = np.searchsorted(self.codes, code), np.searchsorted(self.codes, code + len(self.neighbours))
        # Windows with an equal neighbour lie together; they are left out.
        same = np.isin(neighbours, self.neighbours) & (neighbours != _NO_WORD)
        code += np.searchsorted(self.neighbours, neighbours)
        skip = np.where(same, np.searchsorted(self.codes, code), high)
        go_on = np.where(same, np.searchsorted(self.codes, code + 1), high)
        at, own = zip(_ranges(low, skip), _ranges(go_on, high))
        return given[np.concatenate(at)], self.order[np.concatenate(own)]


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each ``begin`` up to its ``end``, after the index of its range."""
    count = end - begin
    return np.repeat(np.arange(len(count)), count), np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def _neighbour(words: Words, first: np.ndarray, step: int) -> np.ndarray:
    """The hash of the word ``step`` words from each given one, or ``_NO_WORD`` outside its text."""
    at = np.clip(first + step, 0, max(len(words.hashes) - 1, 0))
    inside = (at == first + step) & (words.text[at] == words.text[first])
    return np.where(inside, words.hashes[at], _NO_WORD)


def tiled_words(item_word: np.ndarray, text_word: np.ndarray, length: np.ndarray, tile: int = TILE_WORDS) -> int:
    """Words of an item that greedy string tiling marks, given its longest equal runs with a text."""
    first = int(text_word.min())
    matches = [(-n, i, t - i) for n, i, t in zip(length.tolist(), item_word.tolist(), (text_word - first).tolist())]
    heapq.heapify(matches)
    in_item = np.zeros(int((item_word + length).max()), bool)
    in_text = np.zeros(int((text_word + length).max()) - first, bool)
    free_words = len(in_item)
    while matches and free_words >= tile:
        n, at, shift = heapq.heappop(matches)
        item, text = in_item[at : at - n], in_text[at + shift : at - n + shift]
        taken = item | text
        if not taken.any():
            item[:] = text[:] = True
            free_words += n
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], taken, [True]))))
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - begin >= tile:
                heapq.heappush(matches, (begin - end, at + begin, shift))
    return int(in_item.sum())


def benchmark_blocks(benchmark: DataFrame, characters: int = BLOCK_CHARACTERS) -> list[BenchmarkBlock]:
    """The benchmark in blocks of about ``characters``, each small enough for every task.

    Documents are searched once for each block. Null items are left out.
    """
    items = benchmark.select("item_id", "text").dropna()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // characters)
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    parts = (items.filter(own == k).distinct().toPandas() for k in range(blocks))
    return [BenchmarkBlock(p["item_id"].tolist(), p["text"].tolist()) for p in parts if len(p)]


def contained_items(text: Column, block: BenchmarkBlock, item_type: T.DataType, least: float = MIN_COVERAGE) -> Column:
    """Array of the items in a text column, as ``item_id, coverage``. Null counts as empty."""

    def found(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in parts:
            texts = column.fillna("").tolist()
            items: list[list[dict]] = [[] for _ in texts]
            for part in groups(texts):
                for i, item, share in block.coverage(texts[part], least):
                    items[part.start + i].append({"item_id": block.item_ids[item], "coverage": share})
            yield pd.Series(items)

    fields = T.StructType([T.StructField("item_id", item_type), T.StructField("coverage", T.DoubleType())])
    return F.pandas_udf(found, T.ArrayType(fields))(text)


def find_contamination(documents: DataFrame, benchmark: DataFrame, least: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage`` of every document that holds ``least`` of an item or more.

    Items of fewer than five words are never found. Null and empty texts hold nothing;
    repeated rows and repeated items give repeated results.
    """
    item_type = benchmark.schema["item_id"].dataType
    parts = [
        documents.select("doc_id", F.explode(contained_items(F.col("text"), block, item_type, least)).alias("found"))
        for block in benchmark_blocks(benchmark)
    ]
    if not parts:
        parts = [documents.limit(0).select("doc_id", F.lit(None).cast(T.StructType([T.StructField("item_id", item_type), T.StructField("coverage", T.DoubleType())])).alias("found"))]
    return reduce(DataFrame.unionAll, parts).select("doc_id", "found.*")


def clean_documents(documents: DataFrame, benchmark: DataFrame, least: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with all their columns."""
    item_type = benchmark.schema["item_id"].dataType
    for block in benchmark_blocks(benchmark):
        documents = documents.filter(F.size(contained_items(F.col("text"), block, item_type, least)) == 0)
    return documents


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the collected documents."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
