"""Quality rules: fixed limits, then gradient-boosted trees over document statistics.

The trees are kept as flat numpy arrays of nodes, so a batch of documents walks all
trees at once. On chosen statistics the score can only fall as they rise, so that no
document gains by holding more symbols or more repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidscope.llm.labelled import labelled_statistics
from raidscope.llm.statistics import COUNTS, MEASURES, text_statistics
from raidscope.sources.tables import read_table

SAMPLE_ROWS = 10_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Statistics on which the score must not rise.
FALLING = {
    "symbols_per_word",
    "repeated_share",
    "duplicate_line_share",
    "same_as_previous",
    "upper_share",
    "exclamations_per_word",
}


@dataclass
class Trees:
    """Nodes of all trees, one after another. A leaf is its own child."""

    start: float = 0.0
    roots: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    limit: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    depth: int = 0

    def add(self, value: float) -> int:
        node = len(self.value)
        self.feature.append(0)
        self.limit.append(0.0)
        self.left.append(node)
        self.right.append(node)
        self.value.append(value)
        return node

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds that a document is good."""
        if not self.roots:
            return np.full(len(x), self.start)
        feature, limit, value = np.array(self.feature), np.array(self.limit), np.array(self.value)
        children = np.array([self.left, self.right])
        at = np.tile(np.array(self.roots), (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = children[(x[rows, feature[at]] > limit[at]).astype(int), at]
        return self.start + value[at].sum(axis=1)


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    directions: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    rate: float = 0.25,
    bins: int = 48,
    min_leaf: float = 2.0,
) -> Trees:
    """Boost ``trees`` trees on the logistic loss. ``directions`` holds -1, 0 or 1 for each column.

    Without rows of both classes the model is a constant that accepts everything.
    """
    if len(np.unique(y)) < 2:
        return Trees()
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)])
    model = Trees(start=float(np.log(y.mean() / (1 - y.mean()))), depth=depth)
    score = np.full(len(y), model.start)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = y - chance, chance * (1 - chance)
        root = model.add(0.0)
        model.roots.append(root)
        todo = [(root, np.arange(len(y)), -np.inf, np.inf, 0)]
        while todo:
            node, rows, low, high, level = todo.pop()
            total, weight = slope[rows].sum(), curve[rows].sum()
            found = _best_split(binned[:, rows], edges, slope[rows], curve[rows], directions, low, high, min_leaf)
            if level == depth or found is None:
                model.value[node] = rate * float(np.clip(total / (weight + 1), low, high))
                score[rows] += model.value[node]
                continue
            column, cut, left_value, right_value = found
            middle = (left_value + right_value) / 2
            under, over = (low, high), (low, high)
            if directions[column] > 0:
                under, over = (low, middle), (middle, high)
            elif directions[column] < 0:
                under, over = (middle, high), (low, middle)
            model.feature[node], model.limit[node] = column, float(edges[column][cut])
            model.left[node], model.right[node] = model.add(0.0), model.add(0.0)
            goes_left = binned[column, rows] <= cut
            todo.append((model.left[node], rows[goes_left], *under, level + 1))
            todo.append((model.right[node], rows[~goes_left], *over, level + 1))
    return model


def _best_split(binned, edges, slope, curve, directions, low, high, min_leaf):
    """Column, last bin on the left and both leaf values of the split that gains most."""
    best, most = None, 1e-6
    total, weight = slope.sum(), curve.sum()
    for column, cuts in enumerate(edges):
        if not len(cuts):
            continue
        left = np.bincount(binned[column], slope, len(cuts) + 1).cumsum()[:-1]
        left_weight = np.bincount(binned[column], curve, len(cuts) + 1).cumsum()[:-1]
        right, right_weight = total - left, weight - left_weight
        left_value = np.clip(left / (left_weight + 1), low, high)
        right_value = np.clip(right / (right_weight + 1), low, high)
        gain = left**2 / (left_weight + 1) + right**2 / (right_weight + 1) - total**2 / (weight + 1)
        allowed = (left_weight >= min_leaf) & (right_weight >= min_leaf)
        allowed &= directions[column] * (right_value - left_value) >= 0
        gain = np.where(allowed, gain, 0)
        cut = int(gain.argmax())
        if gain[cut] > most:
            best, most = (column, cut, float(left_value[cut]), float(right_value[cut])), gain[cut]
    return best


def fit_quality_trees(sample: pd.DataFrame) -> Trees:
    """Trees that tell good from bad documents by their statistics."""
    directions = np.array([-1 if m in FALLING else 0 for m in MEASURES])
    return fit_trees(sample[MEASURES].to_numpy(float), sample["quality"].to_numpy(float), directions)


def quality_verdict(text: Column, model: Trees, min_score: float = 0.0) -> Column:
    """Struct of the base counts, ``base_failed``, ``score`` (log odds) and ``kept``."""

    def verdicts(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            found = text_statistics(texts.fillna("").tolist())
            failed = (found["n_words"] < MIN_WORDS) | (
                100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
            )
            score = model.score(found[MEASURES].to_numpy(float))
            yield found[COUNTS].assign(base_failed=failed, score=score, kept=~failed & (score >= min_score))

    fields = ", ".join(f"{c} long" for c in COUNTS)
    return F.pandas_udf(verdicts, f"{fields}, base_failed boolean, score double, kept boolean")(text)


def apply_quality_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, base counts, ``base_failed``, ``kept`` and ``score`` of every document.

    A null text has no words and fails, as an empty one does. Repeated rows give repeated
    results; other columns are not read.
    """
    model = fit_quality_trees(labelled_statistics(documents, labels, sample_rows))
    judged = documents.select("doc_id", quality_verdict(F.col("text"), model).alias("v"))
    return judged.select("doc_id", *(f"v.{c}" for c in [*COUNTS, "base_failed", "kept", "score"]))


def passing_documents(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``documents`` that pass the rules, with all their columns."""
    model = fit_quality_trees(labelled_statistics(documents, labels, sample_rows))
    return documents.filter(quality_verdict(F.col("text"), model)["kept"])


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every collected document."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
