"""Quality scores learned from preference pairs with the Bradley-Terry model.

A labelled good document is preferred to a labelled bad one. The model gives every
document a strength, linear in its statistics, so that the logistic function of a
difference of strengths is the chance that the first is preferred. All pairs of a good and
a bad document count. Documents of about the same strength are summed up together, so the
pairs need not be formed. As many labelled documents lie below the threshold as are bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidscope.llm.labelled import known_labels
from raidscope.llm.statistics import MEASURES, statistics_of
from raidscope.sources.checkpoint import materialize
from raidscope.sources.tables import read_table

# Strengths from -32 to 32 are summed up in so many levels.
LEVELS = 512
# Sums are made in so many parts, each of a few megabytes at most, and added up on the driver.
PARTS = 16


@dataclass
class Ranking:
    """A fitted model: how to scale the statistics, their weights and the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def scaled(self, statistics: pd.DataFrame) -> np.ndarray:
        return np.clip((statistics[MEASURES].to_numpy(float) - self.mean) / self.scale, -8, 8)

    def strength(self, statistics: pd.DataFrame) -> np.ndarray:
        return self.scaled(statistics) @ self.weights

    def score(self, statistics: pd.DataFrame) -> np.ndarray:
        """From 0 to 1; at least 0.5 from the threshold on."""
        return 1 / (1 + np.exp(-np.clip(self.strength(statistics) - self.threshold, -500, 500)))


def _total(rows: pd.DataFrame | DataFrame, part: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum over all ``rows`` of what ``part`` returns for some of them, an array of fixed shape."""
    if isinstance(rows, pd.DataFrame):
        return part(rows)

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for frame in frames:
            found = part(frame) if found is None else found + part(frame)
        if found is not None:
            yield pd.DataFrame({"part": [found.tobytes()]})

    total = part(pd.DataFrame(columns=[*MEASURES, "quality"], dtype=float))
    for row in rows.select(*MEASURES, "quality").coalesce(PARTS).mapInPandas(parts, "part binary").collect():
        total = total + np.frombuffer(row.part).reshape(total.shape)
    return total


def _moments(model: Ranking) -> Callable[[pd.DataFrame], np.ndarray]:
    """For bad and good documents and each level of strength: their number, sums and sums of products."""

    def moments(rows: pd.DataFrame) -> np.ndarray:
        x = np.column_stack([np.ones(len(rows)), model.scaled(rows)])
        level = np.clip((x[:, 1:] @ model.weights + 32) * (LEVELS / 64), 0, LEVELS - 1).astype(int)
        at = level + LEVELS * (rows["quality"].to_numpy(float) == 1)
        found = [np.bincount(at, x[:, i] * x[:, j], 2 * LEVELS) for i in range(x.shape[1]) for j in range(x.shape[1])]
        return np.array(found).T.reshape(2, LEVELS, x.shape[1], x.shape[1])

    return moments


def _newton_step(model: Ranking, bad: np.ndarray, good: np.ndarray, penalty: float) -> np.ndarray:
    """The step over all pairs of the documents summed up in ``bad`` and ``good``."""
    bad, good = bad[bad[:, 0, 0] > 0], good[good[:, 0, 0] > 0]
    (n, x, xx), (m, y, yy) = ((t[:, 0, 0], t[:, 0, 1:], t[:, 1:, 1:]) for t in (good, bad))
    above, below = x @ model.weights / n, y @ model.weights / m
    wrong = 1 / (1 + np.exp(np.clip(above[:, None] - below, -30, 30)))
    unsure = wrong * (1 - wrong)
    pairs = n.sum() * m.sum()
    slope = n @ wrong @ y - (wrong @ m) @ x
    # Within a level, strengths differ a little from their mean.
    slope += (unsure @ m) @ (xx @ model.weights - above[:, None] * x) + (n @ unsure) @ (yy @ model.weights - below[:, None] * y)
    slope = slope / pairs + penalty * model.weights
    crossed = x.T @ unsure @ y
    curve = np.tensordot(unsure @ m, xx, 1) + np.tensordot(n @ unsure, yy, 1) - crossed - crossed.T
    return np.linalg.solve(curve / pairs + penalty * np.eye(len(slope)), slope)


def _strength_at(model: Ranking, rows: pd.DataFrame | DataFrame, rank: float) -> float:
    """The strength that ``rank`` of the rows lie below, found in ever narrower ranges."""
    reach = 8 * np.abs(model.weights).sum() + 1e-9
    low, high = -reach, reach
    while high - low > 1e-9 * reach:
        edges = np.linspace(low, high, 4097)
        # The number of rows below each edge.
        below = _total(rows, lambda part: np.searchsorted(np.sort(model.strength(part)), edges).astype(float))
        at = min(max(int(np.searchsorted(below, rank, side="right")), 1), len(edges) - 1)
        low, high = edges[at - 1], edges[at]
    return float(low)


def fit_ranking(labelled: pd.DataFrame | DataFrame, penalty: float = 1e-3) -> Ranking:
    """Fit on all pairs of a good and a bad document in ``labelled``, by Newton's method.

    Every step is a sum over all rows, so a Spark frame is never gathered. Without both good
    and bad documents there are no pairs: all weights are 0 and every score is 0.5.
    """
    none = np.zeros(len(MEASURES))
    model = Ranking(none, none + 1, none)
    bad, good = _total(labelled, lambda rows: np.bincount(rows["quality"].to_numpy(float) == 1, minlength=2).astype(float))
    n = bad + good
    if not bad or not good:
        return model
    mean = _total(labelled, lambda rows: rows[MEASURES].to_numpy(float).sum(axis=0)) / n
    spread = _total(labelled, lambda rows: ((rows[MEASURES].to_numpy(float) - mean) ** 2).sum(axis=0)) / n
    model = Ranking(mean, np.sqrt(spread) + 1e-6, none)
    for _ in range(25):
        step = _newton_step(model, *_total(labelled, _moments(model)), penalty)
        model = Ranking(model.mean, model.scale, model.weights - step)
        if np.abs(step).max() < 1e-4:
            break
    model.threshold = _strength_at(model, labelled, bad)
    return model


def ranking_score(statistics: Column, model: Ranking) -> Column:
    """The score of a struct of document statistics."""

    def scores(parts: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for rows in parts:
            yield pd.Series(model.score(rows))

    return F.pandas_udf(scores, "double")(statistics)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: crc32 of its id as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Learns from all labelled documents that are not held out. Empty and null texts are scored
    like any other; repeated rows give repeated results, and the model learns from one of them.
    """
    # Each text is read once; its statistics serve to fit and to score.
    found = materialize(documents.select("doc_id", statistics_of(F.col("text")).alias("s")))
    measures = F.struct(*(F.col(f"s.{m}") for m in MEASURES))
    known = known_labels(labels, ~held_out(F.col("doc_id")))
    learned = found.join(known, "doc_id").groupBy("doc_id").agg(F.min(F.struct(measures.alias("s"), "quality")).alias("row"))
    model = fit_ranking(materialize(learned.select("row.s.*", "row.quality")))
    scored = found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), ranking_score(measures, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every collected document."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
