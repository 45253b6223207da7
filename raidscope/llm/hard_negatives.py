"""Hard negatives for contrastive training, found exactly with cover trees.

For each anchor, its positives are the most similar rows of the same label. The hard negatives
of a positive are the most similar rows of other labels whose similarity lies within a window
below the positive's: similar enough to teach something, not so similar that they are
probably positives with a wrong label. Similarity is the inner product.

The rows are dealt into blocks of bounded size, and each block gets a cover tree. A further
component gives all its vectors the same norm, so that they lie on a sphere, where a node's
covering radius bounds the inner product of an anchor with every vector below it from both
sides. A search descends level by level, leaves out nodes that lie outside all windows or
below what was found already, visits the most promising leaves first and computes their inner
products exactly. Anchors are dealt into parts as well, so a task holds one block and one part.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidscope.sources.checkpoint import materialize

POSITIVES = 5
NEGATIVES = 10
# A negative's score is from 30 to 90 percent of its positive's.
WINDOW = (30, 90)
SCALE = 256
# Scaled components are held within these bounds, so that all sums are exact.
LARGEST = 1 << 19
BLOCK_ROWS = 1 << 13
PART_ANCHORS = 1 << 12

_LEAF = 64
_SHRINK = 0.8
_AT_ONCE = 128
_NONE = np.iinfo(np.int64).min


class CoverTree:
    """A cover tree over the rows of one block.

    Every node has a centre among its rows and the greatest distance to any of them. The centres
    below a node cover its rows within the next level's radius and lie further than that apart.
    A node stays a leaf if it has few rows or if its rows lie about equally far apart, so that
    the next level would hold little more than single rows.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        norms = (vectors.astype(float) ** 2).sum(axis=1)
        self.norm = math.sqrt(norms.max())
        points = np.column_stack([vectors, np.sqrt(norms.max() - norms)])
        order = np.arange(len(ids))
        distance = np.linalg.norm(points - points[0], axis=1)
        found = [(0, distance.max(), 0, len(ids))]
        children, level = [(0, 0)], [distance.max()]
        node = 0
        while node < len(found):
            centre, radius, begin, end = found[node]
            below = level[node]
            while below >= radius > 0:
                below *= _SHRINK
            parts = self._split(points, order[begin:end], centre, below) if end - begin > _LEAF and radius > 0 else []
            children[node] = (len(found), len(found) + len(parts))
            for rows, first, reach in parts:
                order[begin : begin + len(rows)] = rows
                found.append((first, reach, begin, begin + len(rows)))
                begin += len(rows)
                children.append((0, 0))
                level.append(below)
            node += 1
        centre, radius, self.begin, self.end = (np.array(c) for c in zip(*found))
        self.children = np.array(children)
        self.centres = vectors[centre]
        # The angle that a node spans on the sphere around its centre.
        self.span = 2 * np.arcsin(np.minimum(1, radius / max(2 * self.norm, 1e-300)))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(data))
        return tree

    @staticmethod
    def _split(points: np.ndarray, rows: np.ndarray, centre: int, radius: float) -> list:
        nearest = np.linalg.norm(points[rows] - points[centre], axis=1)
        owner, centres = np.zeros(len(rows), int), [centre]
        while nearest.max() > radius:
            if len(centres) * 16 > len(rows):
                return []
            centres.append(rows[nearest.argmax()])
            distance = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            closer = distance < nearest
            owner[closer], nearest[closer] = len(centres) - 1, distance[closer]
        return [(rows[owner == k], c, nearest[owner == k].max()) for k, c in enumerate(centres)]

    def leaves(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves that can hold a score from ``low`` to ``high`` for any anchor, with the least
        and greatest score that each anchor can have there (infinite where a node above is outside)."""
        size = np.linalg.norm(anchors, axis=1)[:, None] * self.norm
        nodes, some = np.array([0]), np.ones((len(anchors), 1), bool)
        found = []
        while len(nodes):
            middle = np.arccos(np.clip(anchors @ self.centres[nodes].T / np.maximum(size, 1e-300), -1, 1))
            least = size * np.cos(np.minimum(np.pi, middle + self.span[nodes])) - 1e-6 * size - 1e-3
            most = size * np.cos(np.maximum(0, middle - self.span[nodes])) + 1e-6 * size + 1e-3
            some = some & (most >= low[:, None]) & (least <= high[:, None])
            first, last = self.children[nodes].T
            leaf = (first == last) & some.any(axis=0)
            found.append((nodes[leaf], np.where(some, least, np.inf)[:, leaf], np.where(some, most, -np.inf)[:, leaf]))
            inner = np.flatnonzero((first != last) & some.any(axis=0))
            parent = np.repeat(inner, (last - first)[inner])
            nodes = np.concatenate([np.arange(first[k], last[k]) for k in inner]) if len(inner) else nodes[:0]
            some = some[:, parent]
        return tuple(np.concatenate(c, axis=-1) for c in zip(*found))

    def search(self, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same: bool, count: int) -> list:
        """The ``count`` best rows of each anchor in each of its windows, as arrays of the anchor's
        position, the window, the row and the score.

        ``low`` and ``high`` have a row for each anchor and a column for each window. Rows have
        the anchor's label if ``same``, else another one. The anchor itself takes no part.
        """
        vectors = np.stack(anchors["vector"]).astype(float)
        ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        windows = low.shape[1]
        # Score and place in the order of ids in one number: higher scores first, then lower ids.
        place = np.empty(len(self.ids), np.int64)
        place[np.argsort(self.ids)] = np.arange(len(self.ids))[::-1]
        best = np.full((len(ids), windows, count), _NONE)
        leaves, least, most = self.leaves(vectors, low.min(axis=1), high.max(axis=1))
        rank = np.argsort(np.argsort(-most, axis=1), axis=1)
        seen, turn = 0, 1
        while seen < len(leaves):
            # Twice as many leaves in each turn, the most promising ones first.
            now = (rank >= seen) & (rank < seen + turn)
            seen, turn = seen + turn, turn * 2
            worst = best.min(axis=2)
            floor = np.where(worst == _NONE, low, np.maximum(low, worst // BLOCK_ROWS))
            open_ = (most[:, None, :] >= floor[:, :, None]) & (least[:, None, :] <= high[:, :, None])
            now &= open_.any(axis=1)
            for k in np.flatnonzero(now.any(axis=0)):
                rows = slice(self.begin[leaves[k]], self.end[leaves[k]])
                who = np.flatnonzero(now[:, k])
                scores = vectors[who] @ self.vectors[rows].T.astype(float)
                fits = (self.labels[rows] == labels[who, None]) == same
                fits &= self.ids[rows] != ids[who, None]
                keys = scores.astype(np.int64) * BLOCK_ROWS + place[rows]
                for w in range(windows):
                    inside = fits & (scores >= low[who, w, None]) & (scores <= high[who, w, None])
                    every = np.concatenate([best[who, w], np.where(inside, keys, _NONE)], axis=1)
                    best[who, w] = np.partition(every, -count, axis=1)[:, -count:]
        anchor, window, at = np.nonzero(best != _NONE)
        found = best[anchor, window, at]
        by_place = np.empty(len(self.ids), np.int64)
        by_place[place] = self.ids
        return [anchor, window, by_place[found % BLOCK_ROWS], found // BLOCK_ROWS]


def _distinct(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each id: of several, the least by label and vector."""
    if rows["vec_id"].is_unique:
        return rows
    order = sorted(range(len(rows)), key=lambda i: (rows["vec_id"].iloc[i], rows["label"].iloc[i], tuple(rows["vector"].iloc[i])))
    return rows.iloc[order].drop_duplicates("vec_id")


def _trees(rows: pd.DataFrame) -> pd.DataFrame:
    """The cover trees of one block; more than one only if hashing made it too large."""
    rows = _distinct(rows)
    found = []
    for begin in range(0, len(rows), BLOCK_ROWS):
        part = rows.iloc[begin : begin + BLOCK_ROWS]
        tree = CoverTree(part["vec_id"].to_numpy(), part["label"].to_numpy(), np.stack(part["vector"]).astype(np.int32))
        found.append((rows["block"].iloc[0], tree.to_bytes()))
    return pd.DataFrame(found, columns=["block", "tree"])


def _positives(trees: pd.DataFrame, anchors: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for tree in map(CoverTree.from_bytes, trees["tree"]):
        for begin in range(0, len(anchors), _AT_ONCE):
            some = anchors.iloc[begin : begin + _AT_ONCE]
            anywhere = np.full((len(some), 1), np.inf)
            anchor, _, row, score = tree.search(some, -anywhere, anywhere, True, POSITIVES)
            yield pd.DataFrame({"anchor_id": some["vec_id"].to_numpy()[anchor], "positive_id": row, "positive_score": score})


def _negatives(trees: pd.DataFrame, anchors: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for tree in map(CoverTree.from_bytes, trees["tree"]):
        for begin in range(0, len(anchors), _AT_ONCE):
            some = anchors.iloc[begin : begin + _AT_ONCE]
            # Scores are whole numbers, and so are the windows' ends. Missing positives have none.
            low, high = np.full((len(some), POSITIVES), np.inf), np.full((len(some), POSITIVES), -np.inf)
            for i, scores in enumerate(some["scores"]):
                low[i, : len(scores)] = [-(-WINDOW[0] * int(s) // 100) for s in scores]
                high[i, : len(scores)] = [WINDOW[1] * int(s) // 100 for s in scores]
            anchor, window, row, score = tree.search(some, low, high, False, NEGATIVES)
            positive = [some["positives"].iloc[a][w] for a, w in zip(anchor, window)]
            positive_score = [some["scores"].iloc[a][w] for a, w in zip(anchor, window)]
            yield pd.DataFrame(
                {
                    "anchor_id": some["vec_id"].to_numpy()[anchor],
                    "positive_id": positive,
                    "positive_score": positive_score,
                    "negative_id": row,
                    "negative_score": score,
                }
            )


def _search(trees: DataFrame, anchors: DataFrame, parts: int, find, schema: str) -> DataFrame:
    """Apply ``find`` to every block's trees with every part of the anchors."""
    blocks = trees.select("block").distinct()
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    trees = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    every = blocks.agg(F.collect_list("block").alias("blocks"))
    dealt = anchors.select("*", part).join(F.broadcast(every)).withColumn("block", F.explode("blocks")).drop("blocks")

    def of_block(_, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(find(left, right)) if len(left) and len(right) else []
        names = [c.split()[0] for c in schema.split(", ")]
        return pd.concat(found) if found else pd.DataFrame(columns=names)

    return trees.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInPandas(of_block, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` is a condition on ``vec_id``. Each
    component x becomes ``floor(256 * x)``, within ``LARGEST``. Ties go to the smaller ``vec_id``.
    Rows with a null id or label, or a null vector or one with a null or non-finite component,
    take no part. Of rows that repeat an id one counts. Shorter vectors are filled up with zeros.
    A positive without negatives in its window has no rows, and so has an anchor without positives.
    """
    value = F.col("embedding")
    sound = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(value, lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & sound)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"))
    count, anchors, width = rows.agg(F.count("*"), F.count_if(is_anchor), F.max(F.size("vector"))).first()
    width = max(width or 1, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    # Blocks are three quarters full on average, so that hashing hardly ever makes one too large.
    blocks, parts = -(-count * 4 // (3 * BLOCK_ROWS)) or 1, -(-anchors // PART_ANCHORS) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    trees = materialize(dealt.groupBy("block").applyInPandas(_trees, "block int, tree binary"))
    chosen = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    found = _search(trees, chosen, parts, _positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= POSITIVES)
    listed = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("p"))
    windows = listed.select(F.col("anchor_id").alias("vec_id"), F.col("p.positive_id").alias("positives"), F.col("p.positive_score").alias("scores"))
    searched = materialize(chosen.join(windows, "vec_id"))

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _search(trees, searched, parts, _negatives, schema)
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(hardest)).filter(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
