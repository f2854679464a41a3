"""Hard negatives: rows of other labels that score almost as high with an anchor as its positives.

The search runs on a tree of split points. Every row belongs to the split point
it is nearest to, and a node stores, for each of its points, the least and the
greatest distance to the rows of each sibling. A query wants rows within a range
of scores, which is a ring of distances around the anchor; a sibling whose stored
range lies outside that ring, seen from any split point, is left out. Leaves are
compared in full, so the results are exact.

The top node is spread over the cluster: its subtrees are built in tasks, and
anchors travel only to subtrees that may hold an answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.llm.components import stored

SPLITS = 32
TREE_ROWS = 100_000
LEAF_ROWS = 1024

_SAMPLE_PER_SPLIT = 32
_ANCHORS_AT_ONCE = 256
_LEAF_SLICE = 4096
_LEAST, _MOST = -(1 << 62), 1 << 62
_ASKED = "tree int, asks boolean, key bigint, id bigint, label bigint, vector array<bigint>, low array<bigint>, high array<bigint>"


class Space(NamedTuple):
    """All rows have at most ``dim`` components and a squared length of at most ``top``.

    With one more component every row gets the squared length ``top`` and every
    anchor keeps its own, so a higher score always means a smaller distance.
    """

    dim: int
    top: int

    def vectors(self, column: pa.Array) -> np.ndarray:
        """The vectors as rows; missing components are 0. Products are exact: whole numbers below 2^52, else 64-bit integers."""
        kind = np.float64 if self.top < 1 << 52 else np.int64
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        flat = column.flatten().to_numpy(zero_copy_only=False)
        if (lengths == self.dim).all():
            return flat.reshape(-1, self.dim).astype(kind)
        out = np.zeros((len(column), self.dim), kind)
        out[np.arange(self.dim) < lengths[:, None]] = flat
        return out

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        plain = vectors.astype(np.float64)
        rest = np.sqrt(np.maximum(self.top - (plain * plain).sum(axis=1), 0))
        return np.column_stack([plain, rest])

    def slack(self) -> float:
        """More than the rounding error of any distance."""
        return 1e-6 * max(self.top, 1) ** 0.5


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def spread_points(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different rows of ``sample``, each the farthest from those before it."""
    chosen, away = [], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(sample, sample[chosen[-1:]])[:, 0])
        away[chosen] = 0
    return sample[chosen]


class Split(NamedTuple):
    """Split points and the range of distances from point ``i`` to the rows nearest to point ``j``."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def reaches(self, away: np.ndarray, near: np.ndarray, far: np.ndarray, j: int, slack: float) -> np.ndarray:
        """Which anchors, ``away`` from the points, may find rows at a distance from ``near`` to ``far`` in subtree ``j``."""
        least = np.maximum(away - far[:, None], near[:, None] - away)
        return ((self.low[:, j] <= away + far[:, None] + slack) & (self.high[:, j] >= least - slack)).all(axis=1)


class Tree:
    """The rows of one task, split until a leaf has ``leaf_rows`` or does not part."""

    def __init__(self, space: Space, rows: pa.Table, splits: int, leaf_rows: int) -> None:
        # Exact repeats of a row have the same key and count once.
        _, first = np.unique(rows["key"].to_numpy(), return_index=True)
        rows = rows.take(pa.array(first)).combine_chunks()
        self.space, self.splits, self.leaf_rows = space, splits, leaf_rows
        self.keys, self.ids, self.labels = (rows[c].to_numpy() for c in ("key", "id", "label"))
        self.vectors = space.vectors(rows["vector"].chunk(0))
        self.root = self._node(space.lifted(self.vectors), np.arange(len(first)))

    def _node(self, lifted: np.ndarray, members: np.ndarray) -> np.ndarray | tuple[Split, list]:
        if len(members) <= self.leaf_rows:
            return members
        points = spread_points(lifted[members[::max(1, len(members) // (3 * self.splits))]], self.splits)
        away = _distances(lifted[members], points)
        nearest = away.argmin(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(members):
            return members
        own = [nearest == j for j in range(len(points))]
        low = np.stack([away[x].min(axis=0, initial=np.inf) for x in own], axis=1)
        high = np.stack([away[x].max(axis=0, initial=-np.inf) for x in own], axis=1)
        return Split(points, low, high), [self._node(lifted, members[x]) for x in own]


class Search:
    """The best ``count`` rows for each window of scores of each anchor."""

    def __init__(self, tree: Tree, asked: pa.RecordBatch, same_label: bool, count: int) -> None:
        self.tree, self.same_label, self.count = tree, same_label, count
        self.keys, self.labels = (asked.column(c).to_numpy(zero_copy_only=False) for c in ("key", "label"))
        self.vectors = tree.space.vectors(asked.column("vector"))
        # Scores below the floor cannot enter a window's best any more.
        self.floor, self.high = (np.array(asked.column(c).to_pylist(), np.int64).reshape(len(self.keys), -1) for c in ("low", "high"))
        self.plain = np.column_stack([self.vectors.astype(np.float64), np.zeros(len(self.keys))])
        self.found = np.zeros((4, 0), np.int64)
        self._visit(tree.root, np.arange(len(self.keys)))

    def ring(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return score_ring(self.plain[anchors], self.floor[anchors], self.high[anchors], self.tree.space)

    def _visit(self, node: np.ndarray | tuple[Split, list], anchors: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            for at in range(0, len(node), _LEAF_SLICE):
                self._compare(node[at:at + _LEAF_SLICE], anchors)
            return
        split, subtrees = node
        away = _distances(self.plain[anchors], split.points)
        nearest = away.argmin(axis=1)
        # An anchor's own subtree comes first and narrows its ring for the others.
        for own in (True, False):
            for j, subtree in enumerate(subtrees):
                near, far = self.ring(anchors)
                chosen = ((nearest == j) == own) & split.reaches(away, near, far, j, self.tree.space.slack())
                if chosen.any():
                    self._visit(subtree, anchors[chosen])

    def _compare(self, rows: np.ndarray, anchors: np.ndarray) -> None:
        tree, hits = self.tree, [self.found]
        scores = self.vectors[anchors] @ tree.vectors[rows].T
        fits = self.labels[anchors][:, None] == tree.labels[rows]
        fits = fits & (self.keys[anchors][:, None] != tree.keys[rows]) if self.same_label else ~fits
        for w in range(self.floor.shape[1]):
            inside = fits & (scores >= self.floor[anchors, w][:, None]) & (scores <= self.high[anchors, w][:, None])
            if len(rows) > self.count:
                least = np.partition(np.where(inside, scores, _LEAST), -self.count, axis=1)[:, -self.count]
                inside &= scores >= least[:, None]
            a, r = np.nonzero(inside)
            hits.append(np.stack([anchors[a], np.full(len(a), w), scores[a, r].astype(np.int64), tree.ids[rows[r]]]))
        anchor, window, score, ids = found = np.concatenate(hits, axis=1)
        order = np.lexsort([ids, -score, window, anchor])
        group = (anchor * self.floor.shape[1] + window)[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        self.found = found[:, order[rank < self.count]]
        full = order[rank == self.count - 1]
        self.floor[anchor[full], window[full]] = score[full]


def score_ring(anchors: np.ndarray, low: np.ndarray, high: np.ndarray, space: Space) -> tuple[np.ndarray, np.ndarray]:
    """The distances at which an anchor may find a row for one of its windows of scores."""
    square = (anchors * anchors).sum(axis=1) + space.top
    open_ = low <= high
    best = np.where(open_, high, _LEAST).max(axis=1).astype(np.float64)
    worst = np.where(open_, low, _MOST).min(axis=1).astype(np.float64)
    return np.sqrt(np.maximum(square - 2 * best, 0)), np.where(open_.any(axis=1), np.sqrt(np.maximum(square - 2 * worst, 0)), -np.inf)


class Cells(NamedTuple):
    """The top node; cell ``j`` is dealt over ``trees[j]`` trees, numbered from ``first[j]``."""

    space: Space
    split: Split
    trees: np.ndarray
    first: np.ndarray

    def place(self, rows: DataFrame) -> DataFrame:
        """The rows with the tree they belong to."""
        trees, first = (F.array(*map(F.lit, x.tolist())) for x in (self.trees, self.first))
        tree = F.get(first, F.col("cell")) + F.pmod("key", F.get(trees, F.col("cell")))
        nothing = F.lit(None).cast("array<bigint>")
        return rows.select(tree.cast("int").alias("tree"), F.lit(False).alias("asks"), "key", "id", "label", "vector",
                           nothing.alias("low"), nothing.alias("high"))

    def route(self, anchors: DataFrame, own: bool | None) -> DataFrame:
        """Each anchor once for every tree that may hold an answer: of its nearest cell, of the others, or of all."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = self.space.vectors(batch.column("vector")).astype(np.float64)
                plain = np.column_stack([vectors, np.zeros(len(vectors))])
                low, high = (np.array(batch.column(c).to_pylist(), np.int64).reshape(len(vectors), -1) for c in ("low", "high"))
                near, far = score_ring(plain, low, high, self.space)
                away = _distances(plain, self.split.points)
                nearest = away.argmin(axis=1)
                for j in range(len(self.trees)):
                    chosen = self.split.reaches(away, near, far, j, self.space.slack())
                    chosen &= True if own is None else (nearest == j) == own
                    part = batch.take(pa.array(np.flatnonzero(chosen)))
                    for tree in range(self.first[j], self.first[j] + self.trees[j]):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), tree, np.int32)), pa.array(np.ones(len(part), bool)), *part.columns],
                                                         names=["tree", "asks", *part.schema.names])

        return anchors.select("key", "id", "label", "vector", "low", "high").mapInArrow(run, _ASKED)


def _whole(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _nearest_cells(rows: DataFrame, splits: int, tree_rows: int) -> tuple[DataFrame, Cells]:
    """``rows`` with their cell, and the top node: points spread over a sample, ranges over all rows."""
    length = F.aggregate("vector", F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    top, dim = rows.agg(F.max(length), F.max(F.size("vector"))).first()
    space = Space(dim or 0, top or 0)
    sample = rows.orderBy("key").limit(_SAMPLE_PER_SPLIT * splits).select("vector").toArrow().column(0)
    vectors = [space.vectors(c) for c in sample.chunks if len(c)]
    points = spread_points(space.lifted(np.concatenate(vectors)), splits) if vectors else np.zeros((1, space.dim + 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = _distances(space.lifted(space.vectors(batch.column("vector"))), points).argmin(axis=1)
            yield batch.append_column("cell", pa.array(cell, pa.int32()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf)
        count = np.zeros(len(points), np.int64)
        for batch in batches:
            away = _distances(space.lifted(space.vectors(batch.column("vector"))), points)
            cell = batch.column("cell").to_numpy()
            count += np.bincount(cell, minlength=len(points))
            np.minimum.at(low.T, cell, away)
            np.maximum.at(high.T, cell, away)
        i, j = np.nonzero(high >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (i, j, low[i, j], high[i, j], count[j])], names=["i", "j", "low", "high", "rows"])

    placed = stored(rows.mapInArrow(assign, "key bigint, id bigint, label bigint, vector array<bigint>, cell int"), "cells")
    ranges = (placed.mapInArrow(measure, "i bigint, j bigint, low double, high double, rows bigint")
              .groupBy("i", "j").agg(F.min("low"), F.max("high"), F.sum("rows")).collect())
    low, high = np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf)
    count = np.zeros(len(points), np.int64)
    for i, j, least, most, total in ranges:
        low[i, j], high[i, j], count[j] = least, most, total
    trees = np.maximum(-(-count // tree_rows), 1)
    return placed, Cells(space, Split(points, low, high), trees, np.cumsum(trees) - trees)


def _answers(cells: Cells, rows: DataFrame, asked: DataFrame, same_label: bool, count: int, splits: int, leaf_rows: int) -> DataFrame:
    """``anchor, window, score, id``: each tree's best ``count`` rows for every anchor sent to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows_, tree = None, [], None
        for batch in batches:
            kind = 2 * batch.column("tree").to_numpy().astype(np.int64) + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for at, end in zip(cuts, cuts[1:]):
                part = batch.slice(at, end - at)
                if not len(part):
                    continue
                if part.column("tree")[0].as_py() != number:
                    number, rows_, tree = part.column("tree")[0].as_py(), [], None
                if not part.column("asks")[0].as_py():
                    rows_.append(part)
                    continue
                if not rows_:
                    continue
                tree = tree or Tree(cells.space, pa.Table.from_batches(rows_), splits, leaf_rows)
                for first in range(0, len(part), _ANCHORS_AT_ONCE):
                    search = Search(tree, part.slice(first, _ANCHORS_AT_ONCE), same_label, count)
                    anchor, window, score, ids = search.found
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (search.keys[anchor], window, score, ids)],
                                                     names=["anchor", "window", "score", "id"])

    # In each tree the rows come before the anchors.
    return (cells.place(rows).unionByName(asked).repartition(int(cells.trees.sum()), "tree").sortWithinPartitions("tree", "asks")
            .mapInArrow(run, "anchor bigint, window bigint, score bigint, id bigint"))


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _percent(score: str, percent: int, up: bool) -> Column:
    """``percent`` of a score, rounded up or down to a whole number."""
    share = f"{-percent if up else percent} * {score}"
    down = F.expr(f"({share} - pmod({share}, 100)) div 100")
    return -down if up else down


def hard_negatives(rows: DataFrame, anchors: Column, row_id: str = "vec_id", label: str = "label", vector: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100,
                   splits: int = SPLITS, tree_rows: int = TREE_ROWS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``rows`` that says which of them are anchors.
    Components become whole numbers (``floor(scale * x)``), and a score is the
    inner product of two rows; equal scores are ordered by id. An anchor's
    positives are the ``positives`` best other rows of its label. For each of
    them the ``negatives`` best rows of other labels are returned whose score
    is from ``least_percent`` to ``most_percent`` of the positive's.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part. Exact repeats of a row count once; different rows of one id
    count each. Missing components of a shorter vector are 0. A label with one
    row has no positives, and an anchor without positives no result.
    """
    known = (rows.select(F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                         F.col(vector).cast("array<double>").alias("vector"), anchors.alias("asks"))
             .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & _whole("vector"))
             .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
             .withColumn("key", F.xxhash64("id", "label", "vector")))
    placed, cells = _nearest_cells(known.select("key", "id", "label", "vector"), splits, tree_rows)
    everything = F.array(F.lit(_LEAST)), F.array(F.lit(_MOST))
    asked = stored(known.where("asks").drop("asks").dropDuplicates(["key"]).withColumns(dict(zip(("low", "high"), everything))), "anchors")

    # The nearest cell's answers bound the search in all others.
    near = stored(_ranked(_answers(cells, placed, cells.route(asked, True), True, positives, splits, leaf_rows), positives), "near")
    bound = near.where(F.col("rank") == positives).select(F.col("anchor").alias("key"), F.array("score").alias("bound"))
    bounded = asked.join(bound, "key", "left").withColumn("low", F.coalesce("bound", "low"))
    other = _answers(cells, placed, cells.route(bounded, False), True, positives, splits, leaf_rows)
    best = stored(_ranked(near.drop("rank").unionByName(other), positives)
                  .select("anchor", (F.col("rank") - 1).cast("bigint").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    windows = (best.withColumn("low", _percent("positive_score", least_percent, True)).withColumn("high", _percent("positive_score", most_percent, False))
               .groupBy(F.col("anchor").alias("key")).agg(F.array_sort(F.collect_list(F.struct("window", "low", "high"))).alias("all")))

    def filled(name: str, closed: int) -> Column:
        """One value for each positive; where there are fewer, the last windows are closed."""
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.coalesce(F.get(F.col(f"all.{name}"), k), F.lit(closed)))

    ranged = asked.drop("low", "high").join(windows, "key").withColumns({"low": filled("low", _MOST), "high": filled("high", _LEAST)})
    found = _ranked(_answers(cells, placed, cells.route(ranged, None), False, negatives, splits, leaf_rows), negatives)
    names = asked.select(F.col("key").alias("anchor"), F.col("id").alias("anchor_id"))
    return (found.join(best, ["anchor", "window"]).join(names, "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
