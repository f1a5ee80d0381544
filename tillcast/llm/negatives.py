"""Hard negatives from a multiway hyperplane tree over vectors.

Each node of the tree has a few split points, and a vector belongs to the subtree of the closest one.
The node also knows, for each split point and each subtree, between which distances from the point the
subtree's vectors lie. A search asks for a window of inner products with a vector, which is a ring around
it: a subtree goes if the ring can't meet one of its ranges. The leaves that remain are compared exactly.

The tree is fitted on a bounded sample; ranges cover all vectors. Neighbouring leaves form blocks of bounded
size, and each search is sent just once to every block in which it reaches a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.common import column
from tillcast.llm.nearest import squares
from tillcast.session import ensure_checkpoint_dir

#: Scaled components up to this size keep inner products within 64 bits.
_LARGEST = 1 << 27
_FAR = 1 << 62
#: Scores computed at once.
_CELLS = 1 << 21
#: Queries that may meet a block of vectors in one task.
_QUERIES = 32_000
#: Every block gets nearly all queries, so their number decides how much is moved.
_BLOCKS = 24


@dataclass
class Node:
    """Split points with their subtrees, and distances from each point (row) to each subtree (column)."""

    number: int
    points: np.ndarray
    parts: list[Node | int] = field(default_factory=list)
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None


def spread_points(points: np.ndarray, ways: int, rng: np.random.Generator) -> np.ndarray:
    """Points far from each other: of a few drawn ones, always the one farthest from those taken."""
    drawn = points[rng.choice(len(points), min(len(points), 3 * ways), replace=False)]
    taken, away = [0], squares(drawn, drawn[:1]).ravel()
    while len(taken) < ways and away.max() > 0:
        taken.append(int(away.argmax()))
        away = np.minimum(away, squares(drawn, drawn[taken[-1:]]).ravel())
    return drawn[taken]


class Tree:
    """A multiway hyperplane tree over vectors brought to one length."""

    def __init__(self, sample: np.ndarray, longest: float, leaf_points: int, ways: int = 12, seed: int = 5):
        self.longest, self.ways, self.leaves = longest, ways, 0
        self.nodes: list[Node] = []
        self.root = self._grow(self.lengthened(sample), leaf_points, np.random.default_rng(seed))

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that makes all as long as the longest.

        Then the inner product with a query, which gets a zero, follows from the distance alone.
        """
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def _grow(self, points: np.ndarray, leaf_points: int, rng: np.random.Generator) -> Node | int:
        split = spread_points(points, self.ways, rng) if len(points) > leaf_points else points[:1]
        if len(split) < 2:
            self.leaves += 1
            return self.leaves - 1
        node = Node(len(self.nodes), split)
        self.nodes.append(node)
        own = squares(points, split).argmin(axis=1)
        node.parts = [self._grow(points[own == part], leaf_points, rng) for part in range(len(split))]
        node.nearest = np.full((len(split), len(split)), np.inf)
        node.farthest = np.full((len(split), len(split)), -np.inf)
        return node

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector; widens the ranges on its way."""
        leaf, waiting = np.zeros(len(x), np.int32), [(self.root, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if isinstance(node, int):
                leaf[rows] = node
                continue
            away = np.sqrt(squares(x[rows], node.points))
            own = away.argmin(axis=1)
            for part, below in enumerate(node.parts):
                there = own == part
                if there.any():
                    node.nearest[:, part] = np.minimum(node.nearest[:, part], away[there].min(axis=0))
                    node.farthest[:, part] = np.maximum(node.farthest[:, part], away[there].max(axis=0))
                    waiting.append((below, rows[there]))
        return leaf

    def reached(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves, each with the queries for which it may hold inner products from ``low`` to ``high``."""
        size, slack = (x ** 2).sum(axis=1) + self.longest ** 2, 1e-5 * (1 + self.longest)
        inner, outer = (np.sqrt(np.maximum(size - 2.0 * s, 0)) for s in (high, low))
        x = np.hstack([x, np.zeros((len(x), 1))])
        waiting = [(self.root, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if isinstance(node, int):
                yield node, rows
                continue
            away = np.sqrt(squares(x[rows], node.points))
            # From split points, the ring around the query lies between these distances.
            least = np.maximum(away - outer[rows, None], inner[rows, None] - away) - slack
            most = away + outer[rows, None] + slack
            for part, below in enumerate(node.parts):
                meets = ((least <= node.farthest[:, part]) & (most >= node.nearest[:, part])).all(axis=1)
                if meets.any():
                    waiting.append((below, rows[meets]))


def _exact_type(q: np.ndarray, x: np.ndarray) -> type:
    """The fastest number type in which inner products of these whole numbers are exact."""
    most = float(np.abs(q).max()) * float(np.abs(x).max()) * q.shape[1]
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def _padded(lists: pd.Series, fill: int) -> np.ndarray:
    """Lists of whole numbers as the rows of one matrix."""
    out = np.full((len(lists), max(map(len, lists))), fill, np.int64)
    for row, values in zip(out, lists):
        row[:len(values)] = values
    return out


def _narrowed(queries: pd.DataFrame, sample: pd.DataFrame, same: bool, k: int) -> np.ndarray:
    """The lower ends of the windows, raised to the score of the ``k``-th sampled vector inside."""
    low, high = _padded(queries["low"], _FAR), _padded(queries["high"], -_FAR)
    if len(sample) < k:
        return low
    q, x = np.stack(queries["v"].to_numpy()), np.stack(sample["v"].to_numpy())
    kind, step = _exact_type(q, x), max(1, _CELLS // len(x))
    x, ids, labels = x.astype(kind), sample["id"].to_numpy(), sample["label"].to_numpy()
    for start in range(0, len(q), step):
        rows = slice(start, start + step)
        query, label = (queries[c].to_numpy()[rows, None] for c in ("query", "label"))
        scores = q[rows].astype(kind) @ x.T
        scores[((labels == label) != same) | (ids == query)] = -_FAR
        for w in range(low.shape[1]):
            inside = np.where(scores <= high[rows, w, None].astype(kind), scores, kind(-_FAR))
            low[rows, w] = np.maximum(low[rows, w], np.partition(inside, -k, axis=1)[:, -k].astype(np.int64))
    return low


def _best_in_windows(same: bool, k: int):
    """The first ``k`` vectors of a block for each window of each query."""
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": [], "pair": [], "id": [], "score": []}, dtype="int64")]
        if len(left) and len(right):
            # Of equal vectors with one label only the smallest ids can be among the first.
            right = right.sort_values("id")
            right = right[right.groupby(["label", right["v"].map(np.ndarray.tobytes)]).cumcount() <= k]
            # Queries that reach the same leaves stand together, and other leaves are left out.
            left = left.sort_values("leaves", key=lambda leaves: leaves.map(tuple))
            x, q = np.stack(right["v"].to_numpy()), np.stack(left["v"].to_numpy())
            kind, step = _exact_type(q, x), max(1, _CELLS // len(x))
            x, (ids, labels, leaf) = x.astype(kind), (right[c].to_numpy() for c in ("id", "label", "leaf"))
            for start in range(0, len(left), step):
                part = left.iloc[start:start + step]
                query, label = part["query"].to_numpy(), part["label"].to_numpy()
                pair, low, high = (_padded(part[c], fill) for c, fill in (("pair", 0), ("low", _FAR), ("high", -_FAR)))
                near = np.flatnonzero(np.isin(leaf, np.concatenate(part["leaves"].to_list())))
                scores = q[start:start + step].astype(kind) @ x[near].T
                row, col = np.nonzero((scores >= low.min(axis=1)[:, None].astype(kind))
                                      & (scores <= high.max(axis=1)[:, None].astype(kind)))
                score, col = scores[row, col].astype(np.int64), near[col]
                fits = ((labels[col] == label[row]) == same) & (ids[col] != query[row])
                row, col, score = row[fits], col[fits], score[fits]
                hit, window = np.nonzero((score[:, None] >= low[row]) & (score[:, None] <= high[row]))
                row, col, score = row[hit], col[hit], score[hit]
                best = pd.DataFrame({"query": query[row], "pair": pair[row, window], "id": ids[col], "score": score})
                best = best.sort_values(["query", "pair", "score", "id"], ascending=[True, True, False, True])
                found.append(best.groupby(["query", "pair"]).head(k))
        return pd.concat(found)
    return compare


@dataclass(frozen=True)
class VectorTree:
    """A fitted tree, its vectors (leaf, id, label, v) in ``placed``, and the sample that it was fitted on.

    Leaves that lie side by side form blocks, and a leaf with very many vectors has several: it has
    ``spread[leaf]`` blocks from number ``first[leaf]`` on.
    """

    tree: Tree
    placed: DataFrame
    sample: pd.DataFrame
    first: np.ndarray
    spread: np.ndarray

    def routed(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """The queries with narrowed windows, once for each block with ``leaves`` that they reach."""
        tree, sample, first, spread = self.tree, self.sample, self.first, self.spread
        queries = queries.select("query", "label", "v", "pair", "low", "high")

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if batch.empty:
                    continue
                x, low, high = np.stack(batch["v"].to_numpy()).astype(float), _narrowed(batch, sample, same, k), _padded(batch["high"], -_FAR)
                batch = batch.assign(low=[row[:len(own)] for row, own in zip(low, batch["low"])])
                reached = np.zeros((len(batch), tree.leaves), bool)
                for w in range(low.shape[1]):
                    for leaf, rows in tree.reached(x, low[:, w], high[:, w]):
                        reached[rows, leaf] = True
                for block in range(int((first + spread).max())):
                    leaves = np.flatnonzero((first <= block) & (block < first + spread))
                    there = reached[:, leaves]
                    rows = np.flatnonzero(there.any(axis=1))
                    if len(rows):  # an empty column of lists would have no type that fits
                        yield batch.iloc[rows].assign(leaves=[leaves[there[row]] for row in rows], block=block)

        cores = queries.sparkSession.sparkContext.defaultParallelism
        return queries.repartition(cores, "query").mapInPandas(
            route, queries.select("*", F.expr("array(0)").alias("leaves"), F.lit(0).alias("block")).schema)

    def search(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """The first ``k`` vectors by inner product in each window: (query, pair, id, score, rank).

        ``queries`` has (query, label, v, pair, low, high), one row for each query and in the last three one
        item for each window. Vectors have the query's label if ``same``, else another one. The best ones in
        the sample narrow the windows first.
        """
        def of_leaf(numbers: np.ndarray) -> Column:
            return F.element_at(F.lit([int(n) for n in numbers]), F.col("leaf") + 1)

        parts = max(1, -(-queries.count() // _QUERIES))
        left = self.routed(queries, same, k).withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"))
        block = of_leaf(self.first) + F.pmod(F.xxhash64("id"), of_leaf(self.spread))
        right = self.placed.withColumn("block", block.cast("int")).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
            _best_in_windows(same, k), "query long, pair long, id long, score long")
        best = Window.partitionBy("query", "pair").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def blocks_of_leaves(sizes: np.ndarray, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each leaf its first block and its number of blocks, which hold about ``block_rows`` vectors at most."""
    first, spread = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // block_rows))
    block, held = 0, 0
    for leaf, size in enumerate(sizes):
        if held and held + size > block_rows:
            block, held = block + 1, 0
        first[leaf], held = block, held + size
        if spread[leaf] > 1:
            block, held = block + spread[leaf], 0
    return first, spread


def fit_tree(rows: DataFrame, leaf_rows: int = 1000, sample_rows: int = 20_000, block_rows: int = 64_000) -> VectorTree:
    """A tree over (id, label, v), with leaves of about ``leaf_rows`` vectors.

    Split points come from at most about ``sample_rows`` vectors, which bounds the tree; with very many
    vectors leaves grow longer. All vectors are placed, and all widen the ranges. There are about
    ``_BLOCKS`` blocks, and more only if they would hold over ``block_rows`` vectors.
    """
    n, longest = rows.agg(F.count("*"), F.max(F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + double(x) * x))"))).first()
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < min(1.0, sample_rows / n) * (1 << 20)).select("id", "label", "v").toPandas()
    sample = np.stack(drawn["v"].to_numpy()).astype(float) if len(drawn) else np.zeros((1, rows.select(F.size("v")).first()[0]))
    tree = Tree(sample, longest, max(16, leaf_rows * len(sample) // n))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.place(tree.lengthened(np.stack(batch["v"].to_numpy()).astype(float))))

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = np.zeros(tree.leaves, np.int64)
        for batch in place(batches):
            sizes += np.bincount(batch["leaf"], minlength=tree.leaves)
        yield pd.DataFrame({"node": -1, "point": np.arange(tree.leaves), "part": 0, "nearest": 0.0, "farthest": 0.0, "size": sizes})
        for node in tree.nodes:
            point, part = np.nonzero(node.farthest >= 0)
            yield pd.DataFrame({"node": node.number, "point": point, "part": part, "nearest": node.nearest[point, part],
                                "farthest": node.farthest[point, part], "size": 0})

    # Placing vectors again for each search takes less than storing them with their leaves.
    placed = rows.mapInPandas(place, rows.select("*", F.lit(0).alias("leaf")).schema)
    found = rows.mapInPandas(ranges, "node int, point int, part int, nearest double, farthest double, size long")
    found = found.groupBy("node", "point", "part").agg(F.min("nearest"), F.max("farthest"), F.sum("size"))
    sizes = np.zeros(tree.leaves, np.int64)
    for number, point, part, nearest, farthest, size in found.collect():  # as many as the tree has leaves and ranges
        if number < 0:
            sizes[point] = size
        else:
            tree.nodes[number].nearest[point, part], tree.nodes[number].farthest[point, part] = nearest, farthest
    return VectorTree(tree, placed, drawn, *blocks_of_leaves(sizes, min(block_rows, max(leaf_rows, -(-n // _BLOCKS)))))


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, **tree_options: int) -> DataFrame:
    """For each anchor and each of its positives, the most similar rows of other labels that aren't too similar.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). ``anchors`` is the
    condition that makes a row an anchor. Vectors are rounded down to whole numbers after multiplying by
    ``scale``, and scores are their exact inner products; ties go to the smaller id. The anchor's first
    ``positives`` rows of its label are its positives. A negative's score is from ``low`` to ``high`` percent of
    the positive's; there are none for a positive with a negative score.

    Rows take no part without an id, a label or a vector, with a null or non-finite component, with one that
    scales to over 2^27, or with another than the commonest number of components. Repeated ids count once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(column(vectors, id_col).cast("long").alias("id"), column(vectors, label_col).cast("int").alias("label"),
                          column(vectors, vector_col).cast("array<double>").alias("v"), anchors.alias("anchor"))
    fits = f"x -> x is not null and abs(x) * {scale} <= {_LARGEST}"  # false for NaN and infinity
    rows = rows.where(f"id is not null and label is not null and size(v) > 0 and forall(v, {fits})")
    # Most vectors fit 16 bits, which halves what is stored and moved.
    largest = rows.agg(F.max(F.expr("array_max(transform(v, x -> abs(x)))"))).first()[0] or 0
    number = "smallint" if largest * scale < (1 << 15) - 1 else "int"
    rows = rows.withColumn("v", F.expr(f"transform(v, x -> cast(floor(x * {scale}) as {number}))"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("r")).select("id", "r.*")
    width = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("v") == width["width"]).checkpoint()
    index = fit_tree(rows.drop("anchor"), **tree_options)

    asked = rows.where("anchor").select(F.col("id").alias("query"), "label", "v")
    everything = asked.select("*", F.expr("array(0L)").alias("pair"), F.array(F.lit(-_FAR + 1)).alias("low"), F.array(F.lit(_FAR)).alias("high"))
    near = index.search(everything, same=True, k=positives).select(
        "query", F.col("id").alias("pair"), F.col("score").alias("positive_score")).where("positive_score >= 0").checkpoint()
    # One row for each anchor: there are at most as many windows as positives.
    windows = near.groupBy("query").agg(F.collect_list(F.struct(
        "pair", F.expr(f"({low} * positive_score + 99) div 100").alias("low"),
        F.expr(f"({high} * positive_score) div 100").alias("high"))).alias("w")).select("query", "w.pair", "w.low", "w.high")
    windows = asked.join(windows, "query")
    found = index.search(windows, same=False, k=negatives)
    return found.join(near, ["query", "pair"]).select(
        F.col("query").alias("anchor_id"), F.col("pair").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
