"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Centroids fitted on a bounded sample split the vectors into posting lists of about equal
length. A vector near a border is written to each list it nearly belongs to, so a query
that lands on the other side still finds it. Queries find their closest centroids by a walk
over a graph that fits in memory, and read just the lists whose centroids are not much
farther than the closest one. Lists are stored in blocks, so a crowded one is spread over
many tasks.

The largest inner product becomes the smallest distance by one more component for
vectors, which brings them all to the same length, and a zero for queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.common import column


def squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centroid."""
    found = (points ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T
    return np.maximum(found, 0)


@dataclass(frozen=True)
class ListIndex:
    """Centroids with their neighbour graph, and how many vectors each list holds."""

    centroids: np.ndarray
    neighbours: np.ndarray
    longest: float

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that brings them to the longest one's length."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Distance of each point to each centroid."""
        return np.sqrt(squares(points, self.centroids))

    def walk(self, point: np.ndarray, width: int) -> list[tuple[float, int]]:
        """The closest centroids found by a best-first walk that keeps ``width`` of them, closest first."""
        def away(nodes: np.ndarray) -> list[tuple[float, int]]:
            return list(zip(np.sqrt(((self.centroids[nodes] - point) ** 2).sum(axis=1)).tolist(), nodes.tolist()))

        seen = np.zeros(len(self.centroids), bool)
        start = np.arange(0, len(seen), max(1, len(seen) // 16))
        seen[start] = True
        ahead = away(start)
        heapq.heapify(ahead)
        best = [(-d, node) for d, node in heapq.nsmallest(width, ahead)]  # the farthest one on top
        heapq.heapify(best)
        while ahead:
            d, node = heapq.heappop(ahead)
            if len(best) == width and d > -best[0][0]:
                break
            near = self.neighbours[node]
            near = near[~seen[near]]
            seen[near] = True
            for d, node in away(near):
                if len(best) < width:
                    heapq.heappush(best, (-d, node))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, node))
                else:
                    continue
                heapq.heappush(ahead, (d, node))
        return sorted((-d, node) for d, node in best)


def balanced_centroids(points: np.ndarray, lists: int, passes: int = 12, seed: int = 5) -> np.ndarray:
    """k-means whose crowded clusters get dearer from pass to pass, which evens out their sizes."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), lists, replace=False)].copy()
    price, own, near = np.zeros(lists), np.zeros(len(points), np.int64), np.zeros(len(points))
    for _ in range(passes):
        for start in range(0, len(points), 4096):
            part = slice(start, start + 4096)
            square = squares(points[part], centroids)
            own[part], near[part] = (square + price).argmin(axis=1), square.min(axis=1)
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        filled = sizes > 0
        centroids[filled] = sums[filled] / sizes[filled, None]
        price += 0.1 * near.mean() * (sizes / (len(points) / lists) - 1)
    return centroids


def fit_index(vectors: DataFrame, n: int, list_rows: int, sample_rows: int) -> ListIndex:
    """Centroids for lists of about ``list_rows`` vectors, fitted on at most about ``sample_rows``.

    The sample bounds what the driver holds; there are at most ``sample_rows`` / 32 lists,
    and beyond that lists grow longer.
    """
    longest = vectors.agg(F.max(F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + x * x))"))).first()[0] or 0.0
    share = min(1.0, sample_rows / max(1, n))
    rows = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("v").toPandas()
    bare = ListIndex(np.zeros((0, 0)), np.zeros((0, 0), int), longest)
    points = np.unique(bare.lengthened(np.stack(rows["v"].to_numpy())), axis=0) if len(rows) else np.zeros((1, 1))
    lists = max(1, min(n // list_rows, sample_rows // 32, len(points)))
    centroids = balanced_centroids(points, lists)
    links = min(lists, 25)
    return ListIndex(centroids, np.argsort(squares(centroids, centroids), axis=1)[:, :links], longest)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the vectors that have a direction: finite, without nulls and not all zero."""
    given = vectors.select(column(vectors, id_col).alias("id"), column(vectors, vector_col).cast("array<double>").alias("v"))
    return given.where("id is not null and v is not null and exists(v, x -> x != 0)"
                       " and forall(v, x -> x is not null and abs(x) < double('infinity'))")


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 20, list_rows: int = 400, copies: int = 4, border: float = 1.1, reach: float = 1.15,
            widest: float = 0.4, sample_rows: int = 50_000, block_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors of each query: (query_id, rank, vec_id, score).

    Nearness is the inner product in double precision, largest first, ties to the smaller
    id; a query's own row is no candidate. Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do those of another than the commonest length.
    Repeated ids count once. Each vector is in up to ``copies`` lists whose centroids are at most
    ``border`` times as far as its closest; a query reads the lists within ``reach`` times its
    closest centroid's distance, at most the share ``widest`` of all lists or 48 of them, and more only
    while they hold fewer than ``k`` candidates. So fewer than ``k`` rows come only if there are fewer
    candidates.
    """
    spark = vectors.sparkSession
    usable, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    widths = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "list int, block int, id long, v array<double>"
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable, asked = (f.where(F.size("v") == widths["width"]) for f in (usable, asked))
    index = fit_index(usable, widths["count"], list_rows, sample_rows)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.iloc[start:start + 2048]
                away = index.distances(index.lengthened(np.stack(part["v"].to_numpy())))
                order = np.argsort(away, axis=1)[:, :copies]
                close = np.take_along_axis(away, order, axis=1)
                row, place = np.nonzero(close <= border * close[:, :1])
                yield pd.DataFrame({"list": order[row, place], "id": part["id"].to_numpy()[row],
                                    "v": part["v"].to_numpy()[row]})

    posted = usable.mapInPandas(post, "list int, id long, v array<double>")
    # One number per list; there are as many lists as the bounded sample allows.
    sizes = np.zeros(len(index.centroids), np.int64)
    for r in posted.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    width = max(48, int(widest * len(sizes)))
    blocks = np.maximum(1, -(-sizes // block_rows))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, v in zip(batch["id"], batch["v"]):
                held, chosen = 0, []
                found = index.walk(np.append(v, 0.0), width)
                if sizes[[c for _, c in found]].sum() <= copies * k:  # tiny lists: all, closest first
                    found = sorted(zip(index.distances(np.append(v, 0.0)[None])[0].tolist(), range(len(sizes))))
                for d, c in found:
                    if d > reach * found[0][0] and held > copies * k:
                        break
                    held += int(sizes[c])
                    chosen.append(c)
                out += [(c, b, i, v) for c in chosen for b in range(blocks[c])]
            yield pd.DataFrame(out, columns=["list", "block", "id", "v"])

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if left.empty or right.empty:
            return pd.DataFrame(columns=columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        right = right.drop_duplicates("id").sort_values("id")
        x, ids = np.stack(right["v"].to_numpy()), right["id"].to_numpy()
        # Of equal vectors only the smallest ids can be among the nearest.
        _, kind = np.unique(x, axis=0, return_inverse=True)
        first = pd.Series(kind.ravel()).groupby(kind.ravel()).cumcount().to_numpy() <= k
        x, ids = x[first], ids[first]
        out = []
        for start in range(0, len(left), 256):
            part = left.iloc[start:start + 256]
            q = np.stack(part["v"].to_numpy())
            rough = q @ x.T
            rough[part["id"].to_numpy()[:, None] == ids] = -np.inf
            edge = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            row, col = np.nonzero((rough >= edge[:, None] - 1e-9 * np.abs(edge[:, None])) & (rough > -np.inf))
            out.append(pd.DataFrame({"query_id": part["id"].to_numpy()[row], "vec_id": ids[col],
                                     "score": (q[row] * x[col]).sum(axis=1)}))
        found = pd.concat(out).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    per_list = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("list") + 1)
    blocked = posted.withColumn("block", F.pmod(F.xxhash64("id"), per_list).cast("int"))
    routed = asked.dropDuplicates(["id"]).mapInPandas(route, schema)
    found = routed.groupBy("list", "block").cogroup(blocked.groupBy("list", "block")).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
