"""Exact top-k search by inner product, as a Voronoi join.

Vectors get one more component that makes them all equally long, so the highest inner products
are the nearest neighbours and distances bound them.  Queries and data are grouped by their
nearest pivot.  Small summaries of the groups bound how far the k-th neighbour of any query in a
group can be; a data vector goes to a group of queries only if it can lie within that bound, and
each group is then searched by itself, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tarmac.llm.frames import share, written

PIVOTS = 16
#: Queries and data vectors that one task compares.
QUERY_BLOCK, DATA_BLOCK = 4096, 50_000
#: Scores held at once.
SCORES = 4_000_000
SLACK = 1e-6


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that hold null, NaN or infinity."""
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(vectors, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


class Cells:
    """Pivots, and distances to them for vectors of one length; ``reach`` is the longest vector's."""

    def __init__(self, pivots: np.ndarray, reach: float):
        self.width, self.reach = pivots.shape[1], reach
        self.pivots = self.lift(pivots)

    def lift(self, data: np.ndarray) -> np.ndarray:
        """Data with the component that gives every vector the length ``reach``."""
        rest = np.sqrt(np.maximum(self.reach ** 2 - (data ** 2).sum(axis=1), 0))
        return np.hstack([data, rest[:, None]])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.sqrt(np.maximum((points ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1)
                                  - 2 * points @ self.pivots.T, 0))
        cell = gaps.argmin(axis=1)
        return cell, gaps[np.arange(len(points)), cell]


def best_scores(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
                k: int) -> pd.DataFrame:
    """The k best data rows of each query, ties to the smaller id; a query's own id doesn't count."""
    exact = (np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * max(1, data.shape[1])) < 2 ** 53
    if not exact:  # sums that a double can't hold
        queries, data = queries.astype(np.int64), data.astype(np.int64)
    found = []
    step = max(1, SCORES // max(1, len(data)))
    for i in range(0, len(queries), step):
        ids = query_ids[i:i + step]
        scores = queries[i:i + step] @ data.T
        lowest = -np.inf if exact else np.iinfo(np.int64).min
        scores[ids[:, None] == data_ids[None, :]] = lowest
        least = np.partition(scores, -k, axis=1)[:, -k] if len(data) > k else np.full(len(ids), lowest)
        row, column = np.nonzero((scores >= least[:, None]) & (scores > lowest))
        part = pd.DataFrame({"query_id": ids[row], "vec_id": data_ids[column],
                             "score": scores[row, column].astype(np.int64)})
        part = part.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(part.groupby("query_id", sort=False).head(k))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def search(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank, vec_id and score of the k highest inner products of every query.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers; rows where either is
    null take no part.  ``is_query`` picks the queries, which are searched against every row but their own.
    Rows that repeat a vec_id count once, with the smallest vector.  Of shorter vectors the
    missing components count as zero.
    """
    spark = vectors.sparkSession
    vectors = written(vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    width, reach = vectors.agg(F.max(F.size("vector")), F.max(square)).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if width is None:
        return spark.createDataFrame([], schema)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    cells = Cells(np.unique(matrix(chosen["vector"], max(1, width)), axis=0), float(np.sqrt(reach)))
    shared = share(spark, cells)

    def group(as_query: bool):
        def run(batches):
            c = shared.value
            for b in batches:
                points = matrix(b["vector"], c.width)
                cell, gap = c.nearest(np.hstack([points, np.zeros((len(points), 1))]) if as_query else c.lift(points))
                yield pd.DataFrame({"vec_id": b["vec_id"], "vector": b["vector"], "cell": cell, "gap": gap})
        return run

    grouped = "vec_id long, vector array<long>, cell int, gap double"
    queries = written(vectors.where(is_query).mapInPandas(group(True), grouped), "knn-queries")
    data = written(vectors.mapInPandas(group(False), grouped), "knn-data")

    # Summaries: a few rows for each cell.
    n = len(cells.pivots)
    query_cells = queries.groupBy("cell").agg(F.count("*").alias("n"), F.max("gap").alias("radius")).collect()
    sizes = {r["cell"]: r["n"] for r in data.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    by_gap = F.row_number().over(Window.partitionBy("cell").orderBy("gap", "vec_id"))
    closest = (data.select("cell", "gap", "vec_id").withColumn("turn", by_gap).where(F.col("turn") <= k + 1)
               .select("cell", "gap").toPandas())
    between = np.sqrt(np.maximum(((cells.pivots[:, None] - cells.pivots[None, :]) ** 2).sum(axis=2), 0))
    # Queries lie where the added component is zero, which the pivots' distances already count.
    least = np.full((n, n), np.inf)
    blocks, slices = {}, {}
    for r in query_cells:
        i, radius = r["cell"], r["radius"]
        upper = np.sort(radius + between[i, closest["cell"]] + closest["gap"])
        bound = upper[k] if len(upper) > k else np.inf  # one more, as a query may meet itself
        least[i] = between[i] - radius - bound
        blocks[i], slices[i] = -(-r["n"] // QUERY_BLOCK), -(-sum(sizes.values()) // DATA_BLOCK)
    plan = share(spark, (least, blocks, slices))

    def send_queries(batches):
        _, blocks, slices = plan.value
        for b in batches:
            block = [f"{c}.{h % blocks[c]}" for c, h in zip(b["cell"], pd.util.hash_array(b["vec_id"].to_numpy()).tolist())]
            b = b.assign(task=[[f"{x}.{s}" for s in range(slices[c])] for c, x in zip(b["cell"], block)])
            yield b[["vec_id", "vector", "task"]].explode("task")

    def send_data(batches):
        least, blocks, slices = plan.value
        for b in batches:
            cell, gap, ids = b["cell"].to_numpy(), b["gap"].to_numpy(), b["vec_id"].to_numpy()
            for i, parts in blocks.items():
                near = np.flatnonzero(gap >= least[i, cell] - SLACK * (1 + np.abs(gap)))
                for part in range(parts):
                    task = [f"{i}.{part}.{s}" for s in ids[near] % slices[i]]
                    yield pd.DataFrame({"vec_id": ids[near], "vector": b["vector"].to_numpy()[near], "task": task})

    def solve(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        w = shared.value.width
        return best_scores(matrix(q["vector"], w), q["vec_id"].to_numpy(), matrix(d["vector"], w), d["vec_id"].to_numpy(), k)

    sent = "vec_id long, vector array<long>, task string"
    found = (queries.mapInPandas(send_queries, sent).groupBy("task")
             .cogroup(data.mapInPandas(send_data, sent).groupBy("task"))
             .applyInPandas(solve, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
