"""Nearest neighbours by learned partitions.

A neighbour graph over a sample of the vectors is cut into balanced parts, and
a small classifier learns which parts hold the neighbours of a vector.  It
files every row under its most probable part and sends a query to several,
where the candidates are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.common import stored

#: Vectors of the sample that the graph and the classifier are fitted on.
SAMPLE_ROWS = 8192
#: Numbers of parts to choose from; each part gets at least ``PART_ROWS`` rows on average.
PART_COUNTS, PART_ROWS = (4, 16, 64), 1500
#: Looking into one more part costs about as much as comparing so many more rows.
PROBE_ROWS = 2000
#: Most bytes of one part's vectors that a task compares at once.
BLOCK_BYTES = 32 << 20


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows with the largest inner product for each row, itself left out."""
    out = np.zeros((len(x), k), np.int64)
    for at in range(0, len(x), 1024):
        near = x[at:at + 1024] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at:at + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each row, none over 1.1 times the mean size, with few graph edges between parts.

    Repeated halving along the main direction gives the start; then rows move
    to the part of most neighbours while it has room.
    """
    label = np.zeros(len(x), np.int64)
    for bit in range(int(np.log2(parts))):
        for part in range(1 << bit):
            rows = np.flatnonzero(label == part)
            centred = x[rows] - x[rows].mean(axis=0)
            side = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            label[rows[np.argsort(side, kind="stable")[len(rows) // 2:]]] += 1 << bit
    room = int(1.1 * len(x) / parts) + 1
    order = np.random.default_rng(3)
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(label, graph.shape[1])), 1)
        best, size = votes.argmax(axis=1), np.bincount(label, minlength=parts)
        for i in order.permutation(np.flatnonzero(best != label)):
            if size[best[i]] < room and votes[i, best[i]] > votes[i, label[i]]:
                size[label[i]] -= 1
                size[best[i]] += 1
                label[i] = best[i]
    return label


def fit_router(x: np.ndarray, target: np.ndarray, hidden: int = 128, steps: int = 300) -> list[np.ndarray]:
    """Weights of a one-layer network for the distribution ``target`` over parts, by Adam."""
    random = np.random.default_rng(5)
    shapes = [(x.shape[1], hidden), (hidden,), (hidden, target.shape[1]), (target.shape[1],)]
    weights = [random.normal(0, (2 / s[0]) ** 0.5 if len(s) > 1 else 0, s).astype(np.float32) for s in shapes]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(x), min(1024, len(x)))
        a = np.maximum(x[rows] @ weights[0] + weights[1], 0)
        error = (_softmax(a @ weights[2] + weights[3]) - target[rows]) / len(rows)
        back = (error @ weights[2].T) * (a > 0)
        for i, g in enumerate((x[rows].T @ back, back.sum(0), a.T @ error, error.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            weights[i] -= 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return weights


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def ranked_parts(x: np.ndarray, scale: float, weights: list[np.ndarray]) -> np.ndarray:
    """The parts of each row, most probable first."""
    a = np.maximum((x * scale).astype(np.float32) @ weights[0] + weights[1], 0)
    return np.argsort(-(a @ weights[2] + weights[3]), axis=1, kind="stable")


def fit_partitions(x: np.ndarray, rows: int, k: int, recall: float) -> tuple[int, int, float, list[np.ndarray]]:
    """(parts, probes, scale, weights); probes reach ``recall`` for neighbours within the sample.

    Vectors in clear clusters are best cut into many parts, of which a query
    needs few.  Without clusters most parts hold neighbours of every query, and
    few large ones save work.  The cheapest of ``PART_COUNTS`` is taken.
    """
    scale = 1 / max(float(np.sqrt((x**2).sum(axis=1).max())), 1e-30) * x.shape[1] ** 0.5
    small = (x * scale).astype(np.float32)
    counts = [c for c in PART_COUNTS if c <= min(rows / PART_ROWS, len(x) / 64)]
    if not counts:
        return 1, 1, scale, fit_router(small, np.ones((len(x), 1), np.float32), steps=1)
    graph = neighbour_graph(small, min(k, len(x) - 1))
    fits = [(parts, *_fit_parts(small, graph, parts, recall)) for parts in counts]
    parts, probes, weights = min(fits, key=lambda f: f[1] * (rows / f[0] + PROBE_ROWS))
    return parts, probes, scale, weights


def _fit_parts(x: np.ndarray, graph: np.ndarray, parts: int, recall: float) -> tuple[int, list[np.ndarray]]:
    """Probes needed and router weights for one number of parts; every eighth row only tests."""
    label = balanced_parts(x, graph, parts)
    target = np.zeros((len(x), parts), np.float32)
    np.add.at(target, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph].ravel()), 1 / graph.shape[1])
    learn = np.arange(len(x)) % 8 != 0
    weights = fit_router(x[learn], target[learn])
    order = ranked_parts(x, 1.0, weights)
    place = np.argsort(order, axis=1)
    rank = place[~learn][np.arange((~learn).sum())[:, None], order[:, 0][graph[~learn]]]
    reached = np.cumsum(np.bincount(rank.ravel(), minlength=parts)) / rank.size
    return int(np.searchsorted(reached, recall) + 1), weights


def _top(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query in one block; equal vectors get equal scores."""
    q, x = np.stack(queries["vector"]).astype(float), np.stack(rows["vector"]).astype(float)
    ids, out = rows["vec_id"].to_numpy(), []
    step = max(1, min(256, (4 << 20) // len(x)))
    for at in range(0, len(q), step):
        near = q[at:at + step] @ x.T
        near[queries["query_id"].to_numpy()[at:at + step, None] == ids] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else near.min(axis=1)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        i, j = np.nonzero((near >= (least - slack)[:, None]) & (near > -np.inf))
        # Sums in a fixed order, so that a score does not depend on the place in a block.
        score = np.add.reduce(np.ascontiguousarray((q[at + i] * x[j]).T), axis=0)
        found = pd.DataFrame({"query_id": queries["query_id"].to_numpy()[at + i], "vec_id": ids[j], "score": score})
        out.append(found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k))
    return pd.concat(out)


def nearest(vectors: DataFrame, every: int = 100, k: int = 20, recall: float = 0.97, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of each query by inner product.

    Queries are the rows whose id is divisible by ``every``; all other rows
    are candidates.  Ties go to the smaller id.  Rows with a NULL id and
    vectors that are NULL, zero, of an unusual length or with NULL or
    non-finite components take no part.  Of equal vectors only the ``k + 1``
    smallest ids can appear in a result, so the others are not filed.
    """
    v = F.col("vector")
    sound = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).filter(
        F.col("vec_id").isNotNull() & sound)
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.filter(F.size("vector") == (widths[0] if widths else 0))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    filed = stored(rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1), "vectors")
    n = filed.count()
    picked = filed.filter("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    sample = np.stack(picked["vector"]).astype(float) if n else np.ones((1, 1))
    parts, probes, scale, weights = fit_partitions(sample, n, k, recall)

    def routed(batches, count: int):
        for batch in batches:
            if len(batch):
                best = ranked_parts(np.stack(batch["vector"]).astype(float), scale, weights)[:, :count]
                yield batch.assign(parts=list(best.astype(np.int32)))

    kind = f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, parts array<int>"
    base = stored(filed.select("vec_id", "vector").mapInPandas(lambda b: routed(b, 1), kind), "filed-vectors")
    base = base.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    asked = stored(rows.filter(F.col("vec_id") % every == 0).mapInPandas(lambda b: routed(b, probes), kind), "queries")
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", F.explode("parts").alias("part"))

    block_rows = max(1, BLOCK_BYTES // (8 * sample.shape[1]))

    def blocks(df: DataFrame):
        """Number of blocks by part; there are at most 64 parts."""
        counts = {r["part"]: -(-r["count"] // block_rows) for r in df.groupBy("part").count().collect()}
        return F.element_at(F.array(*[F.lit(counts.get(p, 1)) for p in range(parts)]), F.col("part") + 1)

    x_blocks, q_blocks = blocks(base), blocks(asked)
    base = base.withColumn("xb", F.pmod(F.xxhash64("vec_id"), x_blocks)).withColumn(
        "qb", F.explode(F.sequence(F.lit(0).cast("long"), q_blocks.cast("long") - 1)))
    asked = asked.withColumn("qb", F.pmod(F.xxhash64("query_id"), q_blocks)).withColumn(
        "xb", F.explode(F.sequence(F.lit(0).cast("long"), x_blocks.cast("long") - 1)))
    keys = ["part", "xb", "qb"]
    schema = "query_id long, vec_id long, score double"

    def compared(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _top(q, x, k)

    found = asked.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInPandas(compared, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
