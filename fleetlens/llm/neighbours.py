"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a bounded sample of vectors is cut into equal parts with few edges between them.
A small linear classifier learns to name a vector's part. It then assigns every vector to a partition
and sends each query to its most probable ones, where all candidates are scored exactly. How many
partitions a query needs is measured on the sample, so that the recall asked for is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import column
from fleetlens.session import checkpoint_root

# The sample that partitions are learned from; the index itself holds every vector.
SAMPLE_VECTORS = 8192
GRAPH_NEIGHBOURS = 12
ROWS_PER_PARTITION = 2000
MOST_PARTITIONS = 256
RECALL = 0.95
# Candidates and queries that one task scores against each other.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Router:
    """Linear classifier of vectors into partitions, and how many partitions a query visits."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-_with_constant(vectors) @ self.weights, axis=1, kind="stable")


def _with_constant(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / np.maximum(lengths, 1e-300), np.ones_like(lengths)])


def balanced_parts(neighbours: np.ndarray, parts: int, rounds: int = 60) -> np.ndarray:
    """A part number for each node of a graph given by neighbour lists; part sizes differ by one at most per cut.

    Each cut orders the nodes by the slowest mixing direction of a random walk on their graph and splits them
    in the middle, which leaves few edges between the halves. ``parts`` is a power of two.
    """
    random = np.random.default_rng(0)
    part, groups = np.zeros(len(neighbours), int), [np.arange(len(neighbours))]
    while len(groups) < parts:
        halves = []
        for nodes in groups:
            order = nodes[np.argsort(_slow_direction(neighbours, nodes, random, rounds), kind="stable")]
            halves += [order[: len(order) // 2], order[len(order) // 2 :]]
        groups = halves
    for number, nodes in enumerate(groups):
        part[nodes] = number
    return part


def _slow_direction(neighbours: np.ndarray, nodes: np.ndarray, random: np.random.Generator, rounds: int) -> np.ndarray:
    place = np.full(len(neighbours), -1)
    place[nodes] = np.arange(len(nodes))
    ends = place[neighbours[nodes]].ravel()
    starts = np.repeat(np.arange(len(nodes)), neighbours.shape[1])[ends >= 0]
    ends = ends[ends >= 0]
    a, b = np.concatenate([starts, ends]), np.concatenate([ends, starts])
    degree = np.bincount(a, minlength=len(nodes)) + 1.0
    root, value = np.sqrt(degree), random.standard_normal(len(nodes))
    still = root / np.linalg.norm(root)
    for _ in range(rounds):
        value -= still * (still @ value)
        spread = np.bincount(a, weights=(value / root)[b], minlength=len(nodes)) / root + value / degree
        value = value + spread
        value /= max(np.linalg.norm(value), 1e-300)
    return value / root


def fit_classifier(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Softmax regression by Adam; returns the weights."""
    x, y = _with_constant(vectors), np.eye(parts)[part]
    weights = np.zeros((x.shape[1], parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = x @ weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = x.T @ (odds / odds.sum(axis=1, keepdims=True) - y) / len(x) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_router(sample: np.ndarray, rows: int, neighbours: int, recall: float = RECALL) -> Router:
    """Learn partitions for about ``rows`` vectors from ``sample``.

    The number of partitions to visit is the smallest that finds ``recall`` of the sample's own nearest
    neighbours. In a sample these lie further away than in the whole table, so recall there is higher.
    """
    parts = 1
    while parts < min(MOST_PARTITIONS, rows // ROWS_PER_PARTITION, len(sample) // 32):
        parts *= 2
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    near = np.empty((len(sample), max(GRAPH_NEIGHBOURS, neighbours)), int)
    for start in range(0, len(sample), 1024):
        products = sample[start : start + 1024] @ sample.T
        products[np.arange(len(products)), np.arange(start, start + len(products))] = -np.inf
        near[start : start + 1024] = np.argsort(-products, axis=1)[:, : near.shape[1]]
    weights = fit_classifier(sample, balanced_parts(near[:, :GRAPH_NEIGHBOURS], parts), parts)
    ranked = Router(weights, 1).ranked(sample)
    visit = np.argsort(ranked, axis=1)  # when a vector, as a query, would visit each partition
    found_at = np.take_along_axis(visit, ranked[:, 0][near[:, :neighbours]], axis=1)
    return Router(weights, int(np.quantile(found_at, recall, method="higher")) + 1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 20, key: str = "vec_id", vector: str = "embedding",
    recall: float = RECALL,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its nearest rows of ``vectors`` by inner product.

    Both tables have columns ``key`` and ``vector``. A query doesn't find its own key. Repeated rows count once; of a query key with
    different vectors, the smallest vector is asked for. Ties go to the smaller
    key. A query gets fewer than ``neighbours`` rows only if there are fewer candidates. Vectors that are NULL, zero, or have a component
    that is NULL or not finite take no part, nor do those whose length isn't the most common one.

    Large partitions are cut into blocks of candidates and of queries, so tasks stay small however the vectors cluster.
    """
    checkpoint_root(vectors.sparkSession)
    candidates, asked = _usable(vectors, key, vector), _usable(queries, key, vector).groupBy("id").agg(F.min("v").alias("v"))
    lengths = candidates.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    empty = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], empty)
    length, rows = lengths[0]
    candidates, asked = candidates.where(F.size("v") == length), asked.where(F.size("v") == length)
    drawn = candidates.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * 1.2 * SAMPLE_VECTORS / rows)
    sample = np.array([r.v for r in drawn.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).collect()], float)
    router = fit_router(sample.reshape(-1, length), rows, neighbours, recall)

    index = _routed(candidates, router, 1).checkpoint()
    sizes = dict(index.groupBy("part").count().collect())
    probes = _enough_probes(router, sizes, neighbours + 1)
    visits = _routed(asked, router, probes)
    asked_sizes = dict(visits.groupBy("part").count().collect())
    blocks = {p: -(-n // BLOCK_ROWS) for p, n in sizes.items()}
    query_blocks = {p: -(-n // BLOCK_ROWS) for p, n in asked_sizes.items()}
    left = _spread(index, blocks, query_blocks, "block", "query_block")
    right = _spread(visits, query_blocks, blocks, "query_block", "block")

    def score(_: tuple, inside: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        inside = _without_repeats(inside)
        return pd.concat([_best(inside, outside[i : i + 500], neighbours) for i in range(0, max(len(outside), 1), 500)])

    cell = ["part", "block", "query_block"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(
        score, "query_id long, losses array<double>, ids array<long>"
    )
    # A query has one short list per cell it visited: put them together, nearest first, ties by key.
    lists = F.transform(F.arrays_zip("losses", "ids"), lambda x: F.struct(x["losses"].alias("loss"), x["ids"].alias("id")))
    merged = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list(lists))).alias("near"))
    ranked = merged.select("query_id", F.posexplode(F.slice("near", 1, neighbours)).alias("place", "near"))
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias("vec_id"), (-F.col("near.loss")).alias("score")
    )


def _usable(table: DataFrame, key: str, vector: str) -> DataFrame:
    v = column(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(column(key).cast("long").alias("id"), v.alias("v"))
    return rows.where("id is not null").where(F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False)))


def _routed(rows: DataFrame, router: Router, probes: int) -> DataFrame:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                parts = router.ranked(np.stack(batch["v"].to_numpy()))[:, :probes]
                yield batch.assign(part=parts.tolist()).explode("part").astype({"part": int})

    return rows.mapInPandas(assign, "id long, v array<double>, part int")


def _enough_probes(router: Router, sizes: dict[int, int], rows: int) -> int:
    """At least the router's probes, and so many that any choice of partitions holds ``rows`` candidates."""
    parts = router.weights.shape[1]
    smallest = np.cumsum(sorted(sizes.get(p, 0) for p in range(parts)))
    return max(router.probes, min(parts, int(np.searchsorted(smallest, rows)) + 1))


def _spread(rows: DataFrame, own: dict[int, int], other: dict[int, int], name: str, other_name: str) -> DataFrame:
    """Deal a partition's rows to its own blocks and copy each to every block of the other side."""
    def per_part(counts: dict[int, int]):
        pairs = [F.lit(x) for part, n in counts.items() for x in (part, n)]
        return F.coalesce(F.element_at(F.create_map(*pairs), F.col("part")), F.lit(0)) if pairs else F.lit(0)

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), per_part(own)).cast("int"))
    others = F.when(per_part(other) > 0, F.sequence(F.lit(0), per_part(other) - 1)).otherwise(F.array().cast("array<int>"))
    return dealt.withColumn(other_name, F.explode(others))


def _without_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Equal rows once. They all come to the same cell."""
    if not rows["id"].duplicated().any():
        return rows
    return rows[~rows.assign(v=rows["v"].map(bytes)).duplicated(["id", "v"])]


def _best(inside: pd.DataFrame, outside: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The nearest rows of ``inside`` for each row of ``outside``: keys and negated scores, ties in order of key."""
    if not len(inside) or not len(outside):
        return pd.DataFrame({"query_id": [], "losses": [], "ids": []})
    ids, table = inside["id"].to_numpy(), np.stack(inside["v"].to_numpy())
    results = []
    rough = np.stack(outside["v"].to_numpy()) @ table.T
    for query, vector, products in zip(outside["id"], outside["v"], rough):
        products[ids == query] = -np.inf
        most = min(neighbours, len(ids))
        least = np.partition(products, len(ids) - most)[len(ids) - most]
        # Matrix products may round equal vectors differently: take near ties along and sum them alike.
        near = np.flatnonzero((products >= least - 1e-9 * max(1.0, abs(least))) & (products > -np.inf))
        exact = (table[near] * vector).sum(axis=1)
        first = np.lexsort((ids[near], -exact))[:neighbours]
        results.append((query, (-exact[first]).tolist(), ids[near][first].tolist()))
    return pd.DataFrame(results, columns=["query_id", "losses", "ids"])


def embedding_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
