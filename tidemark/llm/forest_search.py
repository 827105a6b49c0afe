"""Approximate search for the largest inner products, by a forest of random-projection trees.

The trees are fitted to a bounded sample and split every vector's way to one leaf per tree. A
query walks all trees with one priority queue, which opens the most promising branch of any
tree next, and its exact scores with all vectors of the opened leaves give the result. How many
leaves a query opens is measured: some vectors are first compared with all others, and the
queries open as many leaves as those needed for the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import RunTables

#: Vectors that the trees are fitted to, and those of them that also give first scores.
SAMPLE, FIRST = 1 << 17, 1 << 13
#: Vectors in a leaf, as long as the sample has LEAST for each; beyond that leaves grow.
LEAF, LEAST = 512, 32
#: Vectors that are compared with all others to measure how many leaves to open.
PROBES = 256
#: Vectors, and queries, of a leaf that one call compares.
BLOCK = 1 << 13


@dataclass
class Tree:
    """A complete binary tree. Node i splits at ``planes[i] . x = cuts[i]`` into 2i+1 and 2i+2."""

    planes: np.ndarray
    cuts: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        while len(x) and node[0] < len(self.cuts):
            node = 2 * node + 1 + ((x * self.planes[node]).sum(axis=1) >= self.cuts[node])
        return node - len(self.cuts)


def fit_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Split in half across the line between the means of two random groups, ``depth`` times."""
    tree = Tree(np.zeros((2 ** depth - 1, sample.shape[1])), np.zeros(2 ** depth - 1))
    members = {0: np.arange(len(sample))}
    for node in range(len(tree.cuts)):
        own = members.pop(node)
        some = sample[rng.choice(own, min(len(own), 64), replace=False)]
        a, b = some[0], some[-1]
        for _ in range(6):
            near_a = ((some - a) ** 2).sum(axis=1) < ((some - b) ** 2).sum(axis=1)
            if near_a.all() or not near_a.any():
                break
            a, b = some[near_a].mean(axis=0), some[~near_a].mean(axis=0)
        tree.planes[node] = (a - b) / (np.linalg.norm(a - b) or 1)
        along = sample[own] @ tree.planes[node]
        order = np.argsort(along, kind="stable")
        half = len(own) // 2
        tree.cuts[node] = along[order[half]]
        members[2 * node + 1], members[2 * node + 2] = own[order[:half]], own[order[half:]]
    return tree


class Forest:
    """Trees whose leaves are numbered through.

    The largest inner product is no nearest neighbour, so vectors get one more component that
    brings all to the norm of the longest; queries get 0 there. Then nearer means a larger product.
    """

    def __init__(self, sample: np.ndarray, longest: float, trees: int, depth: int):
        self.longest = longest
        rng, points = np.random.default_rng(11), self.lift(sample)
        self.trees = [fit_tree(points, depth, rng) for _ in range(trees)]
        self.per_tree = 2 ** depth

    def lift(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (x ** 2).sum(axis=1), 0))
        return np.column_stack([x, rest]) / self.longest

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        points = self.lift(x)
        return np.stack([tree.leaves(points) + k * self.per_tree for k, tree in enumerate(self.trees)], axis=1)

    def visits(self, queries: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` leaves that each query opens, in order.

        A branch ranks by the smallest margin on its way, over the branches of all trees.
        """
        points = np.column_stack([queries, np.zeros(len(queries))]) / (np.linalg.norm(queries, axis=1)[:, None])
        margins = np.concatenate([points @ t.planes.T - t.cuts for t in self.trees], axis=1)
        inner, out = self.per_tree - 1, np.zeros((len(queries), count), np.int64)
        for row, margin in enumerate(margins.tolist()):
            queue = [(-np.inf, tree, 0) for tree in range(len(self.trees))]
            found = 0
            while found < count:
                rank, tree, node = heapq.heappop(queue)
                if node >= inner:
                    out[row, found] = tree * self.per_tree + node - inner
                    found += 1
                    continue
                side = margin[tree * inner + node]
                heapq.heappush(queue, (max(rank, side), tree, 2 * node + 1))
                heapq.heappush(queue, (max(rank, -side), tree, 2 * node + 2))
        return out


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Slices of a flat array, as bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64) * values.itemsize), pa.py_buffer(np.ascontiguousarray(values))])


def _matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    """Vectors as rows of doubles, the shorter ones followed by zeros."""
    rows = [np.frombuffer(x, kind) for x in column.to_pylist()]
    out = np.zeros((len(rows), width))
    for row, x in zip(out, rows):
        row[:len(x)] = x
    return out


def _best(scores: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of scores that may be among the k best of their row and reach its floor.

    Rounding differs between ways of adding up a product, so both limits leave some room.
    """
    if scores.shape[1] > k:
        floors = np.maximum(floors, np.partition(scores, -k, axis=1)[:, -k])
    return np.nonzero(scores >= (floors - 1e-9 * np.abs(floors))[:, None])


def _neighbours(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: list[list[int]], x: np.ndarray, k: int) -> pa.RecordBatch:
    """(query_id, vec_id, score) of the best k vectors of each query, its own left out."""
    # the query's own vector may take one place
    row, column = _best(queries @ x.T, k + 1, floors)
    scores = np.einsum("ij,ij->i", queries[row], x[column])
    copies = np.array([len(own) for own in ids], np.int64)[column]
    found = np.array([i for c in column.tolist() for i in ids[c]], np.int64)
    row, scores = np.repeat(row, copies), np.repeat(scores, copies)
    other = found != query_ids[row]
    row, scores, found = row[other], scores[other], found[other]
    order = np.lexsort((found, -scores, row))
    row, scores, found = row[order], scores[order], found[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    top = place < k
    return pa.RecordBatch.from_pydict({"query_id": query_ids[row[top]], "vec_id": found[top], "score": scores[top]})


def search_forest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 4, recall: float = 0.95) -> DataFrame:
    """The k largest inner products that rows of ``vectors`` (vec_id, embedding) have with others.

    ``is_query`` picks the rows to search for; every row but the query's own is a candidate.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id; all candidates,
    if there are fewer than k. Vectors that are null, zero or empty or hold a null or non-finite
    component take no part. A shorter vector counts as followed by zeros. A repeated row counts
    once. Scores are exact; ``recall`` is the share of true neighbours to be found on average,
    as measured on PROBES vectors against all.

    Copies of a vector are searched as one, with their k + 1 smallest ids. The trees halve their
    sample at each step, so distinct vectors spread evenly over the leaves; leaves and queries
    with more than BLOCK members are cut into parts that meet each other.
    """
    kind = np.float32 if dict(vectors.dtypes)["embedding"] == "array<float>" else np.float64
    stored = RunTables(vectors.sparkSession, "forest-search").store

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x")
            flat, ends = x.flatten().to_numpy(zero_copy_only=False).astype(kind), np.append(0, np.cumsum(x.value_lengths().to_numpy()))
            norms = np.sqrt(np.add.reduceat(flat.astype(float) ** 2, ends[:-1])) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("asked"), _binary(flat, ends), pa.array(norms)], names=["vec_id", "asked", "x", "norm"])

    whole = vectors.where("""vec_id is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null
        and not isnan(x) and abs(x) < double('infinity'))""")
    packed = (whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asked"), F.col("embedding").alias("x"))
              .mapInArrow(pack, "vec_id long, asked boolean, x binary, norm double"))
    packed = stored(packed, "vectors")
    copies = Window.partitionBy("x").orderBy("vec_id")
    entries = stored(packed.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
                     .groupBy("x").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"), F.max("norm").alias("norm")), "entries")
    count, longest, width = entries.agg(F.count("*"), F.max("norm"), F.max(F.length("x"))).first()
    width = (width or 0) // np.dtype(kind).itemsize

    sample = entries.orderBy(F.xxhash64("x")).limit(SAMPLE).select("x", "ids").toArrow()
    known, known_ids = _matrix(sample["x"], width, kind), sample["ids"].to_pylist()
    leaves = max(1, min(count // LEAF, len(known) // LEAST))
    forest = Forest(known, longest or 1.0, trees, leaves.bit_length() - 1)
    first, first_ids, probes = known[:FIRST], known_ids[:FIRST], known[:PROBES]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.leaves(_matrix(batch.column("x"), width, kind))
            yield batch.append_column("leaves", pa.array(list(found), pa.list_(pa.int64())))

    indexed = stored(entries.select("ids", "x").mapInArrow(route, "ids array<long>, x binary, leaves array<long>"), "indexed")

    def nearest_to_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = probes @ _matrix(batch.column("x"), width, kind).T
            own = np.array([i[0] for i in batch.column("ids").to_pylist()])
            scores[np.array([i[0] for i in known_ids[:PROBES]])[:, None] == own] = -np.inf
            probe, place = _best(scores, k, np.full(len(probes), np.finfo(float).min))
            yield pa.RecordBatch.from_arrays([pa.array(probe), pa.array(scores[probe, place]), batch.column("leaves").take(pa.array(place))], names=["probe", "score", "leaves"])

    best = Window.partitionBy("probe").orderBy(F.desc("score"), "leaves")
    true = (indexed.mapInArrow(nearest_to_probes, "probe long, score double, leaves array<long>")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("probe", "leaves").toArrow())
    opened = 1
    if true.num_rows:
        order = np.argsort(forest.visits(probes, trees * forest.per_tree), axis=1)  # when each leaf is opened
        needed = order[true["probe"].to_numpy()[:, None], np.array(true["leaves"].to_pylist())].min(axis=1)
        opened = 1 + int(np.quantile(needed, recall, method="higher"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                x = _matrix(some.column("x"), width, kind)
                early = _neighbours(np.arange(len(x)) - len(x), x, np.full(len(x), np.finfo(float).min), first_ids, first, k + 1)
                row, scores = early["query_id"].to_numpy() + len(x), early["score"].to_numpy()
                ends = np.searchsorted(row, np.arange(len(x) + 1))
                # the query itself may be among the k + 1
                floors = [scores[b - 1] if b - a > k else None for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([
                    some.column("vec_id"), some.column("x"), pa.array(floors, pa.float64()), pa.array(list(forest.visits(x, opened)), pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(ends.astype(np.int32), early["vec_id"]), pa.ListArray.from_arrays(ends.astype(np.int32), early["score"])],
                    names=["query_id", "q", "floor", "leaves", "early_ids", "early_scores"])

    asked = packed.where("asked").dropDuplicates(["vec_id", "x"])
    queries = stored(asked.select("vec_id", "x").mapInArrow(
        ask, "query_id long, q binary, floor double, leaves array<long>, early_ids array<long>, early_scores array<double>"), "queries")

    # parts keep every group bounded: each part of a leaf's vectors meets each part of its queries
    parts = 1 + count // (forest.per_tree * BLOCK)
    query_parts = 1 + queries.count() * opened // (trees * forest.per_tree * BLOCK)
    here = indexed.select(F.explode("leaves").alias("leaf"), "ids", "x", F.expr(f"pmod(xxhash64(x), {parts})").alias("part")).withColumn(
        "query_part", F.explode(F.expr(f"sequence(0L, {query_parts - 1}L)")))
    there = queries.select(F.explode("leaves").alias("leaf"), "query_id", "q", "floor", F.expr(f"pmod(xxhash64(query_id), {query_parts})").alias("query_part")).withColumn(
        "part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))

    def compare(some: pa.Table, asked: pa.Table) -> pa.Table:
        floors = asked["floor"].fill_null(np.finfo(float).min).to_numpy()
        return pa.Table.from_batches([_neighbours(asked["query_id"].to_numpy(), _matrix(asked["q"], width, kind), floors, some["ids"].to_pylist(), _matrix(some["x"], width, kind), k)])

    group = ["leaf", "part", "query_part"]
    met = here.groupBy(*group).cogroup(there.groupBy(*group)).applyInArrow(compare, "query_id long, vec_id long, score double")
    early = queries.select("query_id", F.explode(F.arrays_zip("early_ids", "early_scores")).alias("e")).select(
        "query_id", F.col("e.early_ids").alias("vec_id"), F.col("e.early_scores").alias("score")).where("vec_id <> query_id")
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (met.union(early).withColumn("rank", rank).where(F.col("rank") <= k)
            .dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score"))
