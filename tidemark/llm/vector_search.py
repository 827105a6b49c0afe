"""Exact search for the largest inner products, by ball trees over shards of vectors.

Each shard is a ball tree. A query visits balls from the highest bound on the inner product,
``query . centre + |query| * radius``, and stops at the first that can't beat its k-th best
score so far. A first search over one shard gives every query a k-th score to start with in
all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import RunTables

#: Vectors in a shard, queries in a block and vectors in a leaf ball.
SHARD, QUERIES, LEAF = 8192, 1024, 128
SCALE = 256


def ball_order(vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Split vectors in half along their widest direction until a ball holds ``leaf`` at most.

    Returns an order of the vectors and the range of each leaf ball in it.
    """
    order, leaves, open_ = np.arange(len(vectors)), [], [(0, len(vectors))]
    while open_:
        start, end = open_.pop()
        if end - start <= leaf:
            leaves.append((start, end))
            continue
        own = vectors[order[start:end]]
        far = own[((own - own.mean(axis=0)) ** 2).sum(axis=1).argmax()]
        other = own[((own - far) ** 2).sum(axis=1).argmax()]
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(own @ (far - other), middle)]
        open_ += [(start, start + middle), (start + middle, end)]
    return order, leaves


def search_balls(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, vector id, score) of each query's best k vectors that reach its floor."""
    order, leaves = ball_order(vectors)
    vectors, ids = vectors[order], ids[order]
    centres = np.array([vectors[a:b].mean(axis=0) for a, b in leaves])
    radii = np.array([np.sqrt(((vectors[a:b] - c) ** 2).sum(axis=1).max()) for (a, b), c in zip(leaves, centres)])
    # the margins cover rounding; scores themselves are whole numbers
    lengths = np.sqrt((queries ** 2).sum(axis=1))[:, None]
    bounds = queries @ centres.T + lengths * radii + 0.5 + 1e-12 * lengths * (np.sqrt((centres ** 2).sum(axis=1)) + radii)
    # doubles are exact up to 2^53; larger products are summed as 64-bit whole numbers
    small = np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max(initial=0) < 2 ** 53
    kind, none = (np.float64, -np.inf) if small else (np.int64, 1 - 2 ** 63)
    queries, vectors = queries.astype(kind, copy=False), vectors.astype(kind, copy=False)
    visits = np.argsort(-bounds, axis=1)
    floors, rows = floors.copy(), np.arange(len(queries))
    best = np.full((len(queries), k), none, kind)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for step in range(len(leaves)):
        rows = rows[bounds[rows, visits[rows, step]] >= floors[rows]]
        if not len(rows):
            break
        ball = visits[rows, step]
        for leaf in np.unique(ball):
            own, (a, b) = rows[ball == leaf], leaves[leaf]
            scores = queries[own] @ vectors[a:b].T
            scores[query_ids[own][:, None] == ids[a:b]] = none
            scores = np.concatenate([best[own], scores], axis=1)
            found = np.concatenate([best_ids[own], np.broadcast_to(ids[a:b], (len(own), b - a))], axis=1)
            top = np.lexsort((found, -scores))[:, :k]
            best[own], best_ids[own] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
            floors[own] = np.maximum(floors[own], np.where(best[own, -1] > none, best[own, -1], -np.inf))
    number, place = np.nonzero((best > none) & (best >= floors[:, None]))
    return number, best_ids[number, place], best[number, place]


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of at most ``size`` vectors (vec_id, x) each, as arrays."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def row(table: pa.Table) -> pa.RecordBatch:
            ids, x = (table.column(c).combine_chunks() for c in ("vec_id", "x"))
            return pa.RecordBatch.from_pydict({
                "ids": [ids.to_numpy(zero_copy_only=False).astype(np.int64).tobytes()],
                "widths": [np.asarray(x.value_lengths()).astype(np.int32).tobytes()],
                "x": [x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).tobytes()]})

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= size:
                table = pa.Table.from_batches(held)
                yield row(table.slice(0, size))
                held = table.slice(size).to_batches()
        if sum(b.num_rows for b in held):
            yield row(pa.Table.from_batches(held))

    return vectors.mapInArrow(pack, "ids binary, widths binary, x binary")


def _matrix(widths: bytes, x: bytes, width: int = 0) -> np.ndarray:
    """Vectors as rows, the shorter ones followed by zeros."""
    widths, x = np.frombuffer(widths, np.int32), np.frombuffer(x)
    out = np.zeros((len(widths), max(width, widths.max(initial=0))))
    out[np.arange(out.shape[1]) < widths[:, None]] = x
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all vectors but its own.

    Both tables have vec_id and x, an array of whole numbers as double. Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id. With fewer than k other
    vectors a query gets them all. Scores are exact as long as a long holds them. A shorter vector counts as followed by zeros. Each shard
    meets each block of queries in one task, so neither side needs to fit in memory.
    """
    stored = RunTables(vectors.sparkSession, "vector-search").store
    shards = stored(_packed(vectors, SHARD).withColumn("shard", F.monotonically_increasing_id()), "shards")
    packed = stored(_packed(queries, QUERIES).withColumn("id", F.monotonically_increasing_id()), "queries")
    # only ids are numbered in one place, 16 bytes for each block of queries
    numbers = packed.select("id").withColumn("block", F.row_number().over(Window.orderBy("id")))
    blocks = packed.join(F.broadcast(numbers), "id")
    count = blocks.count()
    first = shards.agg(F.min("shard")).first()[0]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                asked, x = _matrix(row.q_widths, row.q_x), _matrix(row.widths, row.x)
                width = max(asked.shape[1], x.shape[1])
                asked, x = _matrix(row.q_widths, row.q_x, width), _matrix(row.widths, row.x, width)
                ids = np.frombuffer(row.q_ids, np.int64)
                floors = np.frombuffer(row.floors) if row.floors else np.full(len(ids), -np.inf)
                number, found, scores = search_balls(asked, ids, floors, x, np.frombuffer(row.ids, np.int64), k)
                yield pd.DataFrame({"block": row.block, "number": number, "query_id": ids[number], "vec_id": found, "score": scores.astype(np.int64)})

    def meet(some: DataFrame, asked: DataFrame) -> DataFrame:
        """Every shard with every block of queries, one pair per task row."""
        asked = asked.select("block", F.col("ids").alias("q_ids"), F.col("widths").alias("q_widths"), F.col("x").alias("q_x"), "floors")
        return (some.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(max(count, 1)))))
                .repartition("shard", "block").join(asked, "block")
                .mapInPandas(search, "block int, number int, query_id long, vec_id long, score long"))

    def floors(frame: pd.DataFrame) -> pd.DataFrame:
        """The k-th scores of a block's queries, where the first shard has k vectors."""
        ids = np.frombuffer(frame["ids"].iloc[0], np.int64)
        out = np.full(len(ids), -np.inf)
        full = frame[frame["place"] == k]
        out[full["number"].astype(int)] = full["score"]
        return pd.DataFrame({"block": frame["block"].iloc[:1], "floors": [out.tobytes()]})

    place = F.row_number().over(Window.partitionBy("block", "number").orderBy(F.desc("score"), "vec_id"))
    early = stored(meet(shards.where(F.col("shard") == F.lit(first)), blocks.withColumn("floors", F.lit(None).cast("binary"))).withColumn("place", place), "first")
    started = (blocks.select("block", "ids").join(early.select("block", "number", "place", "score"), "block", "left")
               .groupBy("block").applyInPandas(floors, "block int, floors binary"))
    rest = meet(shards.where(F.col("shard") != F.lit(first)), blocks.join(started, "block"))
    return (rest.union(early.drop("place")).withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Search all vectors (vec_id, embedding) for those with vec_id divisible by ``every``.

    Components become floor(256 * x). Vectors that are null or hold a null, NaN or infinite
    component take no part. Other columns are ignored.
    """
    whole = embeddings.where("""embedding is not null and forall(embedding, x -> x is not null
        and not isnan(x) and abs(x) < double('infinity'))""").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("x"))
    return top_inner_products(whole, whole.where(F.col("vec_id") % every == 0), k)
