"""Approximate nearest neighbours by inner product, scanning few dimensions of most vectors.

Vectors are dealt to lists around centres.  A query is held against the lists whose
centres are nearest, until they hold a given share of all vectors.  Within a list, vectors
are rotated at random and compared a block of dimensions at a time: a partial distance then
estimates the whole one, and a hypothesis test abandons vectors that are very likely
farther than the ones found so far.  What is left is scored exactly.

One more dimension makes all vectors equally long, so the largest inner product is the
smallest distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import stored

#: Vectors of a list, and queries, that one task compares at once.
PIECE = 20_000
#: Dimensions in a block.
BLOCK = 16
#: How sure the test must be, in deviations of the estimate; 2.1 loses about one in a thousand.
DOUBT = 2.1
_PAIRS = 1_000_000


@dataclass
class Index:
    """Centres and rotation; ``longest`` is the greatest length of a vector."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray

    def turn(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors at their place in the rotated space.  Queries are scaled to the same
        length, which does not change their order of neighbours."""
        lengths = np.linalg.norm(vectors, axis=1)
        if query:
            vectors, last = vectors * (self.longest / lengths)[:, None], np.zeros(len(vectors))
        else:
            last = np.sqrt(np.maximum(self.longest**2 - lengths**2, 0))
        return (np.column_stack([vectors, last]) @ self.rotation).astype(np.float32)

    def distances(self, turned: np.ndarray) -> np.ndarray:
        """Squared distances to the centres, less what is the same for all of them."""
        return (self.centres**2).sum(axis=1) - 2 * turned @ self.centres.T


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """key and vector (doubles) of the rows that take part.

    Vectors that are null or zero, or hold a null or a number that is not finite, do not.
    Neither do those whose length differs from the most common one.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    doubles = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    good = doubles.filter(F.col("vector").isNotNull()).filter(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    size = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.filter(F.size("vector") == (size["size"] if size else 0))


def fit_index(vectors: DataFrame, sample: int = 16_384, lists: int | None = None, rounds: int = 8, seed: int = 5) -> Index:
    """Centres by k-means over at most ``sample`` vectors, drawn by a hash of their key.

    By default there are as many lists as the root of the number of vectors, and at most one
    per 16 in the sample.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    found = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest")).first()
    drawn = vectors.orderBy(F.xxhash64("key"), "key").limit(sample).select("vector").toPandas()["vector"]
    points = np.array(drawn.tolist(), float) if len(drawn) else np.zeros((1, 1))
    rng = np.random.default_rng(seed)
    turn, r = np.linalg.qr(rng.standard_normal((points.shape[1] + 1,) * 2))
    index = Index(found["longest"] or 1.0, turn * np.sign(np.diag(r)), np.zeros((1, 1)))
    turned = index.turn(points)
    index.centres = turned[rng.permutation(len(turned))[: lists or max(1, min(round(found["n"] ** 0.5), len(turned) // 16))]]
    for _ in range(rounds):
        nearest = index.distances(turned).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(index.centres))
        sums = np.zeros_like(index.centres)
        np.add.at(sums, nearest, turned)
        index.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], index.centres).astype(np.float32)
    return index


def scan(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may be among the k nearest; both are rotated."""
    found, dims = [], vectors.shape[1]
    step = max(1, _PAIRS // max(1, len(vectors)))
    blocks = [(i, min(i + BLOCK, dims)) for i in range(0, dims, BLOCK)]
    columns = [np.ascontiguousarray(vectors[:, a:b]) for a, b in blocks]
    for start in range(0, len(queries), step):
        some = queries[start : start + step]
        first = some[:, :BLOCK]
        part = np.maximum((first**2).sum(axis=1)[:, None] + (columns[0] ** 2).sum(axis=1) - 2 * first @ columns[0].T, 0)
        if len(vectors) > 2 * k:
            # The best by the first block are measured in full; the k-th of them bounds the rest.
            near = np.argpartition(part, 2 * k, axis=1)[:, : 2 * k]
            whole = ((some[:, None, :] - vectors[near]) ** 2).sum(axis=2)
            bound = np.partition(whole, k - 1, axis=1)[:, k - 1] * (1 + 1e-5) + 1e-6
        else:
            bound = np.full(len(some), np.inf)
        q, v = np.nonzero(part * (dims / BLOCK) <= (bound * (1 + DOUBT / BLOCK**0.5) ** 2)[:, None])
        sums = part[q, v]
        for (a, b), column in zip(blocks[1:], columns[1:], strict=True):
            sums = sums + ((some[q, a:b] - column[v]) ** 2).sum(axis=1)
            slack = (1 + DOUBT / b**0.5) ** 2 if b < dims else 1
            near = sums * (dims / b) <= bound[q] * slack
            q, v, sums = q[near], v[near], sums[near]
        found.append((q + start, v))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, index: Index, k: int) -> pd.DataFrame:
    """The k best of some vectors for each query, by exact score."""
    a, b = np.array(queries["vector"].tolist()), np.array(vectors["vector"].tolist())
    q, v = scan(index.turn(a, query=True), index.turn(b), k + 1)
    query_id, vec_id = queries["key"].to_numpy()[q], vectors["key"].to_numpy()[v]
    other = query_id != vec_id
    score = np.concatenate([np.einsum("ij,ij->i", a[q[i : i + _PAIRS // 10]], b[v[i : i + _PAIRS // 10]]) for i in range(0, len(q), _PAIRS // 10)] or [np.zeros(0)])
    pairs = pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})[other]
    return pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def nearest(vectors: DataFrame, queries: DataFrame, index: Index, k: int = 20, share: float = 0.75) -> DataFrame:
    """For each query its k nearest: query_id, rank, vec_id, score.

    Both tables have an integer ``key`` and a ``vector`` as :func:`usable_vectors` returns
    them; a query does not find the row with its own key.  Lists are searched until they
    hold ``share`` of all vectors, and k + 1 at least.  Of equal vectors only the k + 1 with
    the smallest keys can be among the nearest, so others are left out before the search.
    Equal scores go to the smaller key.
    """
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(index)

    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                turned = shared.value.turn(np.array(batch.column("vector").to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("vector"), pa.array(shared.value.distances(turned).argmin(axis=1), pa.int32())], ["key", "vector", "list"])

    same = Window.partitionBy("vector").orderBy("key")
    distinct = vectors.withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= k + 1).drop("nth")
    dealt = stored(distinct.mapInArrow(deal, "key long, vector array<double>, list int"), "vector_lists")
    sizes = {r["list"]: r["count"] for r in dealt.groupBy("list").count().collect()}  # a row per centre
    held = np.array([sizes.get(i, 0) for i in range(len(index.centres))])
    pieces, wanted = np.maximum(1, -(-held // PIECE)), max(k + 1, share * held.sum())

    def probe(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            order = shared.value.distances(shared.value.turn(np.array(batch.column("vector").to_pylist()), query=True)).argsort(axis=1)
            enough = (held[order].cumsum(axis=1) < wanted).sum(axis=1) + 1
            rows = [(i, c, p) for i, (o, n) in enumerate(zip(order, enough, strict=True)) for c in o[:n] if held[c] for p in range(pieces[c])]
            at = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key").take(at), batch.column("vector").take(at), pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.int32())], ["key", "vector", "list", "piece"])

    parts = queries.count() // PIECE + 1
    asked = queries.mapInArrow(probe, "key long, vector array<double>, list int, piece int").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    of_list = F.get(F.array(*(F.lit(int(p)) for p in pieces)), F.col("list"))
    offered = dealt.withColumn("piece", F.pmod(F.xxhash64("key"), of_list).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def compare(asked_here: pd.DataFrame, offered_here: pd.DataFrame) -> pd.DataFrame:
        if asked_here.empty or offered_here.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(asked_here, offered_here, shared.value, k)

    by = ["list", "piece", "part"]
    found = asked.groupBy(*by).cogroup(offered.groupBy(*by)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
