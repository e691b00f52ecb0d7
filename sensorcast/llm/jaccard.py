"""Groups of near-duplicate documents by the Jaccard similarity of their word n-grams, exact.

The join works in the metric space of Jaccard distances and needs no pair outside its
regions:

1. Every n-gram is a pivot.  In one order of all n-grams, rare ones first, a document lies
   in the region of its first n-gram, and the triangle inequality says how many of the next
   ones a document within the allowed distance may start with.  The document is copied to
   those regions.  Two similar documents then meet in at least one.
2. Where two documents meet first, neither holds the n-grams that stand before in the other.
   Edited copies start with n-grams of their own, so most of them are known to be too far
   from each other without a comparison.
3. In each region the document with the fewest n-grams before is the next pivot, in practice
   the original of all others.  They are measured against it and linked if near enough.
4. What remains are regions that hold several unconnected groups.  Their documents are
   joined across groups where their distances to the pivot differ by no more than the
   allowed distance, the triangle inequality's window.

Documents with equal sets are one node throughout.  N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sensorcast.llm.common import free_names, stored
from sensorcast.llm.components import connected_components

#: N-grams are counted in so many buckets to find the frequent ones; any count gives a right result.
BUCKETS = 1 << 18
_TEXTS_AT_ONCE = 1_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def _shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hashes of each text's n-grams in order, repeated ones included."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    real = np.array([bool(w) for w in distinct], bool)[codes]
    words = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)[codes][real]
    ends = np.concatenate([[0], np.cumsum(real)])[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])]

    def rolled(own: np.ndarray, n: int) -> np.ndarray:
        grams = np.full(max(0, len(own) - n + 1), n, np.uint64)
        for i in range(n):
            grams = _mixed(grams + own[i : i + len(grams)])
        return grams

    whole = rolled(words, width)
    return [whole[a : b - width + 1] if b - a >= width else rolled(words[a:b], b - a) if b > a else words[:0] for a, b in zip(ends, ends[1:], strict=False)]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams of ``width`` words, A to Z in lower case.

    A text with fewer words has its whole sequence as its only n-gram; one without words,
    or null, has none.
    """
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        yield from map(np.unique, _shingles(texts.slice(start, _TEXTS_AT_ONCE), width))


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(46)).astype(np.int64)


def _identity(grams: np.ndarray) -> int:
    """A signed 64-bit hash of the set."""
    return xxhash.xxh64_intdigest(grams.tobytes()) - (1 << 63)


def _bucket_ranks(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """The rank of each bucket by how many n-grams of all documents fall into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = np.zeros(BUCKETS, np.int64), []
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                for grams in _shingles(batch.column(0).slice(start, _TEXTS_AT_ONCE), width):
                    held.append(_bucket(grams))
                counts += np.bincount(np.concatenate(held), minlength=BUCKETS)
                held.clear()
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found])], ["bucket", "n"])

    found = docs.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts.argsort(kind="stable").argsort().astype(np.uint64)


def _regions(docs: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """For each row of ``docs`` its node (null without words), n-grams and regions; other
    columns are kept."""
    ranks = docs.sparkSession.sparkContext.broadcast(_bucket_ranks(docs, text, width))
    kept = [c for c in docs.columns if c != text]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(start, _TEXTS_AT_ONCE)
                nodes, sizes, regions = [], [], []
                for grams in shingle_sets(batch.column(text), width):
                    n = len(grams)
                    copies = n - -(-percent * n // 100) + 1 if n else 0
                    # Within a bucket n-grams follow by hash, so all documents have one order.
                    rank = (ranks.value[_bucket(grams)] << np.uint64(40)) | (grams >> np.uint64(24))
                    order = np.argsort(rank, kind="stable")
                    nodes.append(_identity(grams) if n else None)
                    sizes.append(n)
                    regions.append(grams[order[:copies]].view(np.int64))
                ends = np.concatenate([[0], np.cumsum([len(r) for r in regions])]).astype(np.int32)
                columns = [batch.column(c) for c in kept] + [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(regions)))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "node", "n_shingles", "regions"])

    fields = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes if c != text)
    return docs.mapInArrow(place, f"{fields}, node long, n_shingles long, regions array<long>")


@F.arrow_udf(LongType())
def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    sets = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in sets], pa.int64())


def _measured(pairs: DataFrame, rows: DataFrame, placed: DataFrame, width: int) -> DataFrame:
    """Distinct pairs of nodes (a, b) with the sizes of their sets' intersection and union.

    The sets are made anew from one text for each node that occurs in a pair.
    """

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                found = list(shingle_sets(whole.column("text").slice(start, _TEXTS_AT_ONCE), width))
                yield pa.RecordBatch.from_arrays([pa.array([_identity(g) for g in found], pa.int64()), pa.array([g.tobytes() for g in found], pa.binary())], ["node", "grams"])

    pairs = stored(pairs.distinct(), "pairs")
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sample = stored(placed.select("node", "row").join(needed, "node", "left_semi").groupBy("node").agg(F.min("row").alias("row")).select("row"), "needed_rows")
    texts = rows.join(sample, "row", "left_semi").dropDuplicates(["row"]).select("text")
    sets = stored(texts.mapInArrow(sets_of, "node long, grams binary"), "shingle_sets")
    of = lambda side: sets.select(F.col("node").alias(side), F.col("grams").alias(f"{side}_grams"))
    common = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", (F.octet_length("a_grams") / 8 + F.octet_length("b_grams") / 8).cast("long").alias("both"), _common("a_grams", "b_grams").alias("common"))
    return common.select("a", "b", "common", (F.col("both") - F.col("common")).alias("united"))


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two documents that meet in a region can be similar.

    Each is a struct of ``n``, the size of its set, and ``at``, the number of n-grams that
    stand before the region's.  If that is the first region where they meet, those n-grams
    are not in the other document.
    """
    most_common = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    return most_common * (100 + percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * percent


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """key, n_shingles and component_id for every row of ``docs``.

    Two documents are linked where their sets of n-grams of ``width`` words have a Jaccard
    similarity of ``percent`` / 100 or more; component_id is the least key that links lead
    to.  Documents without words are linked with nothing.  ``key`` is an integer column;
    null keys take part, and a group that has no other key has a null component.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).withColumn("row", F.xxhash64("key", "text"))
    placed = stored(_regions(rows, "text", width, percent), "regions")
    spread = placed.filter("node is not null").select("node", F.col("n_shingles").alias("n"), F.posexplode("regions").alias("at", "region"))
    # The lowest of these is the pivot's.  Three plain numbers keep this, the largest aggregation,
    # small and free of sorting.
    first = F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(F.col("node").bitwiseAND(F.lit((1 << 32) - 1)))
    regions = spread.withColumn("first", first).groupBy("region").agg(F.min("first").alias("lowest"), F.min("node").alias("least"), F.max("node").alias("most")).filter("least != most").select("region", "lowest")
    met = stored(spread.join(regions, "region").withColumn("first", first).distinct(), "met_regions")
    pivots = met.filter("first = lowest").groupBy("region").agg(F.min(F.struct("at", "node", "n")).alias("pivot"))
    shared = stored(met.join(pivots, "region").select("region", F.struct("at", "node", "n").alias("doc"), "pivot"), "shared_regions")

    near_pivot = shared.filter("doc.node != pivot.node").filter(_may_be_similar("doc", "pivot", percent))
    to_pivot = stored(_measured(near_pivot.select(F.col("doc.node").alias("a"), F.col("pivot.node").alias("b")), rows, placed, width), "pivot_distances")
    similar = F.col("common") * 100 >= F.col("united") * percent
    links = to_pivot.filter(similar).select("a", "b")
    groups = stored(connected_components(links), "groups")

    grouped = shared.join(groups, F.col("doc.node") == F.col("node"), "left").select("region", "doc", "pivot", F.coalesce("component", "doc.node").alias("own"))
    mixed = grouped.groupBy("region").agg(F.min("own").alias("least"), F.max("own").alias("most")).filter("least != most").select("region")
    distance = F.when(F.col("doc.node") == F.col("pivot.node"), 0.0).otherwise(1 - F.col("common") / F.col("united"))
    far = grouped.join(mixed, "region", "left_semi").join(to_pivot, (F.col("doc.node") == F.col("a")) & (F.col("pivot.node") == F.col("b")), "left")
    open_ = stored(far.select("region", "doc", "own", distance.alias("distance")), "open_regions")
    x, y = open_.toDF("region", "x", "own_x", "to_x"), open_.toDF("region", "y", "own_y", "to_y")
    # Documents that were too far from the pivot to be measured have no distance.
    window = F.coalesce(F.abs(F.col("to_x") - F.col("to_y")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    met = x.join(y, "region").filter(F.col("own_x") < F.col("own_y")).filter(_may_be_similar("x", "y", percent) & window)
    across = _measured(met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), rows, placed, width).filter(similar).select("a", "b")
    joined = connected_components(links.union(across))

    nodes = placed.select("key", "n_shingles", "node").join(joined, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = nodes.filter("group is not null").groupBy("group").agg(F.min("key").alias("component_id"))
    return nodes.join(least, "group", "left").select(F.col("key").alias(key), "n_shingles", F.when(F.col("group").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the least key.

    Rows that repeat a key stay or go together; rows without a key stay.
    """
    (of,) = free_names(docs, "repeats_key")
    groups = near_duplicate_groups(docs.select(key, text), key, text, **options)
    others = groups.filter(F.col(key) != F.col("component_id")).select(F.col(key).alias(of)).distinct()
    return docs.join(others, F.col(key) == F.col(of), "left_anti")
