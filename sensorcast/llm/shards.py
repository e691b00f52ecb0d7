"""Shards of near equal bytes from a k-d tree over document metadata.

Starting from all documents, a part is cut at the weighted median of the dimension in
which it is widest, until every part reaches the target size.  Medians are found from
histograms that Spark adds up: one over the part's whole width, then two inside the bin
that holds the median.  Only these counts (a bounded number for each part) and the cuts reach
the driver; placing a document is an expression over its own row.

Dimensions are scaled to 0..1.  Texts such as language or source are placed by their
hash, so equal values lie together, and a small share of the width is drawn from a hash of
the row, so that a value which holds a third of the corpus can be cut as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sensorcast.llm.common import free_names, stored, uniform

#: Distinct places on a dimension; rows in one place are ordered by their hash.
PLACES = 1 << 16
BINS = 1024


@dataclass
class KdTree:
    """Cuts by part number (the root is 1, the children of p are 2p and 2p + 1) and the
    first shard of each leaf."""

    cuts: dict[int, tuple[int, float]] = field(default_factory=dict)
    leaves: dict[int, int] = field(default_factory=dict)

    def part(self, point: Column, depth: int | None = None) -> Column:
        """The part that holds a point (an array with a place per dimension)."""
        if not self.cuts:
            return F.lit(1)
        dims = F.create_map(*(F.lit(x) for p, (dim, _) in self.cuts.items() for x in (p, dim)))
        ats = F.create_map(*(F.lit(x) for p, (_, at) in self.cuts.items() for x in (p, at)))
        steps = max(self.cuts).bit_length() if depth is None else depth

        def down(part: Column, _: Column) -> Column:
            above = (F.get(point, F.try_element_at(dims, part)) >= F.try_element_at(ats, part)).cast("int")
            return F.coalesce(part * 2 + above, part)

        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(1), down)

    def shard(self, point: Column) -> Column:
        return F.try_element_at(F.create_map(*(F.lit(x) for p, s in self.leaves.items() for x in (p, s))), self.part(point))


def places(rows: DataFrame, dimensions: list[str], row_hash: Column) -> Column:
    """The point of each row: numbers by their place between least and greatest, other
    types by hash, null at 0."""
    numeric = [d for d in dimensions if isinstance(rows.schema[d].dataType, NumericType)]
    range_of = {}
    if numeric:
        found = rows.agg(*(f(F.col(d).cast("double")).alias(f"{side}{i}") for i, d in enumerate(numeric) for side, f in (("a", F.min), ("z", F.max)))).first()
        range_of = {d: (found[f"a{i}"], found[f"z{i}"]) for i, d in enumerate(numeric)}
    point = []
    for i, d in enumerate(dimensions):
        if d in range_of:
            low, high = range_of[d]
            wide = low is not None and math.isfinite(high - low) and high > low
            place = (F.col(d).cast("double") - F.lit(low)) / F.lit(high - low) if wide else F.lit(0.0)
        else:
            place = uniform(1, d)
        place = F.floor(F.coalesce(F.when(F.col(d).isNotNull(), place), F.lit(0.0)) * (PLACES - 1))
        point.append((place + uniform(2 + i, row_hash)) / PLACES)
    return F.array(*point)


def grow_tree(rows: DataFrame, point: str, size: str, shards: int | None = None, target_bytes: int | None = None) -> KdTree:
    """Cut ``rows`` until each part has one shard's share of the sizes.

    Give either a number of shards or the bytes that a shard should reach.  A part that
    needs an odd number of shards is cut in proportion.
    """
    tree = KdTree()
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    shards = shards or max(1, math.ceil(total / target_bytes))
    need = {1: (shards, 0)}  # part -> shards to come from it, the first of them
    axes = len(rows.select(point).first()[0]) if total else 0
    while True:
        tree.leaves |= {p: first for p, (n, first) in need.items() if n == 1}
        need = {p: x for p, x in need.items() if x[0] > 1}
        if not need:
            return tree
        depth = min(need).bit_length() - 1
        at = rows.select(F.col(point), F.col(size), (tree.part(F.col(point), depth) if depth else F.lit(1)).alias("part"))
        widths = {
            r["part"]: r
            for r in at.groupBy("part")
            .agg(F.sum(size).alias("bytes"), *(f(F.get(point, F.lit(i))).alias(f"{side}{i}") for i in range(axes) for side, f in (("a", F.min), ("z", F.max))))
            .collect()
        }
        spans, goals = {}, {}
        for p, (n, _) in need.items():
            if p in widths:
                r = widths[p]
                dim = max(range(axes), key=lambda i: r[f"z{i}"] - r[f"a{i}"])
                spans[p] = (dim, r[f"a{dim}"], max(r[f"z{dim}"] - r[f"a{dim}"], 1e-12) * (1 + 1e-9) / BINS)
                goals[p] = r["bytes"] * (n // 2) / n
        for last in (False, False, True):
            spans, goals = _narrowed(at, point, size, spans, goals, last)
        for p, (n, first) in need.items():
            dim, low, _ = spans.get(p, (0, 0.0, 0.0))
            tree.cuts[p] = (dim, low)
        need = {child: x for p, (n, first) in need.items() for child, x in ((2 * p, (n // 2, first)), (2 * p + 1, (n - n // 2, first + n // 2)))}


def _narrowed(at: DataFrame, point: str, size: str, spans: dict, goals: dict, last: bool) -> tuple[dict, dict]:
    """For each part the bin in which the sizes pass its goal, as the next span, and what
    is left of the goal there.  The last time, the span starts at the nearer edge of the bin."""
    if not spans:
        return spans, goals
    literal = lambda k: F.create_map(*(F.lit(x) for p, s in spans.items() for x in (p, s[k])))
    part = F.col("part")
    nth = F.floor((F.get(point, literal(0)[part]) - literal(1)[part]) / literal(2)[part])
    counts: dict[int, dict[int, int]] = {}
    for r in at.filter(part.isin(list(spans))).groupBy("part", nth.alias("nth")).agg(F.sum(size).alias("bytes")).filter(F.col("nth").between(0, BINS - 1)).collect():
        counts.setdefault(r["part"], {})[r["nth"]] = r["bytes"]
    next_spans, next_goals = {}, {}
    for p, (dim, low, width) in spans.items():
        left, nth = goals[p], 0
        for nth, held in sorted(counts.get(p, {}).items()):
            if held >= left:
                nth += last and left > held / 2
                break
            left -= held
        next_spans[p] = (dim, low + nth * width, width / BINS)
        next_goals[p] = left
    return next_spans, next_goals


def assign_shards(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    dimensions: tuple[str, ...] = ("doc_id", "lang", "source", "size"),
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """key, size, text_crc32, shard and slot for every row of ``docs``.

    ``size`` is the UTF-8 bytes of the text (null: none) plus 1, ``text_crc32`` their
    CRC-32 (null: 0) and ``slot`` numbers the rows of a shard from 0 without gaps.
    ``dimensions`` are columns of ``docs`` or ``size``.  Repeated rows are placed like any
    others and get slots of their own.
    """
    wanted = [d for d in dimensions if d not in ("size", key)]
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = stored(
        docs.select(F.col(key).alias("key"), *(F.col(d).alias(f"by_{d}") for d in wanted), (F.octet_length(body) + F.lit(1)).cast("long").alias("size"), F.crc32(body).alias("text_crc32")),
        "shard_sizes",
    )
    axes = [{"size": "size", key: "key"}.get(d, f"by_{d}") for d in dimensions]
    placed = rows.withColumn("point", places(rows, axes, F.xxhash64("key", "text_crc32")))
    tree = grow_tree(placed, "point", "size", shards, target_bytes)
    sharded = placed.withColumn("shard", tree.shard(F.col("point")).cast("int")).drop("point")
    return number_rows(sharded, "shard", ["key", "text_crc32"], "slot").select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, batch: int = 500_000) -> DataFrame:
    """``rows`` with a gapless number from 0 within each ``group``.

    Groups may be of any size: each is dealt by hash into pieces of about ``batch`` rows
    that are numbered apart, after the rows of the pieces before.
    """
    piece, before = free_names(rows, "piece", "before")
    pieces = max(1, rows.count() // batch + 1)
    dealt = rows.withColumn(piece, F.pmod(F.xxhash64(*order), F.lit(pieces)))
    earlier = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, piece).agg(F.count(F.lit(1)).alias(before)).withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    nth = F.row_number().over(Window.partitionBy(group, piece).orderBy(*order)) - 1
    return dealt.withColumn(name, nth).join(starts, [group, piece]).withColumn(name, (F.col(name) + F.col(before)).cast("long")).drop(piece, before)


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id", max_records_per_file: int = 1_000_000) -> None:
    """Write ``docs`` under ``path`` with a folder for each shard of :func:`assign_shards`.

    Keys must be unique and not null, as rows are found by them.
    """
    where = assigned.select(key, "shard")
    docs.join(where, key).write.option("maxRecordsPerFile", max_records_per_file).partitionBy("shard").parquet(path)
