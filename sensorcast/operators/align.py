"""Align the speed and volume wide tables and reshape them to one reading per node.

Speed columns decide the node set: each must be named ``node_<n>`` with an integer
``n`` and have a volume column for the same node, else planning fails naming the
column.  Volume-only columns are ignored.  Rows are joined on time while still wide
(one row per step), then unpivoted, so the join handles steps, not readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.sources.wide import TIME_COLUMN, FileGroup, WideTable, deduplicated, node_id_from_column, quoted


@dataclass(frozen=True)
class NodePair:
    node_id: int
    speed_column: str
    volume_column: str


def pair_nodes(speed: WideTable, volume: WideTable) -> list[tuple[FileGroup, FileGroup, list[NodePair]]]:
    """Match every speed column with its volume partner in each layout that has one, grouped
    by pairs of file layouts."""
    volume_at: dict[int, dict[int, str]] = {}
    for gi, group in enumerate(volume.groups):
        for c in group.value_columns:
            n = node_id_from_column(c)
            if n is not None:
                # An exact name match wins over another spelling of the same id.
                if volume_at.setdefault(n, {}).get(gi) != f"node_{n}":
                    volume_at[n][gi] = c
    pairs: dict[tuple[int, int], list[NodePair]] = {}
    for si, group in enumerate(speed.groups):
        for c in group.value_columns:
            n = node_id_from_column(c)
            if n is None:
                raise ValueError(f"speed column {c!r} is not named node_<non-negative 64-bit integer>")
            if n not in volume_at:
                raise ValueError(f"speed column {c!r} has no volume partner")
            for vi, vc in volume_at[n].items():
                pairs.setdefault((si, vi), []).append(NodePair(n, c, vc))
    return [(speed.groups[si], volume.groups[vi], nodes) for (si, vi), nodes in pairs.items()]


def _prepared(spark: SparkSession, table: WideTable, group: FileGroup, name: str, dedupe: bool) -> DataFrame:
    df = table.read(spark, group)
    return deduplicated(df, name) if dedupe else df


def wide_to_long(
    spark: SparkSession,
    speed: WideTable,
    volume: WideTable,
    dedupe: bool = True,
) -> DataFrame:
    """Readings ``(timestamp, node_id, speed, volume)``, NaN turned into null.

    dedupe=True gives one reading per node and time: copies count once, within a file and
    where files overlap, and differing copies fail the job.  dedupe=False keeps repeated rows,
    which then multiply in the join.  Times present in only one table are dropped.
    """
    parts, pairs = [], pair_nodes(speed, volume)
    for sgroup, vgroup, nodes in pairs:
        s = _prepared(spark, speed, sgroup, "speed_wide", dedupe).selectExpr(
            TIME_COLUMN, *[f"{quoted(p.speed_column)} AS s{i}" for i, p in enumerate(nodes)]
        )
        v = _prepared(spark, volume, vgroup, "volume_wide", dedupe).selectExpr(
            TIME_COLUMN, *[f"{quoted(p.volume_column)} AS v{i}" for i, p in enumerate(nodes)]
        )
        entries = ", ".join(
            f"CAST({p.node_id} AS BIGINT), nanvl(s{i}, CAST(NULL AS DOUBLE)), nanvl(v{i}, CAST(NULL AS DOUBLE))"
            for i, p in enumerate(nodes)
        )
        parts.append(
            s.join(v, TIME_COLUMN, "inner").selectExpr(
                TIME_COLUMN, f"stack({len(nodes)}, {entries}) AS (node_id, speed, volume)"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    held = [p.node_id for _, _, nodes in pairs for p in nodes]
    return _one_per_time(out) if dedupe and len(set(held)) < len(held) else out


def _one_per_time(readings: DataFrame) -> DataFrame:
    """Readings of nodes that several file layouts hold, each counted once."""
    values = "struct(speed, volume)"
    copies = readings.groupBy(TIME_COLUMN, "node_id").agg(F.expr(f"min({values})").alias("_lo"), F.expr(f"max({values})").alias("_hi"))
    message = f"concat('files differ for node ', node_id, ' at time step ', {TIME_COLUMN})"
    return copies.where(f"CASE WHEN _lo <=> _hi THEN true ELSE raise_error({message}) END").selectExpr(TIME_COLUMN, "node_id", "_lo.*")


def wide_align(spark: SparkSession, speed: WideTable, volume: WideTable) -> DataFrame:
    """Speed and volume rows joined on time, node columns suffixed ``_speed`` and
    ``_volume``; repeated rows multiply and times missing from either side drop.

    Only defined for single-layout tables; multi-layout input goes through
    :func:`wide_to_long`.
    """
    if len(speed.groups) != 1 or len(volume.groups) != 1:
        raise ValueError("wide_align needs one file layout per table; use wide_to_long")
    pair_nodes(speed, volume)
    s = speed.read(spark, speed.groups[0])
    v = volume.read(spark, volume.groups[0])
    s = s.selectExpr(TIME_COLUMN, *[f"{quoted(c)} AS {quoted(c + '_speed')}" for c in s.columns if c != TIME_COLUMN])
    v = v.selectExpr(TIME_COLUMN, *[f"{quoted(c)} AS {quoted(c + '_volume')}" for c in v.columns if c != TIME_COLUMN])
    return s.join(v, TIME_COLUMN, "inner")
