"""Wide measure tables: one row per time step, one ``node_<n>`` column per sensor.

A table may span several Parquet files holding different node columns.  Tasks read the
files' column lists; files that share one are read as one DataFrame, so the work on the
driver grows with the number of distinct layouts, not with file count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIME_COLUMN = "timestamp"
_NODE_NAME = re.compile(r"node_([0-9]+)")
_MAX_LONG = 2**63 - 1


def node_id_from_column(name: str) -> int | None:
    """``node_<n>`` with n a non-negative decimal fitting 64 bits gives n, else None."""
    m = _NODE_NAME.fullmatch(name)
    if not m:
        return None
    n = int(m.group(1))
    return n if n <= _MAX_LONG else None


@dataclass(frozen=True)
class FileGroup:
    """Files of one wide table sharing the same column list."""

    columns: tuple[str, ...]
    files: tuple[str, ...]
    # The scan already made while discovering the layout, reused when reading.
    frame: DataFrame | None = field(default=None, compare=False, repr=False)

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c != TIME_COLUMN)


@dataclass(frozen=True)
class WideTable:
    """A wide measure table as a set of file groups, in file path order."""

    path: str
    groups: tuple[FileGroup, ...]

    def read(self, spark: SparkSession, group: FileGroup) -> DataFrame:
        return group.frame if group.frame is not None else spark.read.parquet(*group.files)

    def columns_in_order(self) -> list[tuple[str, int, str]]:
        """(column name, position among value columns, first file) per column."""
        seen: dict[str, tuple[str, int, str]] = {}
        for group in self.groups:
            for pos, c in enumerate(group.value_columns):
                if c not in seen:
                    seen[c] = (c, pos, group.files[0])
        return list(seen.values())


def _column_lists(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """path and columns of Parquet files given as path and content."""
    for batch in files:
        columns = [pq.read_schema(pa.BufferReader(content.as_buffer())).names for content in batch.column("content")]
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(columns, pa.list_(pa.string()))], ["path", "columns"])


def scan_wide(spark: SparkSession, path: str) -> WideTable:
    """Discover the files of a wide table and group them by column layout."""
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    if len(files) == 1:
        groups = [FileGroup(tuple(whole.columns), tuple(files), whole)]
    else:
        contents = spark.read.format("binaryFile").load(path).select("path", "content")
        layouts = contents.mapInArrow(_column_lists, "path string, columns array<string>")
        found = layouts.groupBy("columns").agg(F.sort_array(F.collect_list("path")).alias("files")).collect()
        groups = sorted((FileGroup(tuple(r["columns"]), tuple(r["files"])) for r in found), key=lambda g: g.files[0])
    for group in groups:
        if TIME_COLUMN not in group.columns:
            raise ValueError(f"wide table {path!r}: file {group.files[0]!r} has no {TIME_COLUMN!r} column")
    return WideTable(path=path, groups=tuple(groups))


def wide_columns(spark: SparkSession, table: WideTable) -> DataFrame:
    """One row per non-time column: its name, parsed node id and 0-based position.

    The position is taken from the first file (path order) holding the column.
    """
    rows = [(c, node_id_from_column(c), pos) for c, pos, _ in table.columns_in_order()]
    return spark.createDataFrame(rows, "column_name string, node_id long, position int")


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _row_struct_sql(columns: tuple[str, ...]) -> str:
    # Wide tables have hundreds of columns: expressions over all of them are written
    # as one SQL string, which Spark parses in one call instead of one per column.
    return "struct(" + ", ".join(quoted(c) for c in columns) + ")"


def deduplicated(df: DataFrame, table_name: str) -> DataFrame:
    """Collapse identical repeated time steps; fail on differing rows for one step.

    Equality is over every column, null equal to null and NaN equal to NaN.  The check
    is a filter over one aggregation with map-side combine, so it sees every step, also
    those that a later join drops, whatever join Spark picks.
    """
    cols = tuple(c for c in df.columns if c != TIME_COLUMN)
    row = _row_struct_sql(cols)
    agg = df.groupBy(TIME_COLUMN).agg(F.expr(f"min({row})").alias("_lo"), F.expr(f"max({row})").alias("_hi"))
    message = sql_string(f"{table_name}: differing rows for time step ")
    same = f"CASE WHEN _lo <=> _hi THEN true ELSE raise_error(concat({message}, CAST({TIME_COLUMN} AS STRING))) END"
    return agg.where(same).selectExpr(TIME_COLUMN, "_lo.*")


def wide_cells(spark: SparkSession, path: str) -> DataFrame:
    """timestamp, node_id and value of every cell, unique per time and node.

    Equal copies of a cell count once.  Differing ones fail the job, where null, NaN and
    numbers all differ, and so does a column that isn't named ``node_<n>``.
    """
    parts = None
    table = scan_wide(spark, path)
    for group in table.groups:
        nodes = [(node_id_from_column(c), c) for c in group.value_columns]
        for n, c in nodes:
            if n is None:
                raise ValueError(f"column {c!r} of {path!r} is not named node_<non-negative 64-bit integer>")
        entries = ", ".join(f"{n}L, CAST({quoted(c)} AS DOUBLE)" for n, c in nodes)
        part = table.read(spark, group).selectExpr(TIME_COLUMN, f"stack({len(nodes)}, {entries}) AS (node_id, value)")
        parts = part if parts is None else parts.unionByName(part)
    copies = parts.groupBy(TIME_COLUMN, "node_id").agg(F.min(F.struct("value")).alias("_lo"), F.max(F.struct("value")).alias("_hi"))
    message = f"concat('differing cells for node ', node_id, ' at time step ', {TIME_COLUMN})"
    return copies.where(f"CASE WHEN _lo <=> _hi THEN true ELSE raise_error({message}) END").selectExpr(TIME_COLUMN, "node_id", "_lo.value")


def duplicate_steps(spark: SparkSession, table: WideTable, table_name: str) -> DataFrame:
    """Time steps occurring in two or more rows of one file, and whether copies agree.

    Output: table_name, timestamp, copies (largest count in any one file),
    identical (every file's copies equal in every column, NaN equal to NaN).
    """
    parts = []
    for group in table.groups:
        df = table.read(spark, group)
        row = _row_struct_sql(group.value_columns)
        per_file = (
            df.select("*", F.col("_metadata.file_path").alias("_file"))
            .groupBy("_file", TIME_COLUMN)
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.expr(f"min({row}) <=> max({row})").alias("identical"),
            )
            .where(F.col("copies") >= 2)
        )
        parts.append(per_file)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.groupBy(TIME_COLUMN).agg(
        F.max("copies").alias("copies"), F.bool_and("identical").alias("identical")
    ).select(F.lit(table_name).alias("table_name"), TIME_COLUMN, "copies", "identical")
