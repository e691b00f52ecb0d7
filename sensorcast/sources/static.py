"""The static node table has no key column: row ``n`` (file path order, then row
order within the file) describes node ``n``.

Ids come from Parquet's per-file row index plus the number of rows in all earlier
files, so they are dense, independent of how files are split into tasks, and need no
global sort or single-task numbering of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.spec import STATIC_ATTRIBUTES


def static_row_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every static row with its position-based ``node_id`` (BIGINT) first."""
    raw = spark.read.parquet(path)
    data_cols = raw.columns
    tagged = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input file: a global window over it is small by construction.
    offsets = per_file.select(
        "_file",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return tagged.join(offsets, "_file").select(
        (F.col("_offset") + F.col("_row")).cast("long").alias("node_id"), *[F.col(f"`{c}`") for c in data_cols]
    )


def static_attributes(spark: SparkSession, path: str, zero_fill: bool = False) -> DataFrame:
    """``node_id`` and the four attributes the model uses; optionally nulls as 0.0."""
    df = static_row_ids(spark, path).select("node_id", *STATIC_ATTRIBUTES)
    if zero_fill:
        df = df.select(
            "node_id",
            *[F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0)).alias(c) for c in STATIC_ATTRIBUTES],
        )
    return df
