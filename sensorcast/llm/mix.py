"""Mix sources to target weights by repeating documents.

The words of each source are added up, a target is set for each source, and a document
is emitted ``floor(rate)`` times plus once more with probability ``rate - floor(rate)``,
where ``rate`` is its source's target over its size.  The draw is a hash of seed, key and
text: reruns agree, whatever the partitioning.

Only DataFrame functions are used.  Sizes are summed per task before the shuffle, so a
source with most of the rows costs no more than others; what each source gets is a table
with a row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import WORD_PATTERN, free_names, uniform


def word_count(text: Column | str) -> Column:
    """Words in ``text``; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets for a table of (source, source_size) with one row per source.

    The targets add up to ``share`` times all sizes, in proportion to ``weights``, which
    repeat over the sources in code point order, null last.  None exceeds ``most`` times
    its source's size; what such sources can't take goes to the others by weight.  Where
    all sources are at that limit the rest is left out.  Sources of size 0 get 0.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    # Sources reach their limit in the order of limit per weight.  The level at which the
    # others stop is what is left when the earlier ones are full, per remaining weight.
    order = Window.partitionBy().orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("nth", F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int"))
        .withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("nth")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def plan_mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with size, source_size, target and copies added (underscores are appended
    to a name that ``docs`` already has; they come last, in this order).

    Null texts and texts without words have size 0; they are copied at their source's rate
    like any other document, which changes no size.  A source whose documents are all
    empty has rate 0.  Rows equal in key and text share one draw.
    """
    size, source_size, target, copies, name, draw = free_names(docs, "size", "source_size", "target", "copies", "mixed_source", "draw")
    sized = docs.withColumn(size, word_count(F.col(text))).withColumn(draw, uniform(seed, key, text))
    sums = sized.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    plan = source_targets(sums, weights, share, most).toDF(name, source_size, target)
    rate = F.when(F.col(source_size) > 0, F.col(target) / F.col(source_size)).otherwise(0.0)
    extra = (F.col(draw) < rate - F.floor(rate)).cast("int")
    return (
        sized.join(plan, F.col(source).eqNullSafe(F.col(name)))
        .drop(name)
        .withColumn(copies, (F.floor(rate) + extra).cast("int"))
        .drop(draw)
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as :func:`plan_mix` says, with the columns
    of ``docs``."""
    planned = plan_mix(docs, **options)
    copies = planned.columns[-1]
    (nth,) = free_names(planned, "nth_copy")
    repeated = planned.filter(F.col(copies) > 0).withColumn(nth, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*docs.columns)
