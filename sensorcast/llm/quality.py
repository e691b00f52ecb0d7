"""Quality rules whose thresholds adapt to each language and source.

Documents are measured, mergeable quantile sketches collect the measures of each
language and source, and a document is rejected where a measure lies far outside what
is usual there.  The sketches of sources with few documents are merged into those of
their language, and those of rare languages into one for the whole corpus.

Two base rules hold everywhere: at least 50 words, and at most half of the words in
repeated 3-word windows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorcast.llm.common import free_names

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BLANKS = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, words in repeated 3-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    blanks = len(data) - len(data.translate(None, _BLANKS))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    """:func:`measure_text` for a column."""
    return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES))


@dataclass(frozen=True)
class Rule:
    """A ratio of two measures and how far from the usual it may lie.

    The usual range goes from the lower to the upper quartile.  Documents may lie outside
    by ``reach`` times its width, and the width counts as ``least`` at least, so a source
    of near identical documents does not lose those that differ a little.
    """

    name: str
    part: str
    whole: str
    least: float
    reach: float = 4.0
    low: bool = False

    def value(self, measures: Column) -> Column:
        return F.when(measures[self.whole] > 0, measures[self.part] / measures[self.whole])


RULES = (
    Rule("word_length", "word_chars", "n_words", least=0.5, low=True),
    Rule("symbols", "n_symbols", "n_words", least=0.03),
    Rule("repeated_lines", "n_dup_lines", "n_words", least=0.01),
    Rule("repeated_words", "n_repeat_words", "n_words", least=0.1),
)


def adaptive_thresholds(values: DataFrame, rules=RULES, least_rows: int = 200) -> DataFrame:
    """Limits per (lang, source) from a table with these columns and one per rule.

    Returns lang, source and for each rule ``<name>_low`` and ``<name>_high``.  Groups of
    fewer than ``least_rows`` documents take the limits of their language, or of the whole
    corpus where that has too few as well.
    """
    names = [r.name for r in rules]
    groups = values.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("rows"), *(F.kll_sketch_agg_double(n).alias(n) for n in names))
    merged = [F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(n).alias(n) for n in names)]
    langs = groups.groupBy("lang").agg(*merged).select(F.col("lang").alias("of_lang"), F.struct("rows", *names).alias("by_lang"))
    corpus = groups.agg(*merged).select(F.struct("rows", *names).alias("by_corpus"))
    own = F.struct("rows", *names)
    pick = F.when(F.col("rows") >= least_rows, own).when(F.col("by_lang.rows") >= least_rows, F.col("by_lang")).otherwise(F.col("by_corpus"))
    chosen = groups.join(langs, F.col("lang").eqNullSafe(F.col("of_lang"))).join(corpus).select("lang", "source", pick.alias("usual"))
    limits = []
    for r in rules:
        sketch = F.col(f"usual.{r.name}")
        counted = F.kll_sketch_get_n_double(sketch) > 0
        lower, upper = (F.when(counted, F.kll_sketch_get_quantile_double(sketch, F.lit(q))) for q in (0.25, 0.75))
        room = F.greatest(upper - lower, F.lit(r.least)) * F.lit(r.reach)
        limits += [(lower - room if r.low else F.lit(None).cast("double")).alias(f"{r.name}_low"), (upper + room).alias(f"{r.name}_high")]
    return chosen.select("lang", "source", *limits)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", rules=RULES, least_rows: int = 200) -> DataFrame:
    """``docs`` with three columns added last: measures (a struct), base_failed and kept
    (underscores are appended to a name that ``docs`` already has).

    Null and empty texts have no words and fail.  Null languages and sources are groups of
    their own.  The texts are measured twice, once for the sketches and once for the
    verdicts, so they are never shuffled.
    """
    measures, base_failed, kept, limits = free_names(docs, "measures", "base_failed", "kept", "limits")
    found = F.col(measures)
    sampled = docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), text_measures(text).alias(measures))
    thresholds = adaptive_thresholds(sampled.select("lang", "source", *(r.value(found).alias(r.name) for r in rules)), rules, least_rows)
    bounds = thresholds.select(F.struct("*").alias(limits))
    odd = F.lit(False)
    for r in rules:
        for side, beyond in (("low", lambda v, b: v < b), ("high", lambda v, b: v > b)):
            odd = odd | F.coalesce(beyond(r.value(found), F.col(f"{limits}.{r.name}_{side}")), F.lit(False))
    failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
    return (
        docs.withColumn(measures, text_measures(text))
        .join(bounds, F.col(lang).eqNullSafe(F.col(f"{limits}.lang")) & F.col(source).eqNullSafe(F.col(f"{limits}.source")))
        .withColumn(base_failed, failed)
        .withColumn(kept, ~F.col(base_failed) & ~odd)
        .drop(limits)
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    judged = judge_quality(docs, **options)
    return judged.filter(F.col(judged.columns[-1])).select(*docs.columns)
