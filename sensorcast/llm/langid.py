"""Language identification with a bit-sliced Bloom filter over letter trigrams.

Each slot of the filter is a bitmask of languages.  Three slots belong to a trigram; what
their masks have in common are the languages that use it.  A text's trigrams are counted
for every language, the count that chance alone would give is taken off, and the language
with the most is the answer.

A trigram belongs to a language where it makes up at least ``LEAST_RATE`` of the language's
trigrams, and at least ``LEAST_SHARE`` of its rate in the language that uses it most.  So
there are at most ``1 / LEAST_RATE`` trigrams per language, whatever the corpus, and the
filter that goes to every task has a bounded size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

LEAST_RATE = 1e-5
LEAST_SHARE = 0.5
UNKNOWN = "und"
#: Characters that are worked on at once; longer texts are taken alone.
_AT_ONCE = 1_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of lower-cased words, with a blank before and after each word, and how
    many each text has.  Anything but letters separates words."""
    coded = [np.frombuffer(t.lower().encode("utf-32-le"), np.uint32) for t in texts]
    gap = np.zeros(1, np.uint32)
    points = np.concatenate([gap, *(part for c in coded for part in (c, gap)), gap])
    letter = _is_letter()[points]
    points = np.where(letter, points, 0).astype(np.uint64)
    middle = letter[1:-1]
    grams = ((points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:])[middle]
    ends = np.cumsum([len(c) + 1 for c in coded]) if coded else np.zeros(0, int)
    upto = np.concatenate([[0], np.cumsum(middle)])[np.concatenate([[0], ends]).astype(int)]
    return grams, np.diff(upto)


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``_AT_ONCE`` characters."""
    start = held = 0
    for i, t in enumerate(texts):
        if held and held + len(t) > _AT_ONCE:
            yield start, i
            start, held = i, 0
        held += len(t)
    if start < len(texts):
        yield start, len(texts)


@dataclass
class LanguageFilter:
    """``masks[slot, word]`` holds 64 languages in each word; ``chance`` is the share of
    other trigrams that the filter ascribes to each language."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilter:
        """From pairs of a trigram and the index of a language that uses it."""
        slots = 1 << int(np.ceil(np.log2(max(1, len(np.unique(grams))) * 8)))
        masks = np.zeros((slots, len(languages) // 64 + 1), np.uint64)
        for at in cls._slots(grams, slots):
            np.bitwise_or.at(masks, (at, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
        full = np.array([((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(languages, masks, full ** len(_FACTORS))

    @staticmethod
    def _slots(grams: np.ndarray, slots: int) -> Iterator[np.ndarray]:
        for f in _FACTORS:
            mixed = (grams ^ (grams >> np.uint64(23))) * f
            yield ((mixed >> np.uint64(32)) & np.uint64(slots - 1)).astype(np.int64)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of its trigrams that speak for it."""
        names, scores = [], []
        for a, b in _groups(texts):
            grams, counts = trigrams(texts[a:b])
            held = functools.reduce(np.bitwise_and, (self.masks[at] for at in self._slots(grams, len(self.masks))))
            ends = np.concatenate([[0], np.cumsum(counts)])
            hits = np.zeros((len(self.languages), b - a))
            for i, chance in enumerate(self.chance):
                found = (held[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
                so_far = np.concatenate([[0], np.cumsum(found)])[ends]
                hits[i] = (np.diff(so_far.astype(np.int64)) - counts * chance) / (1 - min(chance, 0.999))
            best = hits.argmax(axis=0)
            names += [self.languages[k] if n else UNKNOWN for k, n in zip(best, counts, strict=True)]
            scores.append(np.clip(hits[best, np.arange(b - a)] / np.maximum(counts, 1), 0, 1))
        return names, np.concatenate(scores or [np.zeros(0)])


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilter | None:
    """A filter from all rows that have a text and a language; None if there are none with
    letters.  Trigrams are counted per task before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, of_lang in batch.to_pandas().groupby("lang", sort=False)["text"]:
                texts = of_lang.tolist()
                for a, b in _groups(texts):
                    grams, n = np.unique(trigrams(texts[a:b])[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    labelled = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    usual = (
        counts.withColumn("rate", rate)
        .filter(F.col("rate") >= LEAST_RATE)
        .withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= LEAST_SHARE * F.col("most"))
        .select("lang", "gram")
        .toPandas()
    )
    if usual.empty:
        return None
    languages = sorted(usual["lang"].unique())
    owners = usual["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    return LanguageFilter.of(languages, usual["gram"].to_numpy().astype(np.uint64), owners)


def identify_language(docs: DataFrame, model: LanguageFilter | None, text: str = "text") -> Column:
    """A struct of lang_pred and score for each row of ``docs``.

    Texts that are null or have no letter get ``und`` and 0, as does every text if the
    model is None.  Of languages with equal counts the first by name is taken.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts.fill_null("").to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(text)
