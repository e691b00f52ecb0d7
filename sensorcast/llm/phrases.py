"""Phrases whose words stand together more often than their frequencies suggest.

The counts come from one weighted de Bruijn graph for each language.  An edge is a sequence of
``longest`` words, its weight the number of places where a piece of text has it; it leads from
the node of its first ``longest - 1`` words to that of its last ones.  Only edges are counted in
the texts.  What is shorter follows from the flow: a node is passed as often as the edges that
leave it, and a shorter phrase as often as the nodes that start with it.  Where a piece ends,
blank words fill the last edges, so that its end leaves the node as well.

Edges are summed in tasks that hold all edges of a node, and only phrases that are frequent
enough go on from there.  The edges of the few nodes that are passed most are spread over all
tasks, and their flow is summed afterwards.  A node on an unbranched path passes its whole flow
on to one edge; such a node, and every phrase that mostly stands inside a longer one, is merged
into the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import stored, text_slices

#: A piece of text ends at one of these or at a line's end; words are split at blanks and tabs.
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_LOWER = bytes.maketrans(bytes(range(65, 91)) + b"\t" + PIECE_ENDS, bytes(range(97, 123)) + b" " + b"\n" * len(PIECE_ENDS))
_WORDS_AT_ONCE = 1 << 20
#: Nodes are weighed in so many buckets; one bucket in _HEAVY of all weight or more is spread.
_BUCKETS = 1 << 16
_HEAVY = 1024
#: A task sums about so many edges at once; small inputs are dealt over _LEAST_PARTS anyway.
_EDGES_A_PART = 1 << 21
_LEAST_PARTS = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Edges:
    """Edges of one language: a code for each of their words and the words by code, where
    code 0 is the blank after a piece's end."""

    def __init__(self, codes: np.ndarray, words: pa.Array, weights: np.ndarray) -> None:
        self.codes, self.words, self.weights = codes, words, weights
        self.hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)

    def hashed(self, length: int) -> np.ndarray:
        """A hash of the first ``length`` words."""
        found = np.zeros(self.codes.shape[1], np.uint64)
        for column in self.codes[:length]:
            found = (found + self.hashes[column]) * _ODD
            found ^= found >> np.uint64(32)
        return found

    def summed(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct start of ``length`` words an edge that has it, and their weight."""
        ids, room = np.zeros(self.codes.shape[1], np.int64), 1
        for column in self.codes[:length]:
            if room * len(self.words) >= 1 << 63:
                distinct, ids = np.unique(ids, return_inverse=True)
                room = len(distinct)
            ids, room = ids * len(self.words) + column, room * len(self.words)
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.diff(ids[order], prepend=-1))
        return order[first], np.add.reduceat(self.weights[order], first) if len(first) else self.weights[:0]

    def phrases(self, chosen: np.ndarray, length: int) -> pa.Array:
        """The first ``length`` words of the chosen edges."""
        words = self.words.take(pa.array(self.codes[:length, chosen].T.ravel()))
        return _joined(words, np.arange(len(chosen) + 1) * length)


def _joined(words: pa.Array, ends: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words), " ")


def _coded(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def text_edges(texts: pa.Array, longest: int) -> Iterator[Edges]:
    """The edge that starts at each word of ``texts``, in parts, with weight 1."""
    for part in text_slices(texts):
        data = b"\n".join(t for t in part.cast(pa.binary()).to_pylist() if t).translate(_LOWER)
        raw = np.frombuffer(data, np.uint8)
        blank = (raw == 32) | (raw == 10)
        starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(raw) else np.zeros(0, np.int64)
        pieces = np.searchsorted(np.flatnonzero(raw == 10), starts)
        for at in range(0, len(starts), _WORDS_AT_ONCE):
            end = min(len(starts), at + _WORDS_AT_ONCE)
            last = min(len(starts), end + longest - 1)
            own = data[starts[at] : starts[last] if last < len(starts) else None].split()
            found, words = _coded(pa.array([b"", *own], pa.binary()).cast(pa.string()))
            piece = np.concatenate([pieces[at:last], np.full(longest, -1)])
            found = np.concatenate([found[1:], np.zeros(longest, found.dtype)])
            n = end - at
            codes = np.stack([np.where(piece[i : i + n] == piece[:n], found[i : i + n], 0) for i in range(longest)]).astype(np.int64)
            yield Edges(codes, words, np.ones(n, np.int64))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for language in pc.unique(batch.column(0)).to_pylist():
            yield language, batch.column(1).filter(pc.equal(batch.column(0), language))


def _node_weights(texts: DataFrame, longest: int) -> np.ndarray:
    """How often the nodes of each bucket are passed."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(_BUCKETS, np.int64)
        for _, part in _by_language(batches):
            for edges in text_edges(part, longest):
                weights += np.bincount((edges.hashed(longest - 1) % _BUCKETS).astype(np.int64), minlength=_BUCKETS)
        found = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(weights[found])], ["bucket", "n"])

    found = texts.mapInArrow(weigh, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    weights = np.zeros(_BUCKETS, np.int64)
    weights[found["bucket"]] = found["n"]
    return weights


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text", lang: str = "lang") -> DataFrame:
    """lang, phrase, words and n for every phrase of up to ``longest`` words, two at least, that
    occurs ``least`` times or more in its language; and a row without words for all of them.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).filter("text is not null")
    weights = _node_weights(texts, longest)
    heavy = weights * _HEAVY >= max(1, weights.sum())
    parts = max(_LEAST_PARTS, int(weights.sum()) // _EDGES_A_PART)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, part in _by_language(batches):
            for edges in text_edges(part, longest):
                chosen, counts = edges.summed(longest)
                nodes = edges.hashed(longest - 1)[chosen]
                spread = np.where(heavy[nodes % _BUCKETS], edges.hashed(longest)[chosen], nodes)
                place = ((spread >> np.uint64(16)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(place, kind="stable")
                first = np.flatnonzero(np.diff(place[order], prepend=-1))
                ends = np.append(first, len(order))
                words = edges.words.take(pa.array(edges.codes[:, chosen[order]].T.ravel()))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts[order], pa.int64()))
                columns = [pa.array([language] * len(first), pa.string()), pa.array(place[order][first]), _joined(words, ends * longest), lists]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "part", "edges", "counts"])

    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        words = pc.split_pattern(rows.column("edges").combine_chunks(), " ").flatten()
        codes, distinct = _coded(pa.concat_arrays([pa.array([""]), words]))
        edges = Edges(codes[1:].reshape(-1, longest).T.astype(np.int64), distinct, rows.column("counts").combine_chunks().flatten().to_numpy())
        found = [(pa.array([""]), 0, np.array([edges.weights.sum()]))]
        for length in range(1, longest + 1):
            chosen, counts = edges.summed(length)
            whole = edges.codes[length - 1, chosen] > 0
            if length >= longest - 1 and length > 1:
                # All that adds to these counts is here, but for the flow of nodes that are spread.
                partial = heavy[edges.hashed(length)[chosen] % _BUCKETS] if length == longest - 1 else False
                whole &= (counts >= least) | partial
            found.append((edges.phrases(chosen[whole], length), length, counts[whole]))
        phrases = pa.concat_arrays([p for p, _, _ in found])
        lengths = np.concatenate([np.full(len(p), length, np.int32) for p, length, _ in found])
        return pa.table([pa.array([key[0].as_py()] * len(phrases), pa.string()), phrases, pa.array(lengths), pa.array(np.concatenate([n for _, _, n in found]))], ["lang", "phrase", "words", "n"])

    dealt = texts.mapInArrow(deal, "lang string, part int, edges string, counts array<long>")
    added = dealt.groupBy("lang", "part").applyInArrow(add, "lang string, phrase string, words int, n long")
    return added.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(18,0)")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, merged_percent: int = 50, most: int = 2_000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has 2 to ``longest`` words and occurs ``a`` times, ``least`` or more.  Cut in two,
    its parts occur ``l`` and ``r`` times; the score is a million times a * a / (l * r), rounded
    down, at the cut where that is least.  ``n`` counts the words of the language.  A phrase is
    merged into a longer one that holds it and occurs at least ``merged_percent`` as often.
    Equal scores rank by ``a``, then by the phrase.

    A null language is ``und``; null, blank and empty texts have no words.  Repeated rows count
    as often as they stand there.  Texts of any length count whole.  An empty table gives no rows.
    """
    counted = stored(phrase_counts(docs, longest, least, text, lang), "phrase_counts")
    phrases = counted.filter("words > 1").withColumnRenamed("n", "a")

    inner = F.explode(F.array(*(F.struct(F.lit(i).alias("start"), F.lit(k).alias("length")) for k in range(2, longest) for i in range(longest - k + 1))))
    if longest > 2:
        placed = phrases.filter("words > 2").select("lang", "a", "words", F.split("phrase", " ").alias("all"), inner.alias("at")).filter("at.start + at.length <= words and at.length < words")
        covered = placed.groupBy("lang", F.array_join(F.slice("all", F.col("at.start") + 1, F.col("at.length")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
        phrases = phrases.join(covered, ["lang", "phrase"], "left").filter(f"longer is null or longer * 100 < a * {merged_percent}").drop("longer")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    of = lambda part, count: counted.filter("words > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
    weighed = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    weighed = weighed.withColumns({"aa": _exact("a") * _exact("a") * F.lit(1_000_000), "lr": _exact("l") * _exact("r")}).withColumn("score", F.expr("aa div lr"))
    lowest = weighed.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = lowest.select("lang", "phrase", "a", "at.l", "at.r", "at.score").withColumn("rank", rank.cast("long")).filter(F.col("rank") <= most)
    totals = counted.filter("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
