"""Near-duplicate documents by SimHash, with ring-wise filtering of candidates.

A fingerprint has 64 bits.  Cut them into :data:`SEGMENTS` segments that form a ring.  If two
fingerprints differ in at most :data:`DISTANCE` bits, there is a segment from which on every
chain of consecutive segments keeps within its share of them: ``l`` segments together differ in
no more than ``l * DISTANCE / SEGMENTS`` bits.  The shares of the first :data:`EQUAL` segments
are below one, so these are equal, and fingerprints are joined on them once for each start.
Longer chains rule out most candidates before all bits are compared.

Where many fingerprints agree in the joined segments, comparing them in pairs would grow with
the square of their number.  There each one is listed under itself and under every value that
differs in one of its other bits.  Two fingerprints differ in at most two bits exactly if they
have a value in common, and few can be listed under the same value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sensorcast.llm.common import stored, text_slices
from sensorcast.llm.components import connected_components

#: Fingerprints that differ in so many bits or fewer are linked.
DISTANCE = 2
SEGMENTS = 2 * DISTANCE + 1
#: So many segments at a chain's start have a share below one bit.
EQUAL = 2
#: Above this number of fingerprints, listing their neighbours costs less than comparing pairs.
PAIRED = 64
_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _chain(start: int, length: int) -> int:
    """The bits of ``length`` segments from segment ``start`` on, around the ring."""
    cuts = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
    return sum((1 << cuts[s % SEGMENTS + 1]) - (1 << cuts[s % SEGMENTS]) for s in range(start, start + length))


def text_fingerprint(text: bytes | None, width: int) -> int:
    """The SimHash of a UTF-8 text over its sequences of ``width`` words, repeats included.

    A to Z count as lower case.  A text with fewer words has its whole sequence as the only
    one; a text that is null or has no words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    total = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, _SEED) for g in grams), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, width: int = 5) -> Column:
    """:func:`text_fingerprint` of a text column, as a signed long."""

    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [_signed(text_fingerprint(t, width)) for part in text_slices(texts) for t in part.cast(pa.binary()).to_pylist()]
        return pa.array(found, pa.int64())

    return fingerprints(text)


def _bits(a: str, b: str, mask: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(F.lit(_signed(mask))))


def _within_shares(start: Column) -> Column:
    """Whether all chains from ``start`` on, the whole ring included, keep within their share."""
    by_start = None
    for s in range(SEGMENTS):
        within = F.lit(True)
        for length in range(EQUAL + 1, SEGMENTS + 1):
            within = within & (_bits("a", "b", _chain(s, length)) <= length * DISTANCE // SEGMENTS)
        by_start = F.when(start == s, within) if by_start is None else by_start.when(start == s, within)
    return by_start


def close_fingerprints(marks: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints with at most :data:`DISTANCE` differing bits.

    ``marks`` is a table of one long column without repeats.  Every link is a close pair; a
    close pair without a link of its own is joined by two links.
    """
    (mark,) = marks.columns
    starts = F.array(*(F.struct(F.lit(s).alias("start"), F.col(mark).bitwiseAND(F.lit(_signed(_chain(s, EQUAL)))).alias("equal")) for s in range(SEGMENTS)))
    listed = marks.select(F.col(mark).alias("a"), F.inline(starts))
    sizes = listed.groupBy("start", "equal").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(listed.join(sizes, ["start", "equal"]), "shared_segments")

    few = shared.filter(F.col("size") <= PAIRED).drop("size")
    pairs = few.join(few.withColumnRenamed("a", "b"), ["start", "equal"]).filter("a < b").filter(_within_shares(F.col("start"))).select("a", "b")

    flips = F.array(*(F.array(F.lit(0), *(F.lit(_signed(1 << i)) for i in range(64) if not _chain(s, EQUAL) >> i & 1)) for s in range(SEGMENTS)))
    values = shared.filter(F.col("size") > PAIRED).select("start", "a", F.explode(F.get(flips, F.col("start"))).alias("flip"))
    # At most 64 fingerprints are one bit away from a value, so the sets stay small.
    met = values.groupBy("start", F.col("a").bitwiseXOR(F.col("flip")).alias("value")).agg(F.collect_set("a").alias("met")).filter("size(met) > 1")
    neighbours = met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).filter("a < b")
    return pairs.union(neighbours).distinct()


def similar_fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5) -> DataFrame:
    """key, fingerprint (signed long) and component_id for every row of ``docs``.

    Documents are linked where their fingerprints differ in at most :data:`DISTANCE` bits;
    component_id is the least key that links lead to.  Texts that are null or have no words
    have the fingerprint 0, which is linked like any other.  Texts of any length count whole.
    Rows that repeat a key or a text each give a row.  Rows with a null key take part; a group
    without any other key has a null component.  An empty table gives no rows.
    """
    marked = stored(docs.select(F.col(key).cast("long").alias("key"), simhash(F.col(text), width).alias("mark")), "fingerprints")
    firsts = stored(marked.groupBy("mark").agg(F.min("key").alias("first")), "distinct_fingerprints")
    groups = connected_components(close_fingerprints(firsts.select("mark")))
    grouped = firsts.join(groups, F.col("mark") == F.col("node"), "left").select("mark", "first", F.coalesce("component", "mark").alias("group"))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    of_mark = grouped.join(least, "group").select("mark", "component_id")
    return marked.join(of_mark, "mark").select(F.col("key").alias(key), F.col("mark").alias("fingerprint"), "component_id")
