"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from sensorcast.llm import fingerprints

SCHEMA = "doc_id long, text string, mark string, component string"


def plain_fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(marks: list[int]) -> dict[int, int]:
    """The least mark that links of all close pairs lead to, for each mark."""
    least = {}
    for first in sorted(marks):
        todo = [] if first in least else [first]
        while todo:
            a = todo.pop()
            if a not in least:
                least[a] = first
                todo += [b for b in marks if b not in least and (a ^ b).bit_count() <= 2]
    return least


def test_groups_of_fingerprints_equal_brute_force(spark):
    """Made-up fingerprints: loose ones, chains of flipped bits and one crowd that agrees in most bits."""
    rng = random.Random(5)
    marks = {rng.getrandbits(64) for _ in range(200)}
    for start in list(marks)[:40]:
        for _ in range(6):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            marks.add(start)
    crowd = rng.getrandbits(64)
    marks |= {crowd ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 5))) for _ in range(500)}
    signed = {m - (1 << 64) if m >> 63 else m: m for m in marks}
    links = fingerprints.close_fingerprints(spark.createDataFrame([(m,) for m in signed], "mark long")).collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 2 for r in links)
    groups = plain_groups(list(marks))
    united = {m: m for m in marks}
    for _ in range(100):
        for r in links:
            a, b = signed[r.a], signed[r.b]
            united[a] = united[b] = min(united[a], united[b])
    assert united == groups
    # The crowd isn't compared in pairs.
    assert len(links) < 40 * len(marks)


def test_similar_documents(spark):
    rng = random.Random(6)
    base = [" ".join("".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(300)) for _ in range(20)]
    texts = [*base, base[0].upper().replace("É", "é"), base[1].replace(" ", "\t\n"), base[2] + " end", None, "", " \n", "one", "one two", "ONE two", base[3] * 300]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in fingerprints.similar_fingerprint_groups(docs, width=3).collect()}
    marks = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == marks
    groups = plain_groups(list(set(marks.values())))
    assert {i: r.component_id for i, r in found.items()} == {i: min(j for j in marks if groups[marks[j]] == groups[m]) for i, m in marks.items()}
    assert found[20].component_id == 0 and found[21].component_id == 1 and found[24].component_id == 23


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "", ""), (1, "a b c", "", ""), (None, "a b c", "", ""), (None, "d e f", "", "")], SCHEMA)
    found = fingerprints.similar_fingerprint_groups(docs, width=3).groupBy("doc_id", "component_id").agg(F.count(F.lit(1)).alias("n"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 2), (None, 1, 1), (None, None, 1)}
    assert fingerprints.similar_fingerprint_groups(docs.limit(0)).count() == 0
