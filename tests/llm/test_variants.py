"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from sensorcast.llm import variants

SCHEMA = "doc_id long, text string, word string, n string"


def edits(word: str, letters: str) -> set[str]:
    """Every string one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


def plain_variants(texts: list[str | None], shortest: int = 6, least: int = 5, ratio: int = 5) -> set[tuple]:
    lowered = ("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    letters = "".join(sorted({c for w in counts for c in w}))
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_variants_equal_brute_force(spark):
    """Made-up words of few letters, so that many are near, and chains of ever rarer ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(500)]
    words += ["straße", "stra÷e", "aaaaaaa", "aaaaaa", "aaaaaaaa", "Écolier", "écolier", "ecolier"]
    texts = [f"{w.upper() if w.isascii() and i % 3 else w}{rng.choice(' 1,-_')}" for w in words for i in range(rng.choice([1, 5, 6, 30, 160]))]
    chain = "lighthouses"
    for n in (5 * 5**4, 5 * 5**3, 125, 25, 5):
        texts += [f"{chain} "] * n
        chain = chain[:-1]
    rng.shuffle(texts)
    joined = ["".join(texts[i::50]) for i in range(50)] + [None, "", " 12 \n"] + [("x" * 40_000 + " ") + ("x" * 39_999 + "y ")] * 5
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(joined)], SCHEMA).repartition(5)
    found = {tuple(r) for r in variants.spelling_variants(docs).collect()}
    long_ones = {r for r in found if len(r[0]) > 100}
    assert found - long_ones == plain_variants(joined[:50])
    assert {(r[0][-1], r[1], r[4]) for r in long_ones} == {("x", None, 1), ("y", None, 1)}
    assert ("lighthou", "lighthous") == next((r[0], r[1]) for r in found if r[0] == "lighthou")
    assert next(r[2] for r in found if r[0] == "lighthou") == "lighthouses"


def test_variants_of_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "harbour", "", "")] * 25 + [(None, "harbor", "", "")] * 5, SCHEMA)
    assert {tuple(r) for r in variants.spelling_variants(docs).collect()} == {("harbour", None, "harbour", 25, 1, None), ("harbor", "harbour", "harbour", 5, 1, 25)}
    assert variants.spelling_variants(docs.limit(0)).count() == 0


def test_shared_endings_are_one_state():
    acceptor = variants.Acceptor()
    first = acceptor.add(sorted(["baking", "biking", "making"]))
    second = acceptor.add(sorted(["taking", "king"]))
    assert len(acceptor.states) < 12
    assert sorted(acceptor.near_words(first)) == [("baking", "biking"), ("baking", "making")]
    assert not list(acceptor.near_words(second))
