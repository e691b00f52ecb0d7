"""Mined phrases against counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sensorcast.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def plain_phrases(rows, longest, least, percent, most):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= least]
        longer = Counter()
        for p in found:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], f[p])
        ranked = []
        for p in found:
            a = f[p]
            if longer[p] * 100 >= a * percent:
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most]):
            out.append((lang, i + 1, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with set phrases, pieces of every length and odd rows."""
    rng = random.Random(9)
    words = ["Ab", "c", "é", "É", "\U0001f600", "￮", "north", "sea", "of", "the", "a#b", " "] + [f"w{i}" for i in range(60)]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words[: rng.choice([6, 72])]) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", " of the "]) for _ in range(rng.randint(1, 90)))
        rows.append((text + rng.choice(["", " north sea oil", " hot " + rng.choice(words)]), rng.choice(["en", "de", None])))
    return rows + [rows[0], rows[0], (None, "en"), ("", "fr"), (" .\n", None), ("x y " * 30_000, "long"), ("only", "one")]


@pytest.mark.parametrize(("longest", "heavy", "most"), [(3, 1024, 2000), (3, 5, 7), (2, 1024, 2000), (4, 30, 2000)])
def test_phrases_equal_brute_force(spark, texts, monkeypatch, longest, heavy, most):
    monkeypatch.setattr(phrases, "_HEAVY", heavy)
    monkeypatch.setattr(phrases, "_LEAST_PARTS", 5)
    docs = spark.createDataFrame([(i, t, lang, "", "") for i, (t, lang) in enumerate(texts)], SCHEMA).repartition(6)
    found = phrases.mine_phrases(docs, longest=longest, most=most).collect()
    assert sorted(map(tuple, found)) == plain_phrases(texts, longest, 10, 50, most)
    assert len(found) > 10


def test_no_phrases_without_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
