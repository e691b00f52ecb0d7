"""Spelling variants: words that differ by one letter, each with its usual form.

Near words come out of a composition of finite-state machines: the vocabulary's acceptor, a
transducer that inserts, deletes or replaces one letter, and the acceptor again.  An accepted
path spells a word on one side and a near word on the other.

The acceptor is cut by its initial states.  Of two near words, either the first half or the
second half is the same in both, so all words that share a half are accepted from one initial
state, read from there, and the states of one task are minimised together.  Before the edit
both sides are in the same state; after it, they go on only by letters that both accept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import stored, text_slices

#: Letters of words, after A to Z are in lower case.
LETTERS = "a-zÀ-ÿ"
_WORDS_HELD = 1 << 18
_STATES_HELD = 1 << 20


class Acceptor:
    """A minimised acyclic acceptor with one initial state for each set of words."""

    def __init__(self) -> None:
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.known: dict[tuple, int] = {}

    def _state(self, final: bool, moves: dict[str, int]) -> int:
        """The state that accepts the same endings, new if there is none."""
        found = self.known.setdefault((final, *moves.items()), len(self.states))
        if found == len(self.states):
            self.states.append((final, moves))
        return found

    def add(self, words: Iterable[str]) -> int:
        """The initial state that accepts ``words``, given in order."""
        before, open_ = "", [[False, {}]]

        def close(length: int) -> None:
            while len(open_) > length + 1:
                state = self._state(*open_.pop())
                open_[-1][1][before[len(open_) - 1]] = state

        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(before, word, strict=False)) if a != b), min(len(before), len(word)))
            close(same)
            open_ += [[False, {}] for _ in word[same:]]
            open_[-1][0] = True
            before = word
        close(0)
        return self._state(*open_[0])

    def _shared_endings(self, a: int, b: int, without: str = "") -> Iterator[str]:
        """What both states accept, but for endings that start with ``without``."""
        todo = [(a, b, "")]
        while todo:
            a, b, read = todo.pop()
            (a_final, a_moves), (b_final, b_moves) = self.states[a], self.states[b]
            if a_final and b_final:
                yield read
            if len(a_moves) > len(b_moves):
                a_moves, b_moves = b_moves, a_moves
            todo += [(to, b_moves[c], read + c) for c, to in a_moves.items() if c in b_moves and (read or c != without)]

    def near_words(self, initial: int) -> Iterator[tuple[str, str]]:
        """Every two words accepted from ``initial`` that differ by one edit, once, the longer first."""
        todo = [(initial, "")]
        while todo:
            state, read = todo.pop()
            moves = list(self.states[state][1].items())
            for i, (c, to) in enumerate(moves):
                todo.append((to, read + c))
                # The edit is where the words first differ: the shorter doesn't go on with c.
                yield from ((read + c + end, read + end) for end in self._shared_endings(to, state, without=c))
                for d, other in moves[i + 1 :]:
                    yield from ((read + c + end, read + d + end) for end in self._shared_endings(to, other))


def vocabulary(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """word and n: runs of letters, A to Z in lower case, that are ``shortest`` letters long or
    longer and occur ``least`` times or more."""
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def release() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for part in text_slices(batch.column(0)):
                for words in map(runs.findall, pc.ascii_lower(part.drop_null()).to_pylist()):
                    held.update(words)
                    if len(held) >= _WORDS_HELD:
                        yield release()
        yield release()

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def near_pairs(words: DataFrame) -> DataFrame:
    """word, near and near_n for every two rows of ``words`` (word, n) that are one edit apart."""
    length = F.char_length("word")
    # Two near words have the same length or one letter between them; ``size`` is the shorter's.
    sizes = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    half = F.expr("size div 2").cast("int")
    halves = F.array(
        F.struct(F.lit(True).alias("starts"), F.left("word", half).alias("half"), F.expr("substring(word, int(size div 2) + 1)").alias("rest")),
        F.struct(F.lit(False).alias("starts"), F.right("word", F.col("size") - half).alias("half"), F.left("word", length - F.col("size") + half).alias("rest")),
    )
    cut = sizes.select("size", "n", F.inline(halves))
    shared = ["size", "starts", "half"]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor, found = Acceptor(), []

        def release() -> pa.RecordBatch:
            rows = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True) if found else ([], [], []), (pa.string(), pa.string(), pa.int64()), strict=True)]
            found.clear()
            return pa.RecordBatch.from_arrays(rows, ["word", "near", "near_n"])

        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*shared, "rest", "n")), strict=True))
        for (size, starts, half), group in groupby(rows, key=lambda row: row[:3]):
            counts = {row[3]: row[4] for row in group}
            if len(counts) < 2:
                continue
            if len(acceptor.states) > _STATES_HELD:
                acceptor = Acceptor()
            for a, b in acceptor.near_words(acceptor.add(counts)):
                if len(b) + len(half) == size:
                    word, near = (half + a, half + b) if starts else (a + half, b + half)
                    found += [(word, near, counts[b]), (near, word, counts[a])]
                    if len(found) >= _WORDS_HELD:
                        yield release()
        yield release()

    placed = cut.repartition(*shared).sortWithinPartitions(*shared, "rest")
    # Words with a letter repeated in the middle can share both halves.
    return placed.mapInArrow(compose, "word string, near string, near_n long").distinct()


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of the :func:`vocabulary`.

    ``n_near`` counts the words one edit away.  The ``form`` of a word is the most frequent of
    them, ties to the first in code-point order, if it occurs at least ``ratio`` times as often;
    else it is null.  ``root`` is where forms lead in the end, the word itself without a form.

    Null, empty and wordless texts add nothing; repeated rows count as often as they stand
    there; texts and words of any length count whole.  An empty table gives no rows.
    """
    words = stored(vocabulary(docs, text, shortest, least), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    has_form = F.col("best.near_n") >= F.col("n") * ratio
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, F.col("best.near_n")).alias("form_n"),
    )
    judged = stored(judged, "near_words")

    # Each round doubles the steps that a root is away; forms get more frequent, so there are few.
    roots = judged.filter("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        moved = roots.filter("moved").limit(1).count() > 0
        roots = roots.drop("moved")
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
