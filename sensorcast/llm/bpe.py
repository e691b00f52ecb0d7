"""Byte-pair encoding by a depth-first walk over the trie of a batch's distinct words.

The last token of every prefix decides its whole encoding: before that token stands the
encoding of the shorter prefix.  So each trie node holds one token, found from the tokens
that end there by testing which one the merge rules leave standing next to the node where
it starts.  Words with a common prefix share these nodes, and each is worked out once.

The words are visited in sorted order, which is the trie's depth-first order; the path
from the root to the current node is all that is held.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from sensorcast.llm.common import text_slices
from sensorcast.llm.tokens import ChunkIds, id_lists, read_tokenizer

#: Pairs of tokens whose test is remembered.
KEPT_PAIRS = 500_000
#: Texts whose tokens are joined together; bounds the memory of decoding.
DECODED_AT_ONCE = 500
#: Stands for the end of a word; no tokenizer text holds it.
WORD_END = "\n"


class TrieEncoder:
    """Encodes lists of chunks by the rules of a tokenizer file with word ends."""

    def __init__(self, content: str):
        rules = json.loads(content)
        model, end = rules["model"], rules["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        self.library = Tokenizer.from_str(content)
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # For ASCII and accented Latin letters the tokenizer's split pattern comes down to these classes.
        self.latin = re.compile(r"[!-~À-ÖØ-öø-ɏ]+")
        self.latin_pattern = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zÀ-ÖØ-öø-ɏ]+|[0-9]|[^a-z0-9À-ÖØ-öø-ɏ]+")
        # These letters as the tokenizer writes their bytes.
        self.letter_bytes = {c: self.library.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(ord("À"), ord("ɏ") + 1)}
        self.rank: dict[tuple[int, int], int] = {}
        self.made_by: dict[int, tuple[int, int, int]] = {}
        for r, (a, b) in enumerate(model["merges"]):
            self.rank[ids[a], ids[b]] = r
            self.made_by[ids[a + b]] = (ids[a], ids[b], r)
        self.fits: dict[tuple[int, int], bool] = {}
        self.length, ending = {}, {}
        for token, i in ids.items():
            if i not in self.made_by or self._stands(*self.made_by[i]):
                text = token.removesuffix(end) + WORD_END if token.endswith(end) and token != end else token
                self.length[i] = len(text)
                ending[text] = i
        self._build_automaton(ending)

    def _build_automaton(self, tokens: dict[str, int]) -> None:
        """Nodes for the beginnings of all tokens.  ``steps`` leads on by a character,
        ``shorter`` to the longest other beginning that ends alike, and ``ending`` holds
        the tokens that end at a node, longest first."""
        nodes = {"": 0}
        self.steps: list[dict[str, int]] = [{}]
        for text in tokens:
            at = 0
            for n, c in enumerate(text, 1):
                after = self.steps[at].get(c)
                if after is None:
                    after = self.steps[at][c] = nodes[text[:n]] = len(self.steps)
                    self.steps.append({})
                at = after
        self.shorter = [0] * len(nodes)
        self.ending: list[tuple[int, ...]] = [()] * len(nodes)
        for text in sorted(nodes, key=len)[1:]:
            node = nodes[text]
            self.shorter[node] = next(nodes[text[i:]] for i in range(1, len(text) + 1) if text[i:] in nodes)
            own = (tokens[text],) if text in tokens else ()
            self.ending[node] = own + self.ending[self.shorter[node]]

    def _step(self, node: int, c: str) -> int:
        """The node of the longest beginning that ends with ``c`` after ``node``; kept for
        the next time."""
        after = self.steps[node].get(c)
        if after is None:
            after = self._step(self.shorter[node], c) if node else 0
            if node:
                self.steps[node][c] = after
        return after

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stand at one edge of the token while it is built, last first,
        each with the rank of the merge that ends it.  Keeping them for all tokens would take
        more memory than the rest of the rules."""
        edge, until = [(token, float("inf"))], 0.0
        while token in self.made_by:
            until, token = self.made_by[token][2], self.made_by[token][side]
            edge.append((token, until))
        return edge

    def _meets(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether a merge joins symbols of ``a`` and ``b`` before both are complete.

        Of merges with one rank the leftmost comes first, hence the two comparisons.
        """
        left = self._edge(b, 0)
        for x, x_until in self._edge(a, 1):
            for y, y_until in left:
                r = self.rank.get((x, y))
                if r is not None and r < before and r < x_until and r <= y_until:
                    return True
        return False

    def _stands(self, a: int, b: int, rank: int) -> bool:
        """Whether the merge of ``a`` and ``b`` ever happens in the token's own text."""
        return not self._meets(a, b, rank)

    def _last_token(self, node: int, end: int, path: list[int]) -> int:
        """The token that ends the encoding of the first ``end`` characters."""
        for token in self.ending[node]:
            start = end - self.length[token]
            if not start:
                return token
            pair = (path[start - 1], token)
            fits = self.fits.get(pair)
            if fits is None:
                if len(self.fits) >= KEPT_PAIRS:
                    self.fits.clear()
                fits = self.fits[pair] = not self._meets(*pair)
            if fits:
                return token
        raise ValueError("a character is missing from the vocabulary")

    def words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of distinct words, as bytes."""
        out, nodes, path, before = {}, [0], [], ""
        length, steps = self.length, self.steps
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del path[shared:], nodes[shared + 1 :]
            node = nodes[shared]
            for c in word[shared:]:
                after = steps[node].get(c)
                node = self._step(node, c) if after is None else after
                nodes.append(node)
                path.append(self._last_token(node, len(nodes) - 1, path))
            at = len(word) + 1
            token = self._last_token(self._step(node, WORD_END), at, path)
            tokens = [token]
            while at := at - length[token]:
                token = path[at - 1]
                tokens.append(token)
            tokens.reverse()
            out[word] = array("i", tokens).tobytes()
            before = word
        return out

    def pieces(self, chunk: str) -> list[str | int]:
        """The words that the tokenizer's rules make of a chunk; special tokens as ids."""
        low = chunk.lower()
        if self.latin.fullmatch(low) and "<|" not in low:
            found = [low] if low.isalpha() else self.latin_pattern.findall(low)
            return found if low.isascii() else [word.translate(self.letter_bytes) for word in found]
        out: list[str | int] = []
        for part in self.special_pattern.split(chunk) if self.special_pattern else [chunk]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                out += [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return out

    def __call__(self, chunks: list[str]) -> list[bytes]:
        split = [self.pieces(c) for c in chunks]
        known = self.words({p for pieces in split for p in pieces if isinstance(p, str)})
        return [b"".join(known[p] if isinstance(p, str) else np.array([p], "<i4").tobytes() for p in pieces) for pieces in split]


@functools.cache
def _worker_encoder(content: str) -> ChunkIds:
    return ChunkIds(TrieEncoder(content))


@functools.cache
def _small_encoder(content: str) -> ChunkIds:
    """Takes less memory and more time, for tasks that other work shares the executors with."""
    return ChunkIds(TrieEncoder(content), kept=200_000, at_once=500)


@functools.cache
def _token_texts(content: str) -> pa.Array:
    names = {i: t for t, i in json.loads(content)["model"]["vocab"].items()} | {t["id"]: t["content"] for t in json.loads(content)["added_tokens"]}
    return pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())


def _encoded(texts: pa.Array, content: str) -> pa.ListArray:
    return id_lists(*_worker_encoder(content).of(texts))


def _forget(content: str) -> None:
    """Free what was kept for a task's texts; Spark uses the worker again for other work."""
    encoder = _small_encoder(content)
    encoder.known = {"": b""}
    encoder.encode.fits.clear()
    pa.default_memory_pool().release_unused()


def _joined(lists: pa.Array, content: str) -> pa.Array:
    lists = pc.fill_null(lists, pa.scalar([], lists.type)) if lists.null_count else lists
    texts = _token_texts(content)
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(lists).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    known = np.where((ids >= 0) & (ids < len(texts)), ids, 0)
    words = texts.take(pa.array(known.astype(np.int32)))
    if (known != ids).any():
        words = pc.if_else(pa.array(known == ids), words, "")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), words), " ")


def _decoded(lists: pa.Array, content: str) -> pa.Array:
    return pa.concat_arrays([_joined(lists.slice(i, DECODED_AT_ONCE), content) for i in range(0, max(1, len(lists)), DECODED_AT_ONCE)])


def bpe_encode(text: Column | str, tokenizer: str | None = None) -> Column:
    """The ids of a text as an array; null and empty texts give an empty one.

    The same text always has the same ids; the function is declared non-deterministic only
    so that Spark works it out once where several columns use it.
    ``tokenizer`` is the path of the tokenizer file (see :func:`read_tokenizer`).
    """
    content = read_tokenizer(tokenizer)

    @F.arrow_udf(ArrayType(IntegerType(), False))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if not len(texts):
                yield id_lists(*_small_encoder(content).of(texts))
            for some in text_slices(texts, 1 << 20):
                yield id_lists(*_small_encoder(content).of(some))
        _forget(content)

    return encode.asNondeterministic()(text)


def bpe_decode(ids: Column | str, tokenizer: str | None = None) -> Column:
    """The tokens of an array of ids, joined by one space, as the tokenizer's file has no
    decoder of its own; null gives an empty text, and so do ids outside the vocabulary."""
    content = read_tokenizer(tokenizer)

    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        return _decoded(lists, content)

    return decode(ids)


def bpe_round_trip(text: Column | str, tokenizer: str | None = None) -> Column:
    """A struct of ids, as :func:`bpe_encode` gives them, and decoded, their text by
    :func:`bpe_decode`.  One Python worker does both, so ids are not sent to a second one."""
    content = read_tokenizer(tokenizer)

    @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType(), False)), StructField("decoded", StringType())]))
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, content)
        return pa.StructArray.from_arrays([ids, _decoded(ids, content)], ["ids", "decoded"])

    return round_trip.asNondeterministic()(text)
