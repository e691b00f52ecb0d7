"""Token ids of whole texts from those of their distinct chunks.

A chunk is a run without ASCII white space.  The tokenizers that are used here drop white
space and never join across it, so a text's ids are those of its chunks one after the
other, and a chunk that was seen before costs one look-up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct chunks kept per Python worker; beyond it the memory starts anew, which changes no result.
KEPT_CHUNKS = 400_000
#: Texts whose chunks are looked up together.
TEXTS_AT_ONCE = 2_000


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, to be sent to the executors; by default ``name`` in
    the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        content = f.read()
    steps = json.loads(content)["normalizer"]["normalizers"]
    if not any(s["type"] == "Replace" and s["pattern"] == {"Regex": r"\s+"} for s in steps):
        raise ValueError("only tokenizers that treat all white space alike can be used by chunk")
    return content


class ChunkIds:
    """Ids of texts; ``encode`` gives those of new chunks as little-endian 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], kept: int = KEPT_CHUNKS, at_once: int = TEXTS_AT_ONCE):
        self.encode, self.kept, self.at_once = encode, kept, at_once
        self.known: dict[str, bytes] = {"": b""}

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets (one more than texts) and all ids; a null text has none."""
        found = [self._of(texts.slice(i, self.at_once)) for i in range(0, len(texts), self.at_once)]
        counts = np.concatenate([c for c, _ in found] or [np.zeros(0, np.int64)])
        return np.concatenate([[0], np.cumsum(counts)]), np.concatenate([i for _, i in found] or [np.zeros(0, "<i4")])

    def _of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        chunks = coded.dictionary.to_pylist()
        new = [c for c in chunks if c not in self.known]
        if len(self.known) + len(new) > self.kept:
            self.known = {"": b""}
            new = [c for c in chunks if c]
        self.known.update(zip(new, self.encode(new), strict=True))
        ids = [self.known[c] for c in chunks]
        ends = np.cumsum([0] + [len(i) // 4 for i in ids])
        codes = coded.indices.to_numpy()
        taken = id_lists(ends, np.frombuffer(b"".join(ids), "<i4")).take(coded.indices).flatten().to_numpy()
        so_far = np.concatenate([[0], np.cumsum(np.diff(ends)[codes])])
        last = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        return np.diff(so_far[last]), taken


def id_lists(offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))
