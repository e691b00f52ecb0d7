"""Token ids of a corpus in binary files, in key order.

A file holds coded blocks of ids (see :mod:`sensorcast.llm.idcoder`), then a table of its
documents, then a footer that says where the table lies.  Files follow each other in key
order, and a document may span blocks.

    blocks | zlib(keys int64, nulls uint8, counts int64) | documents, table start, table CRC-32, magic
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorcast.llm import idcoder
from sensorcast.llm.common import stored
from sensorcast.llm.files import new_file, open_file
from sensorcast.llm.tokens import ChunkIds, read_tokenizer
from sensorcast.session import run_folder

FOOTER = struct.Struct("<QQI4s")
MAGIC = b"TOK1"
#: Ids that are coded together.
GROUP = idcoder.BLOCK * idcoder.LANES


@functools.cache
def _worker_ids(content: str) -> ChunkIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return ChunkIds(lambda chunks: (np.array(e.ids, "<i4").tobytes() for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)))


def with_end(offsets: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts and ids with ``end_id`` after each document."""
    return np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)


class _Writer:
    def __init__(self, stream):
        self.stream, self.at, self.held, self.waiting = stream, 0, 0, []
        self.keys, self.counts = [], []

    def add(self, keys: pa.Array, counts: np.ndarray, ids: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= GROUP:
            self._code(self.held - self.held % idcoder.BLOCK)

    def _code(self, n: int) -> None:
        ids = np.concatenate(self.waiting or [np.zeros(0, np.int32)])
        for i in range(0, n, GROUP):
            for block in idcoder.encode_blocks(ids[i : min(i + GROUP, n)]):
                self.at += self.stream.write(block)
        self.waiting, self.held = [ids[n:].copy()], len(ids) - n

    def close(self) -> tuple[int, int]:
        self._code(self.held)
        keys = pa.chunked_array(self.keys, pa.int64())
        counts = np.concatenate(self.counts)
        table = keys.fill_null(0).to_numpy().tobytes() + keys.is_null().to_numpy().astype(np.uint8).tobytes() + counts.astype("<i8").tobytes()
        packed = zlib.compress(table)
        self.stream.write(packed)
        self.stream.write(FOOTER.pack(len(counts), self.at, zlib.crc32(packed), MAGIC))
        return len(counts), int(counts.sum())


def write_token_files(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Encode every text, add ``end_id`` and write the ids in ascending key order.

    ``key`` is an integer column; null keys come first, equal keys by a hash of their text.
    Null texts have the end id alone.  Files go to ``folder``, by default a new one on the
    shared storage.  Returns a row per file: file, nth, documents, ids and start, the ids
    in all files before it.
    """
    spark, content = docs.sparkSession, read_tokenizer(tokenizer)
    folder = folder or run_folder(spark, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        with new_file(folder, ".tok") as (uri, stream):
            writer, batch = _Writer(stream), first
            while batch is not None:
                for i in range(0, batch.num_rows, 2_000):
                    part = batch.slice(i, 2_000)
                    writer.add(part.column(0), *with_end(*_worker_ids(content).of(part.column(1)), end_id))
                batch = next(batches, None)
            documents, ids = writer.close()
        yield pa.RecordBatch.from_pydict({"file": [uri], "nth": pa.array([TaskContext.get().partitionId()], pa.int32()), "documents": [documents], "ids": [ids]})

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
    files = stored(ordered.mapInArrow(write, "file string, nth int, documents long, ids long"), "token_file_list")
    before = Window.partitionBy().orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _documents(uri: str) -> Iterator[tuple[list, list[int], list[bytes]]]:
    """Keys, counts and ids (little-endian 32-bit) of a file's documents, some at a time."""
    with open_file(uri) as f:
        size = f.size()
        f.seek(size - FOOTER.size)
        documents, blocks_end, crc, magic = FOOTER.unpack(f.read(FOOTER.size))
        f.seek(blocks_end)
        packed = f.read(size - FOOTER.size - blocks_end)
        if magic != MAGIC or zlib.crc32(packed) != crc:
            raise ValueError(f"{uri} is damaged")
        table = zlib.decompress(packed)
        keys = np.frombuffer(table, "<i8", documents).tolist()
        nulls = np.frombuffer(table, np.uint8, documents, 8 * documents)
        ends = np.cumsum(np.frombuffer(table, "<i8", documents, 9 * documents))
        for k in np.flatnonzero(nulls):
            keys[k] = None
        f.seek(0)
        at, rest, done, first = 0, b"", 0, 0
        while done < documents:
            group = []
            while at < blocks_end and len(group) < idcoder.LANES:
                header = f.read(idcoder.HEADER.size)
                group.append(header + f.read(2 * idcoder.HEADER.unpack(header)[1]))
                at += len(group[-1])
            rest += idcoder.decode_blocks(b"".join(group)).tobytes()
            upto = int(np.searchsorted(ends, first + len(rest) // 4, side="right"))
            if upto == done and at >= blocks_end:
                raise ValueError(f"{uri} ends early")
            cuts = [0] + [4 * (int(e) - first) for e in ends[done:upto]]
            yield keys[done:upto], [(b - a) // 4 for a, b in zip(cuts, cuts[1:], strict=False)], [rest[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            rest, first, done = rest[cuts[-1] :], first + cuts[-1] // 4, upto


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents in the files that :func:`write_token_files` lists: key, start (ids of
    all documents before it), n_tokens and ids, as little-endian unsigned 32-bit integers."""
    schema = "key long, start long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for keys, counts, ids in _documents(row["file"]):
                    for i in range(0, len(keys), 2_000):
                        some = np.array(counts[i : i + 2_000], np.int64)
                        starts = start + np.cumsum(some) - some
                        start += int(some.sum())
                        yield pa.RecordBatch.from_arrays([pa.array(keys[i : i + 2_000], pa.int64()), pa.array(starts, pa.int64()), pa.array(some), pa.array(ids[i : i + 2_000], pa.binary())], ["key", "start", "n_tokens", "ids"])

    one_each = files.select("file", "start").coalesce(1).repartition(max(1, files.count()))
    return one_each.mapInArrow(read, schema).withColumnRenamed("key", key)
