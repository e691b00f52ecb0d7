"""Compress token ids with an adaptive context-mixing range coder.

Ids are coded in blocks that start from nothing, each with a CRC-32.  Three orders predict
the next id: the id that last followed the same two ids (order 2), the one that last
followed the same id (order 1), and the magnitude of the ids so far (order 0; tokenizers
number frequent tokens low).  How often each was right, given which of them agree, sets
its share of the range coder's interval.

Many blocks are coded side by side, one array element per block, so each step of the
sequential coder works on hundreds of ids at once.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
#: Blocks that are coded side by side; bounds the memory of the prediction tables.
LANES = 2048
HEADER = struct.Struct("<III")  # ids, 16-bit words, CRC-32 of the ids as 32-bit integers

_SLOTS_1, _SLOTS_2 = 2048, 4096
_ORDER_2, _ORDER_1, _SIZES = 0, 1, 2  # symbols: predicted by order 2, by order 1, else 2 + bits of the id
_LARGE = 17  # ids of 17 to 31 bits share a symbol
_SYMBOLS = _SIZES + _LARGE + 1
_GAIN = 12
_TOP, _LEAST = np.uint64(48), np.uint64(1 << 32)
_U = np.uint64


class _Model:
    """What both sides know before each id, for a number of blocks."""

    def __init__(self, lanes: int):
        self.last_1 = np.zeros((lanes, _SLOTS_1), np.uint32)  # ids plus 1; 0: nothing yet
        self.last_2 = np.zeros((lanes, _SLOTS_2), np.uint32)
        self.counts = np.ones((_SYMBOLS, lanes * 4), np.int32)
        self.before = np.zeros((2, lanes), np.int64)
        self.base = np.arange(lanes)

    def predict(self, n: int) -> tuple[np.ndarray, ...]:
        """For the first n blocks: both predictions and the row of counts that holds."""
        one, two = self.before[0, :n], self.before[1, :n]
        base = self.base[:n]
        self.at_1 = base * _SLOTS_1 + ((one * 40503) >> 4) % _SLOTS_1
        self.at_2 = base * _SLOTS_2 + ((one * 40503 + two * 30011) >> 3) % _SLOTS_2
        by_1, by_2 = self.last_1.ravel()[self.at_1], self.last_2.ravel()[self.at_2]
        row = base * 4 + (by_1 > 0) + (by_2 > 0) + ((by_1 == by_2) & (by_1 > 0))
        return by_2, by_1, row

    def learn(self, n: int, ids: np.ndarray, row: np.ndarray, symbol: np.ndarray) -> None:
        self.counts[symbol, row] += _GAIN
        self.last_1.ravel()[self.at_1] = self.last_2.ravel()[self.at_2] = ids + 1
        self.before[1, :n] = self.before[0, :n]
        self.before[0, :n] = ids


def _raw_bits(symbol: np.ndarray) -> np.ndarray:
    """Bits of the id that follow a symbol as they are."""
    return _RAW.take(symbol)


_RAW = np.array([0, 0, 0, *range(_LARGE - 1), 31])
_LEAD = np.array([0, 0, 0, *(1 << b for b in range(_LARGE - 1)), 0])


class _Interval:
    """The range coder's interval for each block: 64-bit low end and width."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, _U), np.full(lanes, ~_U(0))

    def settled(self, n: int):
        """Yields the blocks whose upper 16 bits are settled, until none is left; moves
        their intervals on.  An interval that straddles a boundary for long is cut there."""
        low, width = self.low[:n], self.width[:n]
        at = np.flatnonzero(width < (_U(1) << _TOP))
        while len(at):
            a, w = low[at], width[at]
            same = ((a ^ (a + w)) >> _TOP) == 0
            small = w < _LEAST
            w = np.where(~same & small, (~a + _U(1)) & (_LEAST - _U(1)), w)
            go = same | small
            at, a, w = at[go], a[go], w[go]
            if not len(at):
                return
            yield at, (a >> _TOP)
            low[at], width[at] = a << _U(16), w << _U(16)


def _encode_side_by_side(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """Code words of blocks that are ordered by length, longest first."""
    lanes, longest = len(blocks), len(blocks[0])
    ids = np.zeros((longest, lanes), np.int32)
    for k, b in enumerate(blocks):
        ids[: len(b), k] = b
    sizes = np.array([len(b) for b in blocks])
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    out, used = np.zeros((lanes, 3 * longest + 8), np.uint16), np.zeros(lanes, np.int64)
    model, interval = _Model(lanes), _Interval(lanes)
    for t in range(longest):
        n = active[t]
        now = ids[t, :n].astype(np.int64)
        plain = _SIZES + np.minimum(np.frexp(now.astype(np.float64))[1], _LARGE)
        by_2, by_1, row = model.predict(n)
        symbol = np.where(by_2 == now + 1, _ORDER_2, np.where(by_1 == now + 1, _ORDER_1, plain))
        upto = model.counts.take(row, axis=1).cumsum(axis=0, dtype=np.int32)
        each = model.base[:n]
        high = upto[symbol, each]
        count = model.counts[symbol, row]
        low, width = interval.low[:n], interval.width[:n]
        width //= upto[-1].astype(_U)
        low += width * (high - count).astype(_U)
        width *= count.astype(_U)
        raw = _raw_bits(symbol)
        width >>= raw.astype(_U)
        low += width * (now & ((1 << raw) - 1)).astype(_U)
        for at, word in interval.settled(n):
            out[at, used[at]] = word
            used[at] += 1
        model.learn(n, now, row, symbol)
    for k in range(4):
        out[np.arange(lanes), used] = (interval.low >> _U(48 - 16 * k)) & _U(0xFFFF)
        used += 1
    return [out[k, : used[k]] for k in range(lanes)]


def _decode_side_by_side(words: list[np.ndarray], sizes: np.ndarray) -> list[np.ndarray]:
    lanes, longest = len(words), int(sizes[0])
    coded, used = np.zeros((lanes, max(map(len, words)) + 8), np.uint16), np.full(lanes, 4)
    for k, w in enumerate(words):
        coded[k, : len(w)] = w
    code = np.zeros(lanes, _U)
    for k in range(4):
        code = (code << _U(16)) | coded[:, k]
    ids = np.zeros((longest, lanes), np.int32)
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    model, interval = _Model(lanes), _Interval(lanes)
    for t in range(longest):
        n = active[t]
        by_2, by_1, row = model.predict(n)
        upto = model.counts.take(row, axis=1).cumsum(axis=0, dtype=np.int32)
        low, width = interval.low[:n], interval.width[:n]
        width //= upto[-1].astype(_U)
        place = np.minimum((code[:n] - low) // width, (upto[-1] - 1).astype(_U)).astype(np.int64)
        symbol = (upto <= place).sum(axis=0, dtype=np.int8).astype(np.int64)
        count = model.counts[symbol, row]
        low += width * (upto[symbol, model.base[:n]] - count).astype(_U)
        width *= count.astype(_U)
        raw = _raw_bits(symbol)
        width >>= raw.astype(_U)
        rest = np.minimum((code[:n] - low) // width, ((1 << raw) - 1).astype(_U))
        low += width * rest
        new = rest.astype(np.int64) + _LEAD.take(symbol)
        now = np.where(symbol == _ORDER_2, by_2.astype(np.int64) - 1, np.where(symbol == _ORDER_1, by_1.astype(np.int64) - 1, new))
        for at, _ in interval.settled(n):
            code[at] = (code[at] << _U(16)) | coded[at, np.minimum(used[at], coded.shape[1] - 1)]  # damaged blocks may ask for more
            used[at] += 1
        ids[t, :n] = now
        model.learn(n, now, row, symbol)
    return [ids[: sizes[k], k].astype("<u4") for k in range(lanes)]


def encode_blocks(ids: np.ndarray, block: int = BLOCK) -> list[bytes]:
    """The ids (below 2**31) as independent blocks of at most ``block`` ids, in order."""
    parts = [ids[i : i + block] for i in range(0, len(ids), block)]
    out: list[bytes] = []
    for i in range(0, len(parts), LANES):
        some = parts[i : i + LANES]
        for part, words in zip(some, _encode_side_by_side(some), strict=True):
            out.append(HEADER.pack(len(part), len(words), zlib.crc32(part.astype("<u4").tobytes())) + words.astype("<u2").tobytes())
    return out


def decode_blocks(data: bytes) -> np.ndarray:
    """The ids of blocks that stand one after the other; a damaged block is an error."""
    found, at = [], 0
    while at < len(data):
        n, words, crc = HEADER.unpack_from(data, at)
        at += HEADER.size
        found.append((n, np.frombuffer(data, "<u2", words, at), crc))
        at += 2 * words
    out: list[np.ndarray] = [np.zeros(0, "<u4")] * len(found)
    order = sorted(range(len(found)), key=lambda k: -found[k][0])
    for i in range(0, len(order), LANES):
        some = order[i : i + LANES]
        for k, ids in zip(some, _decode_side_by_side([found[k][1] for k in some], np.array([found[k][0] for k in some])), strict=True):
            if zlib.crc32(ids.tobytes()) != found[k][2]:
                raise ValueError(f"block {k} is damaged")
            out[k] = ids
    return np.concatenate(out) if out else np.zeros(0, "<u4")
