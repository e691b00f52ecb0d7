"""Per-node feature state for the stream: the last taken slot and recent speeds.

:class:`NodeFeatures` gives the same rows however messages are cut into micro-batches: it
holds them back until both topics have passed their arrival time, then takes them one by one.

:func:`node_state_function` works on paired readings batch by batch instead: it takes the
pairs of each micro-batch in slot order and skips none, so its rows depend on the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor

from sensorcast.spec import DEFAULT_SPEC, FeatureSpec

STATE_OUTPUT = (
    "node_id long, slot long, speed double, volume double, "
    "lag1_speed double, lag6_speed double, rolling_mean_1h_speed double"
)
STATE_SCHEMA = "speeds array<double>"
#: The node of rows that only tell how far the topics are complete.
NO_NODE = -1
_PAIRS_AT_ONCE = 1 << 17
#: A message as the state keeps it: arrival time, measure, partition, offset, slot and reading.
MESSAGE = np.dtype([("a_us", "<i8"), ("rank", "<i4"), ("a_part", "<i4"), ("a_off", "<i8"), ("slot", "<i8"), ("reading", "<f8")])
_OUTPUT_COLUMNS = ["node_id", "slot", "speed", "volume", "lag1_speed", "lag6_speed", "rolling_mean_1h_speed"]


def _known(value: float | None) -> float | None:
    """The value, None for NaN."""
    return None if value is None or value != value else float(value)


def _exact_sum(parts: list[np.ndarray]) -> np.ndarray:
    """The sum of arrays, rounded as ``sum`` rounds single floats: what each step loses is added last."""
    total, lost = np.zeros(len(parts[0])), np.zeros(len(parts[0]))
    with np.errstate(invalid="ignore"):
        for part in parts:
            now = total + part
            lost += np.where(np.abs(total) >= np.abs(part), (total - now) + part, (part - now) + total)
            total = now
        return np.where(np.isfinite(lost), total + lost, total)


def _features(node: int, slots: np.ndarray, speeds: np.ndarray, volumes: np.ndarray, held: np.ndarray, spec: FeatureSpec) -> tuple[pd.DataFrame, np.ndarray]:
    """The features of a node's readings, as far as enough speeds come before them, and the speeds
    held after them.  ``held`` are those from before, oldest first; NaN stands for null."""
    speed = np.concatenate([held, speeds])
    first = min(max(spec.window, len(held)), len(speed))
    rows = slice(first - len(held), None)
    before = lambda lag: speed[first - lag : len(speed) - lag] if first < len(speed) else speed[:0]
    mean = _exact_sum([before(lag) for lag in range(1, spec.window + 1)]) / spec.window
    columns = (node, slots[rows], speeds[rows], volumes[rows], before(spec.short_lag), before(spec.long_lag), mean)
    return pd.DataFrame(dict(zip(_OUTPUT_COLUMNS, columns, strict=True))), speed[-spec.window :]


def _as_held(speeds: list | None) -> np.ndarray:
    """Stored speeds, newest first, as :func:`_features` takes them."""
    return np.array([np.nan if v is None else v for v in speeds or []], "float64")[::-1]


def node_state_function(spec: FeatureSpec = DEFAULT_SPEC):
    """The function for ``groupBy("node_id").applyInPandasWithState`` over paired readings.

    A node's pairs of a micro-batch are kept as three arrays of numbers, and their features go
    out a part at a time, so a sensor that repeats its messages very often needs little memory.
    """

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        parts = [[b[c].to_numpy(t) for c, t in (("slot", "int64"), ("speed", "float64"), ("volume", "float64"))] for b in batches]
        slots, speeds, volumes = (np.concatenate([p[i] for p in parts]) for i in range(3))
        del parts
        order = np.argsort(slots, kind="stable")
        held = _as_held(state.get[0] if state.exists else None)
        for start in range(0, len(order), _PAIRS_AT_ONCE):
            now = order[start : start + _PAIRS_AT_ONCE]
            rows, held = _features(key[0], slots[now], speeds[now], volumes[now], held, spec)
            if len(rows):
                yield rows
        state.update(([_known(v) for v in held[::-1].tolist()],))

    return step


class NodeFeatures(StatefulProcessor):
    """Features of one node from its single speed and volume messages.

    Messages wait in the state until the watermark on arrival times has passed them: then no
    earlier one can come.  They are taken in arrival order (arrival time, speed before volume,
    partition, offset).  The first message of each measure for a slot counts.  Once both are
    there, the slot is taken, unless the node has taken it or a later one before: a feature row
    goes out if the node holds ``spec.window`` speeds, and the slot's speed joins them.

    The state has separate entries for the recent speeds, each micro-batch's waiting messages
    and each slot that lacks one measure, and a micro-batch writes only those that change.  A slot is
    forgotten when a later one is taken or, with ``keep_unpaired``, so many seconds after its
    first message; without it, a node that sends one measure only keeps a slot for each.
    """

    def __init__(self, spec: FeatureSpec = DEFAULT_SPEC, keep_unpaired: int | None = None) -> None:
        self.spec = spec
        self.keep_us = None if keep_unpaired is None else keep_unpaired * 1_000_000

    def init(self, handle) -> None:
        self.handle = handle
        self.held = handle.getValueState("held", "last_slot long, speeds array<double>")
        self.waiting = handle.getListState("waiting", "messages binary")
        self.unpaired = handle.getMapState("unpaired", "slot long", "rank int, reading double, a_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] != NO_NODE:
            new = b"".join(messages for part in rows for messages in part["messages"])
            self.waiting.appendValue((new,))
            self._wake_after(np.frombuffer(new, MESSAGE)["a_us"].min())
        yield from ()

    def _wake_after(self, arrival_us: int) -> None:
        self.handle.registerTimer(-(-int(arrival_us) // 1000))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = np.frombuffer(b"".join(part[0] for part in self.waiting.get()), MESSAGE)
        waiting = waiting[np.lexsort([waiting[c] for c in ("a_off", "a_part", "rank", "a_us")])]
        n_ready = int(np.searchsorted(waiting["a_us"], passed, "right"))
        if not n_ready:
            return
        later = waiting[n_ready:]
        if len(later):
            self.waiting.put([(later.tobytes(),)])
            self._wake_after(later["a_us"][0])
        else:
            self.waiting.clear()
        rows = self._take(key[0], waiting[:n_ready], passed)
        if len(rows):
            yield rows

    def _take(self, node: int, messages: np.ndarray, passed: int) -> pd.DataFrame:
        """The feature rows of messages in arrival order, whose effect the state then has.

        The first messages of both measures for a slot make its pair, at the place of the later one.
        It is taken if its slot is later than those of all pairs before it.
        """
        last_slot, speeds = self.held.get() or (None, None)
        stored = {slot[0]: tuple(first) for slot, first in self.unpaired.iterator()}
        if stored:
            kept = np.zeros(len(stored), MESSAGE)
            kept["slot"] = list(stored)
            for name, values in zip(("rank", "reading", "a_us"), zip(*stored.values(), strict=True), strict=True):
                kept[name] = np.array(values, MESSAGE[name])
            messages = np.concatenate([kept, messages])
        if last_slot is not None:
            messages = messages[messages["slot"] > last_slot]
        slot, rank = messages["slot"], messages["rank"]
        order = np.lexsort([rank, slot])
        first = order[(np.diff(slot[order], prepend=0) != 0) | (np.diff(rank[order], prepend=-1) != 0)]
        both = np.flatnonzero(np.diff(slot[first]) == 0)
        speed, volume = first[both], first[both + 1]
        by_time = np.argsort(np.maximum(speed, volume))
        speed, volume = speed[by_time], volume[by_time]
        newest = np.maximum.accumulate(slot[speed])
        taken = np.diff(newest, prepend=newest[:1] - 1) > 0
        speed, volume = speed[taken], volume[taken]
        reading = messages["reading"]
        rows, held = _features(node, slot[speed], reading[speed], reading[volume], _as_held(speeds), self.spec)
        if len(speed):
            last_slot = int(slot[speed[-1]])
            self.held.update((last_slot, [_known(v) for v in held[::-1].tolist()]))
            first = first[slot[first] > last_slot]
        if self.keep_us is not None:
            first = first[messages["a_us"][first] > passed - self.keep_us]
        wanted = {m["slot"].item(): m for m in messages[first]}
        for at, m in wanted.items():
            if at not in stored:
                self.unpaired.updateValue((at,), (m["rank"].item(), _known(m["reading"].item()), m["a_us"].item()))
        for at in stored.keys() - wanted.keys():
            self.unpaired.removeKey((at,))
        return rows

    def close(self) -> None:
        pass
