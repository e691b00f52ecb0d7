"""A plain-Python model of the per-node stream rule, for brute-force comparison.

Messages are processed one at a time in arrival order (arrival time, speed before
volume, partition, offset).  Each message pairs with every earlier message of the
other measure for the same node and slot; pairs formed by one message are taken in
order of the earlier message.  A pair is skipped when its slot is not after the node's
last taken slot.  This is the definition the Spark jobs must reproduce.
"""

from __future__ import annotations

import math


TAKEN: list[tuple] = []


def simulate(messages: list[dict], window: int = 12):
    """messages: dicts with measure, node, slot, value, arrival, partition, offset.

    Returns (pairs, taken_features, skipped, state) where pairs lists every formed
    pair, taken_features the emitted feature rows and skipped the skipped pairs.
    The taken pairs themselves (warm-up included) are collected in ``TAKEN``.
    """
    TAKEN.clear()
    rank = {"speed": 0, "volume": 1}
    order = sorted(messages, key=lambda m: (m["arrival"], rank[m["measure"]], m["partition"], m["offset"]))
    seen: dict[tuple, list[dict]] = {}
    last: dict[int, int] = {}
    held: dict[int, list] = {}
    pairs, features, skipped = [], [], []
    for m in order:
        other = "volume" if m["measure"] == "speed" else "speed"
        partners = seen.get((other, m["node"], m["slot"]), [])
        for p in partners:
            s, v = (m, p) if m["measure"] == "speed" else (p, m)
            node, slot = m["node"], m["slot"]
            pairs.append((node, slot, s["value"], v["value"]))
            if node in last and slot <= last[node]:
                skipped.append((node, slot, s["value"], v["value"], "repeat" if slot == last[node] else "late"))
                continue
            TAKEN.append((node, slot, s["value"]))
            h = held.get(node, [])
            if len(h) >= window:
                recent = h[:window]
                mean = None if any(x is None for x in recent) else sum(recent) / window
                features.append((node, slot, s["value"], v["value"], h[0], h[5], mean))
            speed = s["value"]
            held[node] = ([None if speed is None or (isinstance(speed, float) and math.isnan(speed)) else speed] + h)[:window]
            last[node] = slot
        seen.setdefault((m["measure"], m["node"], m["slot"]), []).append(m)
    state = {n: (last[n], held[n]) for n in last}
    return pairs, features, skipped, state
