"""The table layout the jobs read: one Parquet table per input under a data folder.

    speed_wide, volume_wide   wide history, one column per node
    node_static               static node attributes, keyless (row n is node n)
    speed_msgs, volume_msgs   keyed JSON message logs, one per measure
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Tables:
    speed_wide: str
    volume_wide: str
    node_static: str
    speed_msgs: str
    volume_msgs: str

    @classmethod
    def under(cls, folder: str) -> "Tables":
        f = folder.rstrip("/")
        return cls(
            speed_wide=f"{f}/speed_wide.parquet",
            volume_wide=f"{f}/volume_wide.parquet",
            node_static=f"{f}/node_static.parquet",
            speed_msgs=f"{f}/speed_msgs.parquet",
            volume_msgs=f"{f}/volume_msgs.parquet",
        )
