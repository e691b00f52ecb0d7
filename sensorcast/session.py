"""Where the library keeps what it writes: under the session's checkpoint folder.

On a cluster that folder is shared storage named by ``spark.checkpoint.dir``;
every run takes a fresh sub-folder, so runs never clear each other's output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows looks each key up before it is written.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # A micro-batch saves its changes, not the whole state.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error if none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) before running jobs that write")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of ``name``."""
    return f"{checkpoint_root(spark)}/sensorcast/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, so that several uses work it out once."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rocksdb_state(spark: SparkSession | None) -> Iterator[None]:
    """Streams that start within keep their state in RocksDB, which state with several
    variables per key needs.  A stream keeps the setting it started with."""
    if spark is None:
        yield
        return
    before = {name: spark.conf.get(name, None) for name in _ROCKSDB}
    for name, value in _ROCKSDB.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
