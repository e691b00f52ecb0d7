"""A folder of fitted models that keeps every version beside the one in use."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.operators.ridge import RidgeModel


@dataclass(frozen=True)
class ModelStore:
    """Versions of the horizon models in ``folder``.

    Each version has a folder of its own and is never changed.  Putting one in use appends to a
    log, whose last entry tells the current version, so a job that loads models meanwhile finds
    either the old ones or the new ones, and going back is putting an older version in use.
    """

    spark: SparkSession
    folder: str

    def _path(self, version: str, horizon: int) -> str:
        return f"{self.folder.rstrip('/')}/versions/{version}/horizon={horizon}"

    def add(self, models: dict[int, RidgeModel]) -> str:
        """Save the models as a new version; its name starts with the time in UTC."""
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        for h, model in models.items():
            model.save(self.spark, self._path(version, h))
        return version

    def load(self, version: str, horizon: int = 1) -> RidgeModel:
        return RidgeModel.load(self.spark, self._path(version, horizon))

    def use(self, version: str) -> None:
        """Make ``version`` the current one."""
        self.load(version)
        entry = self.spark.createDataFrame([(version,)], "version string").select(F.current_timestamp().alias("since"), "version")
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder.rstrip('/')}/in_use")

    def in_use(self) -> DataFrame:
        """since and version, for every time a version was put in use."""
        return self.spark.read.schema("since timestamp, version string").parquet(f"{self.folder.rstrip('/')}/in_use")

    def exists(self) -> bool:
        """Whether a version has been put in use."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder.rstrip('/')}/in_use")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def current(self) -> str:
        """The version in use."""
        return self.in_use().agg(F.max_by("version", "since")).first()[0]
