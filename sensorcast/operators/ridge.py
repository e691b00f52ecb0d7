"""Ridge regression over all nodes, one model per horizon, fitted in one pass.

The model is squared-error ridge with penalty ``reg_param`` on standardized features
and label, intercept unpenalized (Spark MLlib's ``LinearRegression`` with
``elasticNetParam=0``, ``standardization=True`` gives the same weights).  With
population moments, C the feature covariance, c the feature-label covariance and s the
label's standard deviation, the weights solve::

    (C + (reg_param / s) * diag(C)) w = c,   intercept = mean(y) - mean(x) . w

The moments of all horizons come from one pass over the feature rows.  Every task sums up its
rows around its own means, and these parts are merged, so nothing is cached and a small spread
around a large mean is not rounded away.  Only one row per horizon reaches the driver, which
solves the 11 x 11 systems.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.spec import DEFAULT_SPEC, FEATURES, FeatureSpec


@dataclass(frozen=True)
class RidgeModel:
    """Weights of one horizon, in ``features`` order, and the intercept."""

    horizon: int
    features: tuple[str, ...]
    weights: tuple[float | None, ...]
    intercept: float | None
    n_train: int
    reg_param: float

    def prediction(self) -> Column:
        """intercept + sum(weight * feature); null if a feature is null or the sum NaN."""
        if self.intercept is None or any(w is None for w in self.weights):
            return F.lit(None).cast("double")
        terms = " + ".join(f"{float(w)!r}D * CAST(`{name}` AS DOUBLE)" for name, w in zip(self.features, self.weights))
        return F.expr(f"nanvl({float(self.intercept)!r}D + {terms}, CAST(NULL AS DOUBLE))")

    def weight_rows(self) -> list[tuple[str, float | None]]:
        return list(zip(self.features, self.weights)) + [("intercept", self.intercept)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a small table (overwriting the folder)."""
        rows = [
            (self.horizon, i, name, w, self.n_train, self.reg_param)
            for i, (name, w) in enumerate(self.weight_rows())
        ]
        spark.createDataFrame(
            rows, "horizon int, position int, feature string, weight double, n_train long, reg_param double"
        ).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RidgeModel":
        """Read a model written by :meth:`save` (one row per weight, bounded size)."""
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
        names = tuple(r["feature"] for r in rows if r["feature"] != "intercept")
        weights = tuple(r["weight"] for r in rows if r["feature"] != "intercept")
        intercept = next(r["weight"] for r in rows if r["feature"] == "intercept")
        return cls(
            horizon=rows[0]["horizon"],
            features=names,
            weights=weights,
            intercept=intercept,
            n_train=rows[0]["n_train"],
            reg_param=rows[0]["reg_param"],
        )

    def to_json(self) -> str:
        return json.dumps(self.__dict__)


@dataclass(frozen=True)
class Moments:
    """Number of rows, mean of each column and sums of products of deviations from the means.

    The columns are the features, in order, and the label.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        if not len(rows):
            return cls(0, np.zeros(rows.shape[1]), np.zeros((rows.shape[1],) * 2))
        # Measured from the first row, a constant column has exactly no variance.
        near = rows - rows[0]
        away = near - near.mean(axis=0)
        return cls(len(rows), rows[0] + near.mean(axis=0), away.T @ away)

    def merged(self, other: "Moments") -> "Moments":
        """The moments of both sets of rows together."""
        if not self.n or not other.n:
            return self if self.n else other
        n, apart = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n), self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n))


_MOMENTS_SCHEMA = "label string, n long, mean array<double>, scatter array<double>"


def _moments_table(moments: dict[str, Moments]) -> pa.Table:
    columns = [[m.n for m in moments.values()], [m.mean for m in moments.values()], [m.scatter.ravel() for m in moments.values()]]
    kinds = (pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()))
    arrays = [pa.array(list(moments), pa.string()), *(pa.array(c, k) for c, k in zip(columns, kinds))]
    return pa.Table.from_arrays(arrays, ["label", "n", "mean", "scatter"])


def _merged_rows(rows: list[dict]) -> Moments:
    total = None
    for r in rows:
        mean = np.array(r["mean"], dtype=float)
        part = Moments(r["n"], mean, np.array(r["scatter"], dtype=float).reshape(len(mean), len(mean)))
        total = part if total is None else total.merged(part)
    return total


def label_moments(rows: DataFrame, labels: list[str], features: tuple[str, ...] = FEATURES) -> dict[str, Moments]:
    """For each label column that has values, the moments of the features and the label over
    the rows with a value.  The features must not be null."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, Moments] = {}
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]
            x = np.column_stack(columns[: len(features)])
            for label, y in zip(labels, columns[len(features) :]):
                known = ~np.isnan(y)
                part = Moments.of(np.column_stack([x[known], y[known]]))
                total[label] = total[label].merged(part) if label in total else part
        yield from _moments_table({label: m for label, m in total.items() if m.n}).to_batches()

    def merge(parts: pa.Table) -> pa.Table:
        return _moments_table({parts.column("label")[0].as_py(): _merged_rows(parts.to_pylist())})

    # One row per task and label is merged there.
    used = rows.select(*[F.col(c).cast("double") for c in (*features, *labels)])
    merged = used.mapInArrow(add, _MOMENTS_SCHEMA).groupBy("label").applyInArrow(merge, _MOMENTS_SCHEMA)
    return {r["label"]: _merged_rows([r.asDict()]) for r in merged.collect()}


def solve_ridge(
    n: int,
    mean_x: np.ndarray,
    mean_y: float,
    var_y: float,
    cov_xx: np.ndarray,
    cov_xy: np.ndarray,
    reg_param: float,
) -> tuple[list[float | None], float | None]:
    """Weights and intercept from population moments (see module docstring).

    Features with zero variance get weight 0; a constant label gives zero weights
    and its mean as intercept; no rows give nulls.
    """
    k = len(mean_x)
    if n == 0:
        return [None] * k, None
    sd_y = math.sqrt(max(var_y, 0.0))
    w = np.zeros(k)
    if var_y > 0:
        live = [i for i in range(k) if cov_xx[i, i] > 0]
        if live:
            a = cov_xx[np.ix_(live, live)].copy()
            a[np.diag_indices_from(a)] *= 1.0 + reg_param / sd_y
            w[live] = np.linalg.solve(a, cov_xy[live])
    intercept = float(mean_y - mean_x @ w)
    return [float(v) for v in w], intercept


def ridge_model(horizon: int, moments: Moments | None, reg_param: float, features: tuple[str, ...] = FEATURES) -> RidgeModel:
    """The model for rows of these moments; null weights without any."""
    k = len(features)
    if moments is None:
        return RidgeModel(horizon, features, (None,) * k, None, 0, reg_param)
    mean, cov = moments.mean, moments.scatter / moments.n
    weights, intercept = solve_ridge(moments.n, mean[:k], float(mean[k]), float(cov[k, k]), cov[:k, :k], cov[:k, k], reg_param)
    return RidgeModel(horizon, features, tuple(weights), intercept, moments.n, reg_param)


def squared_error(model: RidgeModel, moments: Moments) -> float:
    """Sum of the model's squared errors over the rows of these moments."""
    w = np.append(-np.array(model.weights, dtype=float), 1.0)
    return float(w @ moments.scatter @ w + moments.n * (w @ moments.mean - model.intercept) ** 2)


def fit_horizon_models(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, features: tuple[str, ...] = FEATURES) -> dict[int, RidgeModel]:
    """One ridge model per horizon from feature rows with ``label_<h>`` columns.

    The caller filters the rows to those used for training (complete, in the training split).
    A row counts for the horizons whose label it has.
    """
    moments = label_moments(rows, [f"label_{h}" for h in spec.horizons], features)
    return {h: ridge_model(h, moments.get(f"label_{h}"), spec.reg_param, features) for h in spec.horizons}


def horizon_prediction(models: dict[int, RidgeModel], horizon_col: str = "horizon") -> Column:
    """Prediction with the model of each row's horizon."""
    expr = None
    for h, m in sorted(models.items()):
        branch = F.when(F.col(horizon_col) == h, m.prediction())
        expr = branch if expr is None else expr.when(F.col(horizon_col) == h, m.prediction())
    return expr


def weights_frame(spark: SparkSession, models: dict[int, RidgeModel]) -> DataFrame:
    """Long table (horizon, feature, weight) of several models."""
    rows = [(h, name, w) for h, m in sorted(models.items()) for name, w in m.weight_rows()]
    return spark.createDataFrame(rows, "horizon int, feature string, weight double")
