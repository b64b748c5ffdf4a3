"""Dense click network: storage as a weight table, scoring, save and load.

Layer l maps its inputs a to z_j = b_j + sum_i w_ji a_i; hidden layers output
max(0, z) and the last layer the logistic function. Weights are stored one
row per (layer, unit, input), with input -1 for the bias.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidewire.sources import schemas

INPUT_FEATURES = ("impressions", "avg_hour")
LAYER_SIZES = (2, 256, 128, 64, 1)
MAX_WEIGHTS = 50_000_000


def _forward_kernel(chunk: int = 256):
    """The forward pass, built as a closure so executors need only NumPy to run it.

    Rows go through the matrix products in fixed, zero-padded chunks, so a
    row's result does not depend on how Arrow happened to batch it: equal
    inputs always give bit-identical probabilities, and ties stay ties.
    """

    def forward(weights, biases, x):
        n, d = x.shape
        pad = (-n) % chunk
        if pad:
            x = np.vstack([x, np.zeros((pad, d))])
        out = np.empty(x.shape[0])
        last = len(weights) - 1
        for start in range(0, x.shape[0], chunk):
            a = x[start:start + chunk]
            for i, (w, b) in enumerate(zip(weights, biases)):
                z = a @ w.T + b
                a = np.maximum(z, 0.0) if i < last else z
            out[start:start + chunk] = 1.0 / (1.0 + np.exp(-a[:, 0]))
        return out[:n]

    return forward


class ClickNetwork:
    def __init__(self, weights: list[np.ndarray], biases: list[np.ndarray], version: str = "",
                 features=INPUT_FEATURES, params: dict | None = None):
        self.weights = [np.asarray(w, dtype=float) for w in weights]  # (out, in)
        self.biases = [np.asarray(b, dtype=float) for b in biases]
        self.version = version
        self.features = tuple(features)
        self.params = params or {}

    @property
    def sizes(self) -> tuple[int, ...]:
        return (self.weights[0].shape[1],) + tuple(w.shape[0] for w in self.weights)

    @classmethod
    def from_table(cls, table: DataFrame, version: str, features=INPUT_FEATURES) -> "ClickNetwork":
        rows = table.where(F.col("version") == version).dropDuplicates(["layer", "unit", "input"])
        # One job reads at most one weight more than allowed, enough to refuse an oversized network.
        pdf = rows.select("layer", "unit", "input", "weight").limit(MAX_WEIGHTS + 1).toPandas()
        if len(pdf) == 0:
            raise ValueError(f"no weights for version {version!r}")
        if len(pdf) > MAX_WEIGHTS:
            raise ValueError(f"network {version!r} has more than {MAX_WEIGHTS} weights")
        weights, biases = [], []
        for layer in sorted(pdf["layer"].unique()):
            part = pdf[pdf["layer"] == layer]
            units = int(part["unit"].max()) + 1
            inputs = int(part["input"].max()) + 1
            w = np.zeros((units, inputs))
            b = np.zeros(units)
            bias = part[part["input"] < 0]
            b[bias["unit"].to_numpy()] = bias["weight"].to_numpy()
            lin = part[part["input"] >= 0]
            w[lin["unit"].to_numpy(), lin["input"].to_numpy()] = lin["weight"].to_numpy()
            weights.append(w)
            biases.append(b)
        return cls(weights, biases, version, features)

    @staticmethod
    def forward(weights, biases, x: np.ndarray) -> np.ndarray:
        return _forward_kernel()(weights, biases, x)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.forward(self.weights, self.biases, x)

    def score_column(self, spark: SparkSession, features: dict[str, Column] | None = None) -> Column:
        """Click probability as an Arrow-batched column; the weights are broadcast once."""
        features = features or {f: F.col(f).cast("double") for f in self.features}
        model = spark.sparkContext.broadcast((self.weights, self.biases))
        forward = _forward_kernel()

        @pandas_udf("double")
        def click_prob(*cols: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
            w, b = model.value
            distinct, row = np.unique(x, axis=0, return_inverse=True)  # few inputs, many rows
            return pd.Series(forward(w, b, distinct)[row.ravel()])

        return click_prob(*[features[f] for f in self.features])

    def transform(self, df: DataFrame, output_col: str = "click_prob") -> DataFrame:
        return df.withColumn(output_col, self.score_column(df.sparkSession))

    def to_pandas(self) -> pd.DataFrame:
        parts = []
        for layer, (w, b) in enumerate(zip(self.weights, self.biases), start=1):
            units, inputs = w.shape
            u, i = np.meshgrid(np.arange(units), np.arange(inputs), indexing="ij")
            parts.append(pd.DataFrame({"layer": layer, "unit": u.ravel(), "input": i.ravel(), "weight": w.ravel()}))
            parts.append(pd.DataFrame({"layer": layer, "unit": np.arange(units), "input": -1, "weight": b}))
        pdf = pd.concat(parts, ignore_index=True)
        pdf.insert(0, "version", self.version)
        return pdf.astype({"layer": "int32", "unit": "int32", "input": "int32"})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weight table as Parquet plus a JSON metadata file into a new folder ``path``."""
        table = spark.createDataFrame(self.to_pandas(), schema=schemas.CLICK_WEIGHTS)
        table.coalesce(1).write.parquet(f"{path}/weights")
        meta = {"kind": "click_network", "version": self.version, "features": list(self.features),
                "sizes": list(self.sizes), "params": self.params}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(
            f"{path}/metadata"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickNetwork":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        if meta.get("kind") != "click_network":
            raise ValueError(f"{path} does not hold a click network")
        table = spark.read.schema(schemas.CLICK_WEIGHTS).parquet(f"{path}/weights")
        model = cls.from_table(table, meta["version"], meta["features"])
        model.params = meta.get("params", {})
        return model
