"""Tree-ensemble ranker: storage as a node table, scoring, save and load.

A model is a set of binary regression trees over named numeric features.
Each node row holds (tree, node, feature, threshold, left, right, value); a
row goes left when its feature value is <= threshold, and a leaf carries
the value. The score is the raw sum of leaf values over all trees.

Damaged node tables are scored the way SQL would read them: a comparison
with a null threshold is not true, so the row goes right; a missing child,
a cycle or a leaf without a value makes that tree's value null; and the
score sums the trees that have a value (null when none has).
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidewire.sources import schemas

# Models above this many nodes are scored with vectorized NumPy on Arrow
# batches instead of one generated Catalyst expression.
MAX_EXPRESSION_NODES = 256
# Upper bound on nodes a model may hold when it is loaded onto the driver.
MAX_MODEL_NODES = 5_000_000
# Upper bound on cells of the threshold grid that replaces tree traversal.
MAX_GRID_CELLS = 4_000_000


def _tree_kernel(per_tree: bool = False):
    """The vectorized traversal, built as a closure so executors need only NumPy to run it."""

    def predict(arrays, x):
        feat, thr, left, right, value = arrays
        n = x.shape[0]
        total = np.zeros(n)
        seen = np.zeros(n, dtype=bool)
        each = np.full((n, feat.shape[0]), np.nan) if per_tree else None
        rows = np.arange(n)
        width = feat.shape[1]
        for t in range(feat.shape[0]):
            node = np.zeros(n, dtype=np.int64)
            dead = np.zeros(n, dtype=bool)
            for _ in range(width + 1):
                f = feat[t, node]
                inner = (f >= 0) & ~dead
                if not inner.any():
                    break
                xv = x[rows, np.where(inner, f, 0)]
                nxt = np.where(xv <= thr[t, node], left[t, node], right[t, node])
                dead |= inner & (nxt < 0)
                node = np.where(inner & (nxt >= 0), nxt, node)
            else:
                dead |= feat[t, node] >= 0  # a cycle never reaches a leaf
            v = np.where(dead, np.nan, value[t, node])
            ok = ~np.isnan(v)
            total = np.where(ok, total + np.where(ok, v, 0.0), total)
            seen |= ok
            if per_tree:
                each[:, t] = v
        if per_tree:
            return each
        return np.where(seen, total, np.nan)

    return predict


class TreeEnsemble:
    def __init__(self, nodes: pd.DataFrame, version: str = "", params: dict | None = None):
        """``nodes``: one row per node with tree, node, feature, threshold, left, right, value."""
        self.nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        self.version = version
        self.params = params or {}
        self.features = sorted({f for f in self.nodes["feature"].dropna().unique()})
        self._arrays = None

    # --- construction -----------------------------------------------------
    @classmethod
    def from_table(cls, table: DataFrame, version: str) -> "TreeEnsemble":
        """Load one version from a node table. Another version's rows are ignored."""
        rows = table.where(F.col("version") == version).dropDuplicates(["tree", "node"])
        cols = ["tree", "node", "feature", "threshold", "left", "right", "value"]
        # One job reads at most one node more than allowed, which is enough to refuse an oversized model.
        pdf = rows.select(*cols).limit(MAX_MODEL_NODES + 1).toPandas()
        if len(pdf) == 0:
            raise ValueError(f"no trees for version {version!r}")
        if len(pdf) > MAX_MODEL_NODES:
            raise ValueError(f"model {version!r} has more than {MAX_MODEL_NODES} nodes")
        return cls(pdf, version)

    @property
    def num_trees(self) -> int:
        return int(self.nodes["tree"].nunique())

    def truncated(self, num_trees: int) -> "TreeEnsemble":
        """The first ``num_trees`` trees (0 .. num_trees - 1)."""
        return TreeEnsemble(self.nodes[self.nodes["tree"] < num_trees], self.version, self.params)

    # --- scoring ----------------------------------------------------------
    def _tree_expression(self, tree: pd.DataFrame, features: dict[str, Column]) -> Column:
        by_node = {int(r.node): r for r in tree.itertuples(index=False)}
        null = F.lit(None).cast("double")

        def build(i, path: frozenset) -> Column:
            if pd.isna(i) or int(i) not in by_node or int(i) in path:
                return null
            r = by_node[int(i)]
            if pd.isna(r.feature):
                return null if pd.isna(r.value) else F.lit(float(r.value))
            go_left = features[r.feature] <= F.lit(None if pd.isna(r.threshold) else float(r.threshold)).cast("double")
            inner = path | {int(i)}
            return F.when(go_left, build(r.left, inner)).otherwise(build(r.right, inner))

        return build(0, frozenset())

    def expression(self, features: dict[str, Column] | None = None) -> Column:
        """The score as one Catalyst expression of nested CASE WHENs (small models)."""
        features = features or {f: F.col(f).cast("double") for f in self.features}
        trees = [self._tree_expression(t, features) for _, t in self.nodes.groupby("tree", sort=True)]
        # Sum the trees that have a value, in tree order; null when none has.
        return F.aggregate(
            F.array(*trees), F.lit(None).cast("double"),
            lambda acc, v: F.when(v.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + v),
        )

    def arrays(self):
        """Dense per-tree node arrays for vectorized traversal."""
        if self._arrays is None:
            tree_ids = sorted(self.nodes["tree"].unique())
            t_index = {t: i for i, t in enumerate(tree_ids)}
            width = int(self.nodes["node"].max()) + 1
            shape = (len(tree_ids), width)
            feat = np.full(shape, -1, dtype=np.int64)
            thr = np.full(shape, np.nan)
            left = np.full(shape, -1, dtype=np.int64)
            right = np.full(shape, -1, dtype=np.int64)
            value = np.full(shape, np.nan)
            f_index = {f: i for i, f in enumerate(self.features)}
            present = {(r.tree, int(r.node)) for r in self.nodes.itertuples(index=False)}

            def child(tree, c):
                return int(c) if not pd.isna(c) and (tree, int(c)) in present else -1

            for r in self.nodes.itertuples(index=False):
                t, n = t_index[r.tree], int(r.node)
                if pd.isna(r.feature):
                    value[t, n] = np.nan if pd.isna(r.value) else r.value
                else:
                    feat[t, n] = f_index[r.feature]
                    thr[t, n] = np.nan if pd.isna(r.threshold) else r.threshold
                    left[t, n] = child(r.tree, r.left)
                    right[t, n] = child(r.tree, r.right)
            self._arrays = (feat, thr, left, right, value)
        return self._arrays

    @staticmethod
    def predict_arrays(arrays, x: np.ndarray) -> np.ndarray:
        """Sum of leaf values for each row of ``x`` (rows x features)."""
        return _tree_kernel()(arrays, x)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.predict_arrays(self.arrays(), x)

    def grid(self, per_tree: bool = False):
        """The model as a lookup table over its own thresholds, or None when too large.

        Cut each feature at every threshold the model uses; within a cell of
        that grid every comparison, hence every leaf, is the same. A row's
        cell is found by binary search, so scoring costs two searches and a
        gather instead of a walk down every tree. Returns (cuts per feature,
        values) with values of shape (cells,) or (cells, trees).
        """
        cuts = []
        for f in self.features:
            t = self.nodes.loc[self.nodes["feature"] == f, "threshold"].to_numpy(dtype=float)
            cuts.append(np.unique(t[~np.isnan(t)]))
        sizes = [len(c) + 1 for c in cuts]
        cells = int(np.prod(sizes))
        if cells > MAX_GRID_CELLS or (per_tree and cells * self.num_trees > 4 * MAX_GRID_CELLS):
            return None
        axes = []
        for c in cuts:
            # A representative value of each interval (t[k-1], t[k]]; beyond the last cut, +inf.
            axes.append(np.concatenate([c, [np.inf]]))
        mesh = np.meshgrid(*axes, indexing="ij")
        points = np.column_stack([m.ravel() for m in mesh])
        if per_tree:
            return cuts, _tree_kernel(per_tree=True)(self.arrays(), points)
        return cuts, self.predict(points)

    @staticmethod
    def cell_index(cuts, x: np.ndarray) -> np.ndarray:
        """Flat grid cell of each row: per feature, the number of cuts strictly below the value."""
        idx = np.zeros(x.shape[0], dtype=np.int64)
        for j, c in enumerate(cuts):
            k = np.searchsorted(c, x[:, j], side="left")
            k = np.where(np.isnan(x[:, j]), len(c), k)
            idx = idx * (len(c) + 1) + k
        return idx

    def score_column(self, spark: SparkSession, features: dict[str, Column] | None = None) -> Column:
        """The model score as a column: a generated expression when small, else an Arrow UDF."""
        features = features or {f: F.col(f).cast("double") for f in self.features}
        if len(self.nodes) <= MAX_EXPRESSION_NODES:
            return self.expression(features)
        # Larger models: a broadcast threshold grid when it is small enough,
        # else a vectorized walk down every tree.
        grid = self.grid()
        if grid is not None:
            table = spark.sparkContext.broadcast(grid)

            def lookup(cuts_values, x):
                cuts, values = cuts_values
                idx = np.zeros(x.shape[0], dtype=np.int64)
                for j, c in enumerate(cuts):
                    k = np.searchsorted(c, x[:, j], side="left")
                    k = np.where(np.isnan(x[:, j]), len(c), k)
                    idx = idx * (len(c) + 1) + k
                return values[idx]

            @pandas_udf("double")
            def tree_score(*cols: pd.Series) -> pd.Series:
                x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
                return pd.Series(lookup(table.value, x))

            return tree_score(*[features[f] for f in self.features])
        model = spark.sparkContext.broadcast(self.arrays())
        predict = _tree_kernel()

        @pandas_udf("double")
        def tree_score(*cols: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
            return pd.Series(predict(model.value, x))

        return tree_score(*[features[f] for f in self.features])

    def transform(self, df: DataFrame, output_col: str = "ranker_score") -> DataFrame:
        return df.withColumn(output_col, self.score_column(df.sparkSession))

    # --- persistence --------------------------------------------------------
    def to_table(self, spark: SparkSession) -> DataFrame:
        pdf = self.nodes.assign(version=self.version)[[f.name for f in schemas.RANKER_TREES.fields]]
        pdf = pdf.astype({"tree": "Int32", "node": "Int32", "left": "Int32", "right": "Int32"})
        pdf = pdf.astype(object).where(pdf.notna(), None)
        return spark.createDataFrame(pdf.values.tolist(), schema=schemas.RANKER_TREES)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table as Parquet plus a JSON metadata file into a new folder ``path``."""
        self.to_table(spark).coalesce(1).write.parquet(f"{path}/nodes")
        meta = {"kind": "tree_ensemble", "version": self.version, "features": self.features, "params": self.params}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(
            f"{path}/metadata"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Reload a saved model; raises when the path holds no model."""
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        if meta.get("kind") != "tree_ensemble":
            raise ValueError(f"{path} does not hold a tree ensemble")
        table = spark.read.schema(schemas.RANKER_TREES).parquet(f"{path}/nodes")
        model = cls.from_table(table, meta["version"])
        model.params = meta.get("params", {})
        return model
