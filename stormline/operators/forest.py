"""Margins of tree ensembles too large for one generated Java method, per Arrow batch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stormline.operators.trees import Ensemble, feature_value

SLICE_ROWS = 1024


class Forest:
    """All trees of a model as arrays; a leaf leads to itself."""

    def __init__(self, model: Ensemble, features: list[str]) -> None:
        index = {f: i for i, f in enumerate(features)}
        trees = [model.trees[t] for t in sorted(model.trees)]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in trees])]).astype(np.int64)
        n = int(starts[-1])
        self.base, self.roots = model.base_margin, np.zeros(len(trees), dtype=np.int64)
        self.feature, self.threshold, self.value = np.zeros(n, dtype=np.int64), np.zeros(n), np.zeros(n)
        self.missing_left = np.zeros(n, dtype=bool)
        self.left, self.right = np.arange(n), np.arange(n)
        for t, nodes in enumerate(trees):
            place = {node_id: int(starts[t]) + i for i, node_id in enumerate(sorted(nodes))}
            self.roots[t] = place[0]
            for node_id, i in place.items():
                node = nodes[node_id]
                if node.is_leaf:
                    self.value[i] = node.leaf_value
                elif node.is_fixed:
                    self.left[i] = self.right[i] = place[node.fixed_child]
                else:
                    self.feature[i], self.threshold[i], self.missing_left[i] = index[node.feature], node.threshold, node.missing_left
                    self.left[i], self.right[i] = place[node.left], place[node.right]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """``x`` holds one row per record and one column per feature, NaN where missing."""
        out = np.empty(len(x))
        for start in range(0, len(x), SLICE_ROWS):
            part = x[start : start + SLICE_ROWS]
            node = np.tile(self.roots, (len(part), 1))
            row_start = (np.arange(len(part)) * x.shape[1])[:, None]
            flat = part.ravel()
            while node.size:
                v = flat[row_start + self.feature[node]] if len(flat) else np.zeros(node.shape)
                goes_left = np.where(np.isnan(v), self.missing_left[node], v <= self.threshold[node])
                following = np.where(goes_left, self.left[node], self.right[node])
                if np.array_equal(following, node):
                    break
                node = following
            out[start : start + SLICE_ROWS] = self.base + self.value[node].sum(axis=1)
        return out


def batch_margin(models: Sequence[Ensemble], which: Column | None = None) -> Column:
    """The row's margin under the model numbered ``which`` (the first one by default; NULL for a number without model)."""
    features = sorted({f for m in models for f in m.features()})
    forests = [Forest(m, features) for m in models]
    width = len(features)

    @F.arrow_udf("double")
    def margin(values: pa.Array, chosen: pa.Array) -> pa.Array:
        x = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), width)
        number = chosen.fill_null(-1).to_numpy(zero_copy_only=False)
        out = np.full(len(x), np.nan)
        for i, forest in enumerate(forests):
            rows = number == i
            if rows.any():
                out[rows] = forest.margins(x[rows])
        return pa.array(out, mask=np.isnan(out))

    inputs = F.array(*[feature_value(f) for f in features]) if features else F.array().cast("array<double>")
    return margin(inputs, (F.lit(0) if which is None else which).cast("int"))
