"""Boosted-tree models stored as node tables, compiled into Spark expressions.

A model version is a set of trees in ``model_nodes`` plus a base margin in
``model_registry``. The trees are small and do not grow with the data, so they
are read once and turned into Catalyst expressions: scoring is a nested CASE
per tree, and exact Shapley attributions are table lookups keyed by the row's
split decisions (see below). Both run as built-in expressions on the executors
with no Python worker and no shuffle.

Node semantics: an internal node sends a row left when its feature value is
<= threshold and, for a NULL value, by ``missing_left``. A feature named
``col=level`` is an indicator worth 1.0 when ``col`` equals ``level`` exactly
and 0.0 otherwise (NULL included).

Damaged node tables are read leniently: a split without a feature or
threshold cannot read the row, so it routes every row the missing way (right
when ``missing_left`` is NULL) and carries no attribution; a NULL
``missing_left`` sends missing values right; a leaf without a value adds 0
(as a SQL sum skips NULL); a missing child is a leaf worth 0 whose cover is
what its sibling leaves of the parent's; a node reached twice is a leaf worth 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A version with more nodes than this is not read to the driver.
MAX_VERSION_NODES = 1_000_000
EXPRESSION_NODES = 1_000


@dataclass(frozen=True)
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    missing_left: bool | None
    leaf_value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.left is None or self.right is None

    @property
    def is_fixed(self) -> bool:
        """A split that cannot read the row: every row takes the missing side."""
        return not self.is_leaf and (self.feature is None or self.threshold is None or math.isnan(self.threshold))

    @property
    def fixed_child(self) -> int:
        return self.left if self.missing_left else self.right


def normalize_tree(raw: dict[int, Node]) -> dict[int, Node]:
    """A well-formed tree from possibly damaged node rows (see the module notes)."""
    if 0 not in raw:
        return {0: Node(0, None, None, None, None, None, 0.0, 1.0)}
    out: dict[int, Node] = {}
    next_id = [max(raw) + 1]

    def leaf(node_id: int, value: float | None, cover: float) -> Node:
        v = 0.0 if value is None or math.isnan(value) else float(value)
        return Node(node_id, None, None, None, None, None, v, max(float(cover), 0.0))

    def visit(node_id: int, seen: frozenset) -> None:
        n = raw[node_id]
        has_left, has_right = n.left is not None and n.left in raw, n.right is not None and n.right in raw
        if (n.left is None and n.right is None) or (not has_left and not has_right):
            out[node_id] = leaf(node_id, n.leaf_value, n.cover)
            return
        children = []
        for child, sibling in ((n.left, n.right), (n.right, n.left)):
            if child is not None and child in raw and child not in seen and child not in out:
                children.append(child)
            else:
                sibling_cover = raw[sibling].cover if sibling is not None and sibling in raw else 0.0
                synthetic = next_id[0]
                next_id[0] += 1
                out[synthetic] = leaf(synthetic, 0.0, n.cover - sibling_cover)
                children.append(synthetic)
        out[node_id] = Node(node_id, n.feature, n.threshold, children[0], children[1], bool(n.missing_left), None, n.cover)
        for child in children:
            if child in raw and child not in out:
                visit(child, seen | {node_id})

    visit(0, frozenset())
    return out


@dataclass
class Ensemble:
    """One stored model version."""

    version: str
    base_margin: float
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    def features(self) -> list[str]:
        """Distinct features of the splits that read the row, sorted."""
        return sorted({n.feature for t in self.trees.values() for n in t.values() if not n.is_leaf and not n.is_fixed})

    def base_value(self) -> float:
        """Expected margin with no feature known: base margin plus each tree's cover-weighted mean leaf."""
        total = self.base_margin
        for nodes in self.trees.values():
            for leaf_value, steps in _leaf_paths(nodes):
                weight = 1.0
                for _, _, _, ratio in steps:
                    weight *= ratio
                total += leaf_value * weight
        return total


def load_ensembles(registry: DataFrame, nodes: DataFrame, versions: list[str] | None = None) -> dict[str, Ensemble]:
    """Read the trees of the given (or all) registry versions to the driver, with a size check."""
    if versions is not None:
        registry = registry.where(F.col("version").isin(versions))
        nodes = nodes.where(F.col("version").isin(versions))
    nodes = nodes.join(registry.select("version"), "version", "left_semi").dropDuplicates(["version", "tree_id", "node_id"])
    largest = nodes.groupBy("version").count().orderBy(F.desc("count"), "version").first()
    if largest and largest["count"] > MAX_VERSION_NODES:
        raise ValueError(f"version {largest['version']} has {largest['count']} tree nodes; at most {MAX_VERSION_NODES} are read")
    out = {r["version"]: Ensemble(r["version"], float(r["base_margin"])) for r in registry.select("version", "base_margin").collect()}
    for r in nodes.collect():
        leaf = r["leaf_value"] if r["left_id"] is None and r["right_id"] is None else None
        node = Node(
            int(r["node_id"]),
            r["feature"],
            r["threshold"],
            None if r["left_id"] is None else int(r["left_id"]),
            None if r["right_id"] is None else int(r["right_id"]),
            r["missing_left"],
            None if leaf is None or math.isnan(leaf) else float(leaf),
            float(r["cover"]),
        )
        out[r["version"]].trees.setdefault(int(r["tree_id"]), {})[node.node_id] = node
    for model in out.values():
        model.trees = {t: normalize_tree(nodes) for t, nodes in model.trees.items()}
    return out


NODE_SCHEMA = (
    "version string, tree_id int, node_id int, feature string, threshold double, left_id int, right_id int, missing_left boolean, leaf_value double, cover double"
)


def node_table(spark: SparkSession, model: Ensemble) -> DataFrame:
    """The trees as rows of ``model_nodes``."""
    rows = [
        (model.version, t, n.node_id, n.feature, n.threshold, n.left, n.right, n.missing_left, n.leaf_value, n.cover)
        for t, nodes in model.trees.items()
        for n in nodes.values()
    ]
    return spark.createDataFrame(rows, NODE_SCHEMA)


def active_version(registry: DataFrame) -> str:
    rows = registry.where(F.col("status") == "active").select("version").collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one active model version, found {len(rows)}")
    return rows[0]["version"]


def sql_double(x: float) -> str:
    """A double literal in Spark SQL text."""
    if math.isnan(x) or math.isinf(x):
        return f"CAST('{x}' AS DOUBLE)"
    return f"{x!r}D"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def feature_value_sql(name: str) -> str:
    """The value a split reads: a numeric column, or an exact-match indicator for 'col=level'."""
    if "=" in name:
        column, level = name.split("=", 1)
        return f"(CASE WHEN {sql_ident(column)} = {sql_string(level)} THEN 1.0D ELSE 0.0D END)"
    return f"CAST({sql_ident(name)} AS DOUBLE)"


def feature_value(name: str) -> Column:
    return F.expr(feature_value_sql(name))


def goes_left_sql(node: Node) -> str:
    """The split decision as compact SQL (small generated code keeps whole trees in one method)."""
    if "=" in node.feature:
        column, level = node.feature.split("=", 1)
        matches = f"({sql_ident(column)} <=> {sql_string(level)})"
        # The indicator is 1.0 on a match and 0.0 otherwise; it is never NULL.
        if node.threshold >= 1.0:
            return "true"
        if node.threshold < 0.0:
            return "false"
        return f"(NOT {matches})"
    missing = "true" if node.missing_left else "false"
    return f"coalesce({feature_value_sql(node.feature)} <= {sql_double(node.threshold)}, {missing})"


def tree_value_sql(nodes: dict[int, Node], node_id: int = 0) -> str:
    """Nested if() over the splits. A NULL comparison takes the else branch, so
    the test is written in the direction that sends NULL to the missing side."""
    node = nodes[node_id]
    if node.is_leaf:
        return sql_double(node.leaf_value)
    if node.is_fixed:
        return tree_value_sql(nodes, node.fixed_child)
    left = tree_value_sql(nodes, node.left)
    right = tree_value_sql(nodes, node.right)
    if "=" in node.feature:
        return f"if({goes_left_sql(node)}, {left}, {right})"
    value = feature_value_sql(node.feature)
    if node.missing_left:
        return f"if({value} > {sql_double(node.threshold)}, {right}, {left})"
    return f"if({value} <= {sql_double(node.threshold)}, {left}, {right})"


def margin_sql(model: Ensemble) -> str:
    parts = [sql_double(model.base_margin)] + [tree_value_sql(model.trees[t]) for t in sorted(model.trees)]
    return "(" + " + ".join(parts) + ")"


def align_columns(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add every input column the model reads but ``df`` lacks, as NULL (an absent field is missing)."""
    present = {c.lower() for c in df.columns}
    missing: dict[str, Column] = {}
    for feature in model.features():
        column, _, level = feature.partition("=")
        if column.lower() not in present and column not in missing:
            missing[column] = F.lit(None).cast("string" if level else "double")
    return df.withColumns(missing) if missing else df


def margin_expr(model: Ensemble) -> Column:
    """base_margin + sum of the leaf values each tree reaches.

    Up to ``EXPRESSION_NODES`` nodes the trees become one Spark expression. More would
    exceed the size of a generated method, so they are walked per Arrow batch.
    """
    if sum(map(len, model.trees.values())) <= EXPRESSION_NODES:
        return F.expr(margin_sql(model))
    from stormline.operators.forest import batch_margin

    return batch_margin([model])


# --- Exact Shapley attributions (path-dependent expectations) ---------------
#
# With v(S) the tree's expected leaf value when the features in S follow the
# row and every other split takes both children weighted by cover, v is a sum
# over leaves of leaf_value * prod over the path's distinct features j of
# (o_j if j in S else z_j): o_j = 1 when the row satisfies every split on j
# along the path, z_j = product of child/parent cover ratios of those splits.
# The Shapley value of such a product game has a closed form, so each leaf adds
#   leaf_value * (o_i - z_i) * sum over S in U\{i} of
#       |S|! (|U|-|S|-1)! / |U|! * prod_{j in S} o_j * prod_{j in U\S\{i}} z_j
# to every feature i on its path (U = the path's distinct features).
#
# Every o_j is a conjunction of the tree's split decisions, so a tree's
# attribution to a feature depends only on the vector of its internal nodes'
# decisions. For trees of up to LOOKUP_MAX_INTERNAL internal nodes the
# attributions of all decision patterns are tabulated on the driver and a row
# looks its pattern up; larger trees are summed leaf by leaf in the batch kernel,
# where the features that the row follows to the leaf are the pattern.

LOOKUP_MAX_INTERNAL = 10
# Paths of a larger tree with up to so many features have a table per leaf.
LOOKUP_MAX_FEATURES = 8


def _internal_ids(nodes: dict[int, Node]) -> list[int]:
    """Splits that read the row (fixed routes carry no decision)."""
    return sorted(n.node_id for n in nodes.values() if not n.is_leaf and not n.is_fixed)


def _leaf_paths(nodes: dict[int, Node]) -> list[tuple[float, list[tuple[str, int, bool, float]]]]:
    """(leaf_value, [(feature, node_id, went_left, cover_ratio), ...]) for every leaf."""
    out: list[tuple[float, list[tuple[str, int, bool, float]]]] = []

    def walk(node_id: int, steps: list[tuple[str, int, bool, float]]) -> None:
        node = nodes[node_id]
        if node.is_leaf:
            out.append((node.leaf_value, steps))
            return
        if node.is_fixed:
            walk(node.fixed_child, steps)
            return
        left, right = nodes[node.left], nodes[node.right]
        walk(node.left, steps + [(node.feature, node.node_id, True, _ratio(left.cover, node.cover))])
        walk(node.right, steps + [(node.feature, node.node_id, False, _ratio(right.cover, node.cover))])

    walk(0, [])
    return out


def _ratio(child: float, parent: float) -> float:
    return child / parent if parent > 0 else 0.0


@lru_cache(maxsize=64)
def _shapley_weight(size: int, u: int) -> float:
    return math.factorial(size) * math.factorial(u - size - 1) / math.factorial(u)


def _leaf_attributions(leaf_value: float, steps, decided) -> dict[str, float]:
    """Attributions of one leaf's product game, given a function node_id -> went-left decision."""
    order: list[str] = []
    o: dict[str, bool] = {}
    z: dict[str, float] = {}
    for feature, node_id, went_left, ratio in steps:
        if feature not in o:
            order.append(feature)
            o[feature] = True
            z[feature] = 1.0
        o[feature] = o[feature] and (decided(node_id) == went_left)
        z[feature] *= ratio
    u = len(order)
    out: dict[str, float] = {}
    for i in order:
        others = [j for j in order if j != i]
        total = 0.0
        for size in range(len(others) + 1):
            w = _shapley_weight(size, u)
            for subset in combinations(others, size):
                if not all(o[j] for j in subset):
                    continue
                coeff = w
                for j in others:
                    if j not in subset:
                        coeff *= z[j]
                total += coeff
        out[i] = leaf_value * ((1.0 if o[i] else 0.0) - z[i]) * total
    return out


def tree_attribution_table(nodes: dict[int, Node]) -> tuple[list[int], dict[str, list[float]]]:
    """Attributions of every feature of one tree for each pattern of split decisions.

    Pattern bit k is 1 when the row goes left at the k-th internal node (in
    node-id order).
    """
    internal = _internal_ids(nodes)
    position = {node_id: k for k, node_id in enumerate(internal)}
    paths = _leaf_paths(nodes)
    features = sorted({f for _, steps in paths for f, *_ in steps})
    table = {f: [0.0] * (1 << len(internal)) for f in features}
    cache: dict[tuple[int, tuple[bool, ...]], dict[str, float]] = {}
    for pattern in range(1 << len(internal)):

        def decided(node_id: int, pattern: int = pattern) -> bool:
            return bool(pattern >> position[node_id] & 1)

        for index, (leaf_value, steps) in enumerate(paths):
            if not steps:
                continue
            key = (index, tuple(decided(node_id) for _, node_id, _, _ in steps))
            if key not in cache:
                cache[key] = _leaf_attributions(leaf_value, steps, decided)
            for f, v in cache[key].items():
                table[f][pattern] += v
    return internal, table


def leaf_games(nodes: dict[int, Node], index: dict[str, int]) -> tuple[list[int], list[tuple[float, list[tuple[int, float, list[tuple[int, bool]]]]]]]:
    """The split nodes of a tree, and per leaf its value and path: (feature index, cover share, [(split, went left), ...]) per feature."""
    internal = _internal_ids(nodes)
    position = {node_id: k for k, node_id in enumerate(internal)}
    games = []
    for leaf_value, steps in _leaf_paths(nodes):
        path: dict[str, tuple[float, list[tuple[int, bool]]]] = {}
        for feature, node_id, went_left, ratio in steps:
            share, turns = path.get(feature, (1.0, []))
            path[feature] = (share * ratio, [*turns, (position[node_id], went_left)])
        if path and leaf_value != 0.0:
            games.append((leaf_value, [(index[f], share, turns) for f, (share, turns) in path.items()]))
    return internal, games


@lru_cache(maxsize=64)
def _gauss_points(n: int):
    import numpy as np

    return np.polynomial.legendre.leggauss(n)


def leaf_attributions(leaf_value: float, shares: list[float], follows) -> list:
    """Attributions of one leaf to each feature of its path, given whether a row follows the path there (rows per feature).

    The weighted sum over feature subsets equals the integral over t in [0, 1] of
    the product of t * o_j + (1 - t) * z_j over the path's other features. That is a
    polynomial in t, so a few Gauss-Legendre points give it exactly at any depth.
    """
    import numpy as np

    points, weights = _gauss_points((len(shares) + 1) // 2)
    t = (points + 1) / 2
    factors = [np.outer(o, t) + (1 - t) * share for o, share in zip(follows, shares)]
    after = [np.ones_like(factors[0])]
    for factor in reversed(factors[1:]):
        after.append(after[-1] * factor)
    before = np.ones_like(factors[0])
    found = []
    for o, factor, share in zip(follows, factors, shares):
        found.append(leaf_value * (o - share) * ((before * after.pop()) @ (weights / 2)))
        before = before * factor
    return found


def leaf_tables(games) -> list:
    """Per leaf its attributions for every set of features that a row may follow (bit k: the path's feature k), None for a long path."""
    import numpy as np

    tables = []
    for leaf_value, path in games:
        n = len(path)
        sets = np.arange(1 << n) if n <= LOOKUP_MAX_FEATURES else None
        shares = [share for _, share, _ in path]
        tables.append(None if sets is None else leaf_attributions(leaf_value, shares, [(sets >> k & 1).astype(np.float64) for k in range(n)]))
    return tables


def add_leaf_attributions(shap, left, games, tables) -> None:
    """Add a tree's attributions to ``shap`` (rows x features), given each row's split decisions."""
    import numpy as np

    goes = {True: left, False: ~left}
    for (leaf_value, path), table in zip(games, tables):
        follows = [reduce(np.logical_and, [goes[went][:, k] for k, went in turns]) for _, _, turns in path]
        if table is None:
            found = leaf_attributions(leaf_value, [share for _, share, _ in path], [o.astype(np.float64) for o in follows])
        else:
            followed = np.zeros(len(left), dtype=np.uint8)
            for k, o in enumerate(follows):
                followed |= o.view(np.uint8) << np.uint8(k)
            found = [column.take(followed) for column in table]
        for (feature, _, _), values in zip(path, found):
            shap[:, feature] += values


def _shapley_kernel(model: Ensemble):
    """Driver-side inputs of the batch kernel: per tree its split nodes and attribution table, or its leaves if the table would be large."""
    features = model.features()
    index = {f: i for i, f in enumerate(features)}
    trees = []
    for tree_id in sorted(model.trees):
        nodes = model.trees[tree_id]
        games = None
        if len(_internal_ids(nodes)) <= LOOKUP_MAX_INTERNAL:
            internal, table = tree_attribution_table(nodes)
        else:
            internal, games = leaf_games(nodes, index)
            table = {}
        cols = sorted(table)
        matrix = [[table[f][p] for f in cols] for p in range(1 << len(internal))] if games is None else []
        splits = [(index[nodes[n].feature], float(nodes[n].threshold), bool(nodes[n].missing_left)) for n in internal]
        trees.append((splits, [index[f] for f in cols], matrix, games))
    return features, trees


def _batch_attributions(model: Ensemble):
    """The model's split features, and a function from their values (rows x features, NaN if missing) to their attributions."""
    import numpy as np

    features, trees = _shapley_kernel(model)
    tables = [(np.array([s[0] for s in splits], dtype=np.int64), np.array([s[1] for s in splits]), np.array([s[2] for s in splits]), np.array(cols, dtype=np.int64), np.array(matrix, dtype=np.float64), games, leaf_tables(games or [])) for splits, cols, matrix, games in trees]

    # leaves add to one feature at a time, tables to all features of a row
    order = "F" if any(games is not None for *_, games, _ in tables) else "C"

    def attribute(x):
        shap = np.zeros(x.shape, order=order)
        for feat_idx, thr, missing_left, cols, matrix, games, by_leaf in tables:
            values = x[:, feat_idx]
            left = np.where(np.isnan(values), missing_left, values <= thr)
            if games is not None:
                add_leaf_attributions(shap, np.asfortranarray(left), games, by_leaf)
                continue
            pattern = (left.astype(np.int64) << np.arange(len(thr), dtype=np.int64)).sum(axis=1)
            shap[:, cols] += matrix[pattern]
        return shap

    return features, attribute


def _value_columns(features: list[str]) -> dict[str, Column]:
    return {f"_fv{i}": feature_value(f) for i, f in enumerate(features)}


def _value_matrix(batch, n_features: int):
    """The value columns of an Arrow batch as rows x features."""
    import numpy as np

    columns = [batch.column(f"_fv{i}").to_numpy(zero_copy_only=False).astype(np.float64) for i in range(n_features)]
    return np.column_stack(columns) if columns else np.zeros((batch.num_rows, 0))


def with_shapley(
    df: DataFrame, model: Ensemble, name: str = "shap", keep: list[str] | None = None, with_values: bool = False
) -> DataFrame:
    """Append ``name``: array<struct<feature, shap_value>> over the model's split features, sorted by feature.

    Split-feature values are computed by Spark expressions; the attribution
    itself runs per Arrow batch in numpy (vectorized over rows): each tree's
    decision pattern indexes its precomputed attribution table. ``keep`` lists
    the columns carried to the output (all columns by default);
    ``with_values`` adds each feature's value as the split reads it.
    """
    import numpy as np
    import pyarrow as pa

    features, attributions = _batch_attributions(model)
    df = align_columns(df, model)
    keep = list(df.columns) if keep is None else list(keep)
    staged = df.select(*keep, *[value.alias(c) for c, value in _value_columns(features).items()])
    out_fields = [staged.schema[c] for c in keep]
    from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

    entry_fields = [StructField("feature", StringType()), StructField("shap_value", DoubleType())]
    if with_values:
        entry_fields.append(StructField("value", DoubleType()))
    shap_type = ArrayType(StructType(entry_fields))
    out_schema = StructType(out_fields + [StructField(name, shap_type)])
    n_features = len(features)
    names = pa.array(features, type=pa.string())

    def attribute(batches):
        for batch in batches:
            n = batch.num_rows
            x = _value_matrix(batch, n_features)
            arrays = [names.take(pa.array(np.tile(np.arange(n_features), n))), pa.array(attributions(x).reshape(-1))]
            field_names = ["feature", "shap_value"]
            if with_values:
                flat_x = x.reshape(-1)
                arrays.append(pa.array(flat_x, mask=np.isnan(flat_x)))
                field_names.append("value")
            flat = pa.StructArray.from_arrays(arrays, names=field_names)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * n_features), flat)
            cols_out = [batch.column(c) for c in keep] + [lists]
            yield pa.RecordBatch.from_arrays(cols_out, schema=pa.schema([pa.field(c, batch.schema.field(c).type) for c in keep] + [pa.field(name, lists.type)]))

    return staged.mapInArrow(attribute, out_schema)


def mean_attributions(df: DataFrame, model: Ensemble) -> DataFrame:
    """(feature, mean_abs_shap) over all rows: each Arrow batch leaves one row of sums per feature."""
    import numpy as np
    import pyarrow as pa

    features, attributions = _batch_attributions(model)
    staged = align_columns(df, model).select(*[value.alias(c) for c, value in _value_columns(features).items()])
    fields = {"feature": pa.string(), "n": pa.int64(), "total": pa.float64()}

    def add_up(batches):
        for batch in batches:
            sums = np.abs(attributions(_value_matrix(batch, len(features)))).sum(axis=0)
            columns = [features, np.full(len(features), batch.num_rows), sums]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, fields.values())], names=list(fields))

    sums = staged.mapInArrow(add_up, "feature string, n long, total double")
    return sums.groupBy("feature").agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("mean_abs_shap"))
