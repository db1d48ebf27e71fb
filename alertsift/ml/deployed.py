"""Compact forests that are deployed as rows of the ``saved_models`` table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from alertsift.functions.text import double, quoted
from alertsift.ml.trees import NODE, as_matrix, sum_leaf_values
from alertsift.sources.catalog import read_table

# A deployed forest is serialized to every task at 14 bytes per node. Use the table-backed ``Forest`` for larger models.
MAX_NODES = 2_000_000


def mean_leaf_value(trees: Sequence[np.ndarray], input_exprs: Sequence[str]) -> Column:
    """Return the mean leaf value across trees, evaluated on Arrow batches. Inputs must be non-null doubles."""

    @arrow_udf("double")
    def forest_mean(*columns: pa.Array) -> pa.Array:
        return pa.array(sum_leaf_values(trees, as_matrix(columns)) / len(trees))

    return forest_mean(*map(expr, input_exprs))


@dataclass(frozen=True)
class DeployedForest:
    """A forest loaded from ``saved_models``. A row's score is the unweighted mean of its leaf values."""

    location: str
    threshold: float | None
    fills: Mapping[str, float]
    categories: Mapping[str, Sequence[str]]
    trees: Sequence[np.ndarray]

    @property
    def features(self) -> list[str]:
        return list(self.fills)

    def transform(
        self, df: DataFrame, input_exprs: Sequence[str], output: str
    ) -> DataFrame:
        numeric_exprs = [
            self._as_number(name, sql)
            for name, sql in zip(self.features, input_exprs, strict=True)
        ]
        return df.withColumn(output, mean_leaf_value(self.trees, numeric_exprs))

    def _as_number(self, name: str, value_expr: str) -> str:
        """Return SQL that label-encodes a categorical feature (-1 if null or unseen) or imputes a numeric one."""
        if name not in self.categories:
            return f"coalesce({value_expr}, {double(self.fills[name])})"
        classes = ", ".join(
            "NULL" if category is None else quoted(category)
            for category in self.categories[name]
        )
        return f"coalesce(array_position(cast(array({classes}) AS array<string>), {value_expr}), 0) - 1D"


def find_deployed(
    saved_models_df: DataFrame, names: Sequence[str]
) -> dict[str, DeployedForest]:
    """Return the named forests, skipping any that are not in the table."""
    models_df = saved_models_df.where(col("model").isin(*names)).selectExpr(
        "model",
        "best_thr",
        "features",
        f"if(size(nodes) <= {MAX_NODES}, nodes, NULL) AS nodes",
        "concat(input_file_name(), '#', model) AS location",
    )
    forests = {
        row["model"]: _forest_from_row(row) for row in models_df.toArrow().to_pylist()
    }
    return {name: forests[name] for name in names if name in forests}


def load_deployed(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DeployedForest]:
    """Load the named forests from ``data_dir``. Raise ``LookupError`` if any is missing."""
    forests = find_deployed(read_table(spark, data_dir, "saved_models"), names)
    if missing := [name for name in names if name not in forests]:
        raise LookupError(f"no saved model named: {', '.join(missing)}")
    return forests


def _forest_from_row(row: dict) -> DeployedForest:
    if not row["features"]:
        raise LookupError(f"the saved model {row['model']} has no feature list")
    if not row["nodes"]:
        raise ValueError(
            f"the saved model {row['model']} must have between 1 and {MAX_NODES} nodes"
        )
    fill_values = {feature["name"]: feature["fill"] for feature in row["features"]}
    categories = {
        feature["name"]: feature["classes"]
        for feature in row["features"]
        if feature["classes"] is not None
    }
    nodes_by_tree = defaultdict(dict)
    for node in row["nodes"]:
        nodes_by_tree[node["tree"]][node["node"]] = node
    trees = [
        _pack_nodes(nodes_by_tree[tree_id], list(fill_values))
        for tree_id in sorted(nodes_by_tree)
    ]
    return DeployedForest(
        row["location"], row["best_thr"], fill_values, categories, trees
    )


def _pack_nodes(nodes: Mapping[int, dict], features: list[str]) -> np.ndarray:
    """Pack the nodes into an array in breadth-first order, so that siblings are adjacent."""
    queue, tree = [nodes[0]], []
    for index, node in enumerate(queue):
        if node["feature"] is None:
            tree.append((0, index, node["p"]))
            continue
        tree.append((features.index(node["feature"]), len(queue), node["threshold"]))
        queue += [nodes[node["left_node"]], nodes[node["right_node"]]]
        if len(queue) > MAX_NODES:
            raise ValueError("a saved tree contains a cycle")
    return np.array(tree, NODE)
