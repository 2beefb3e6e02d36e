"""Tree-ensemble classifiers stored as node tables, and scoring with them.

A model table has one row per node: ``model``, ``tree_id``, ``node_id`` (0 is
the root), ``feature`` and ``threshold`` at inner nodes (a row goes to
``left_child`` when its feature value is <= threshold, else to
``right_child``), ``leaf_value`` (log-odds) at leaves, and ``cover`` (training
rows reaching the node).  A model's margin is the sum over its trees of the
reached leaf's value.

The node table is a model, not data: its size is fixed by the ensemble, and
``spark.driver.maxResultSize`` bounds what is read to the Spark driver.  Each tree then compiles to a
nested CASE expression, so scoring is a projection inside whole-stage code
generation, with no join and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared model order; others follow by name.
MODEL_ORDER = ["full", "no_views"]


@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: float


@dataclass
class Tree:
    tree_id: int
    nodes: dict[int, Node] = field(default_factory=dict)

    def features(self) -> set[str]:
        return {n.feature for n in self.nodes.values() if n.feature is not None}


@dataclass
class Ensemble:
    name: str
    trees: list[Tree]

    def features(self) -> set[str]:
        out: set[str] = set()
        for t in self.trees:
            out |= t.features()
        return out


def model_rank(name: str) -> tuple[int, str]:
    return (MODEL_ORDER.index(name), "") if name in MODEL_ORDER else (len(MODEL_ORDER), name)


def read_ensembles(model_nodes: DataFrame) -> list[Ensemble]:
    """Read a node table (one or more models) into ensembles, in declared order.

    Repeated node rows are copies and are read once.
    """
    cols = ["model", "tree_id", "node_id", "feature", "threshold", "left_child",
            "right_child", "leaf_value", "cover"]
    distinct = model_nodes.select(*cols).dropDuplicates(["model", "tree_id", "node_id"])
    rows = distinct.collect()
    models: dict[str, dict[int, Tree]] = {}
    for r in rows:
        trees = models.setdefault(r["model"], {})
        tree = trees.setdefault(r["tree_id"], Tree(r["tree_id"]))
        tree.nodes[r["node_id"]] = Node(
            r["node_id"], r["feature"], r["threshold"], r["left_child"], r["right_child"],
            r["leaf_value"], float(r["cover"]),
        )
    out = []
    for name in sorted(models, key=model_rank):
        out.append(Ensemble(name, [models[name][t] for t in sorted(models[name])]))
    if not out:
        raise ValueError("the model table holds no model")
    return out


def _is_leaf(n: Node) -> bool:
    return n.feature is None or n.left is None or n.right is None


def _double_literal(v: float) -> str:
    """An exact SQL DOUBLE literal for ``v`` (Python's repr round-trips)."""
    text = repr(float(v))
    if any(c in text for c in "eEn"):
        return f"CAST('{text}' AS DOUBLE)"
    return f"{text}D"


def tree_sql(tree: Tree, name_of=lambda f: f) -> str:
    """The tree as a nested SQL CASE over feature columns; yields the leaf value.

    ``name_of(feature)`` gives the column holding a feature's (unscaled)
    value.  A null feature value follows the right branch.
    """
    def build(node_id: int) -> str:
        n = tree.nodes[node_id]
        if _is_leaf(n):
            return _double_literal(n.value or 0.0)
        column = f"CAST(`{name_of(n.feature)}` AS DOUBLE)"
        return (
            f"CASE WHEN {column} <= {_double_literal(n.threshold)} "
            f"THEN {build(n.left)} ELSE {build(n.right)} END"
        )

    return build(0)


def margin_expression(ensemble: Ensemble, name_of=lambda f: f) -> Column:
    """Sum of the ensemble's tree outputs (log-odds), in tree order.

    The whole ensemble is written as one SQL expression and parsed once, so
    building the plan costs one call however many nodes the trees have.
    """
    return F.expr(" + ".join(f"({tree_sql(t, name_of)})" for t in ensemble.trees))


def score_with_ensembles(
    features: DataFrame,
    ensembles: list[Ensemble],
    keep: list[str],
) -> DataFrame:
    """One row per input row and model: margin, p_high and prediction.

    All models are evaluated in one projection and fanned out with an
    explode, so the input is read once.
    """
    per_model = F.array(
        *[
            F.struct(F.lit(e.name).alias("model"), margin_expression(e).alias("margin"))
            for e in ensembles
        ]
    )
    long = features.select(*keep, F.explode(per_model).alias("_m")).select(
        *keep, "_m.model", "_m.margin"
    )
    return long.withColumn("p_high", 1.0 / (1.0 + F.exp(-F.col("margin")))).withColumn(
        "prediction", F.when(F.col("margin") > 0, 1).otherwise(0).cast("int")
    )
