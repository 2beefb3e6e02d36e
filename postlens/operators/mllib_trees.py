"""Read fitted MLlib tree ensembles as node tables, on the log-odds scale.

A saved MLlib tree-ensemble model keeps its nodes as Parquet (one row per
tree and node with the split, the prediction, the class counts and the
number of training rows reaching the node).  The nodes are read with Spark
and turned into the ``Ensemble`` form of ``postlens.operators.trees``, so
the same exact Shapley job explains stored and trained models.

Boosted trees: P(HIGH) = sigmoid(2 x weighted sum of tree outputs), so leaf
values are scaled by 2 x the tree weight to give log-odds.  Random forests
average class-1 shares, so their leaves carry share / number of trees and
attributions are on the probability scale.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.sql import SparkSession

from postlens.operators.trees import Ensemble, Node, Tree


def _classifier_stage_dir(spark: SparkSession, pipeline_path: str) -> str:
    """Folder of the last stage (the classifier) of a saved pipeline."""
    from postlens.sources.feeds import list_files

    return list_files(spark, f"{pipeline_path.rstrip('/')}/stages")[-1]


def ensemble_from_saved(spark: SparkSession, pipeline_path: str, model, feature_names: list[str],
                        name: str = "trained") -> Ensemble:
    """The classifier stage of a saved pipeline as an Ensemble over ``feature_names``."""
    data = f"{_classifier_stage_dir(spark, pipeline_path)}/data"
    nodes = spark.read.parquet(data).select("treeID", "nodeData.*")
    rows = nodes.collect()
    if isinstance(model, GBTClassificationModel):
        weights = list(model.treeWeights)

        def leaf_value(r):
            return 2.0 * weights[r["treeID"]] * r["prediction"]
    elif isinstance(model, RandomForestClassificationModel):
        n_trees = model.getNumTrees

        def leaf_value(r):
            stats = list(r["impurityStats"])
            total = sum(stats)
            return (stats[1] / total if total > 0 and len(stats) > 1 else 0.0) / n_trees
    else:
        raise TypeError(f"not a tree ensemble: {type(model).__name__}")
    trees: dict[int, Tree] = {}
    for r in rows:
        t = trees.setdefault(r["treeID"], Tree(r["treeID"]))
        leaf = r["leftChild"] < 0
        split = r["split"]
        t.nodes[r["id"]] = Node(
            r["id"],
            None if leaf else feature_names[split["featureIndex"]],
            None if leaf else float(split["leftCategoriesOrThreshold"][0]),
            None if leaf else r["leftChild"],
            None if leaf else r["rightChild"],
            leaf_value(r) if leaf else None,
            float(r["rawCount"]),
        )
    return Ensemble(name, [trees[k] for k in sorted(trees)])
