"""Decision trees trained with Spark on small tables and applied to single rows."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession


def train_tree(spark: SparkSession, rows: list[tuple[int, tuple[float, ...]]], depth: int) -> tuple:
    """Fit a tree to ``(label, features)`` rows; returns nested ``(feature, threshold, low, high)``.

    A leaf is its label alone. The tree is small, at most ``2 ** depth`` leaves.
    """
    table = spark.createDataFrame([(float(y), [*map(float, x)]) for y, x in rows], "label double, features array<double>")
    table = table.withColumn("features", array_to_vector("features"))
    model = DecisionTreeClassifier(maxDepth=depth, seed=1, maxBins=max(2, len(rows))).fit(table.coalesce(1))

    def nested(node):
        if node.subtreeDepth() == 0:
            return int(node.prediction())
        split = node.split()
        return split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())
    return nested(model._java_obj.rootNode())


def decide(tree: tuple | int, features: tuple[float, ...]) -> int:
    """The label of the leaf that ``features`` reach."""
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree
