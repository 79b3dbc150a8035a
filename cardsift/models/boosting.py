"""Gradient-boosted trees for large training sets.

Spark ML keeps several objects per example and scans them all for every level of every tree. This
implementation stores examples in array blocks, using one byte per feature. The binning, loss, step
sizes and split criterion match ``GBTClassifier``, and the result uses the same model class. From
the second tree on, rounding errors decide between equally good splits in Spark ML. This
implementation always picks the first, so the models can diverge on ties.
"""

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from cardsift.models.bins import bin_edges
from cardsift.models.examples import feature_values
from cardsift.models.histograms import fit_boosted_trees
from cardsift.sources.tables import create_small_dataframe
from cardsift.sources.workspace import new_scratch_path

_STEP_SIZE = 0.1
_MIN_ROWS_PER_TASK = 200_000
_NODE_DATA = """struct(
    int(id) AS id, prediction, impurity, array(double(rows), total, squares) AS impurityStats,
    rows AS rawCount, gain, int(low) AS leftChild, int(high) AS rightChild,
    struct(
        int(feature) AS featureIndex,
        IF(feature < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


class BinnedBoosting(Estimator):
    """Gradient boosting with log loss on ``count`` materialised examples, without subsampling."""

    def __init__(
        self, trees: int, max_depth: int, max_bins: int, seed: int, count: int
    ) -> None:
        super().__init__()
        if trees < 1 or max_depth < 0 or max_bins < 2:
            raise ValueError(
                "boosting needs a tree, two bins and a depth that isn't negative"
            )
        self._weights = [1.0, *[_STEP_SIZE] * (trees - 1)]
        self._depth = max_depth
        self._bins = max_bins
        self._seed = seed
        self._count = count

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        spark, count = dataset.sparkSession, self._count
        train_df = dataset.select(feature_values().alias("values"), "label")
        edges = bin_edges(train_df.select("values"), count, self._bins, self._seed)
        num_tasks = min(
            math.ceil(count / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
        )
        trees = fit_boosted_trees(
            train_df, count, edges, self._weights, self._depth, num_tasks
        )
        return self._model(spark, trees, edges)

    def _model(
        self,
        spark: SparkSession,
        trees: Sequence[np.ndarray],
        edges: Sequence[np.ndarray],
    ) -> GBTClassificationModel:
        """Build a model by writing the trees in Spark ML's format and loading them back.

        Spark ML only accepts pre-built trees from files.
        """
        model_path = new_scratch_path(spark, "boosting")
        tree_params = {
            "maxDepth": self._depth,
            "maxBins": self._bins,
            "seed": self._seed,
        }
        tree_params["impurity"] = "variance"

        def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
            header = {
                "class": f"org.apache.spark.ml.{class_name}",
                "uid": self.uid,
                "timestamp": 0,
            }
            settings = {
                "sparkVersion": spark.version,
                "paramMap": params,
                "defaultParamMap": {},
            }
            return json.dumps(header | settings | extra_fields)

        model_metadata = build_metadata(
            "classification.GBTClassificationModel",
            tree_params | {"maxIter": len(trees), "stepSize": _STEP_SIZE},
            numFeatures=len(edges),
            numTrees=len(trees),
        )
        create_small_dataframe(spark, [(model_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{model_path}/metadata")
        tree_metadata = build_metadata(
            "regression.DecisionTreeRegressionModel", tree_params
        )
        tree_rows = [
            (idx, tree_metadata, weight) for idx, weight in enumerate(self._weights)
        ]
        trees_df = create_small_dataframe(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        trees_df.coalesce(1).write.parquet(f"{model_path}/treesMetadata")
        nodes_df = spark.createDataFrame(pa.concat_tables(_node_tables(trees, edges)))
        node_data_df = nodes_df.selectExpr("int(tree) AS treeID", _NODE_DATA)
        node_data_df.coalesce(1).write.parquet(f"{model_path}/data")
        return GBTClassificationModel.read().session(spark).load(model_path)


def _node_tables(
    trees: Sequence[np.ndarray], edges: Sequence[np.ndarray]
) -> Iterator[pa.Table]:
    """Yield an Arrow table of nodes for each tree.

    Thresholds are in the original feature units. Leaves have -1 for children, feature and gain.
    """
    for tree_id, tree in enumerate(trees):
        is_split, mean = tree["gain"] > 0, tree["total"] / tree["rows"]
        thresholds = np.zeros(len(tree))
        thresholds[is_split] = [
            edges[node["feature"]][node["cut"]] for node in tree[is_split]
        ]
        yield pa.table(
            {
                "tree": np.full(len(tree), tree_id),
                "id": np.arange(len(tree)),
                "prediction": mean,
                "impurity": np.maximum(tree["squares"] / tree["rows"] - mean**2, 0),
                "threshold": thresholds,
                "low": np.where(is_split, tree["left"], -1),
                "high": np.where(is_split, tree["left"] + 1, -1),
                **{
                    name: np.where(is_split, tree[name], -1)
                    for name in ("feature", "gain")
                },
                **{name: tree[name].copy() for name in ("rows", "total", "squares")},
            }
        )
