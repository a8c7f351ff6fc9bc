"""Gradient-boosted tree training for large, sparse datasets.

MLlib stores every training row densely, at four bytes per feature, and scans all features for
each level of each tree. A flight has at most 16 non-zero features out of 310, so this module
stores and scans only those. Thresholds, splits and leaves follow MLlib's rules, and the result is
a native MLlib model. It differs only where MLlib's choice depends on rounding error: ties in gain
go to the first split, and zero-gain splits are skipped.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.functions.vectors import vector_size
from latebird.ml import placement
from latebird.ml.features import FEATURES_COL
from latebird.ml.histograms import Bins, Node, Tree, grow_tree
from latebird.operators.sampling import LABEL_COL
from latebird.session import get_cluster_cores
from latebird.sources import files
from latebird.sources.tables import from_records
from latebird.sources.workspace import new_scratch_path, temporary

DENSE_ROWS_CONF_KEY = "spark.latebird.denseBoostingRows"
DEFAULT_DENSE_ROWS = 250_000

_SUPPORTED_PARAMS = {"maxIter", "maxDepth", "maxBins", "stepSize", "seed"}
_THRESHOLD_SAMPLE_ROWS = 10_000
_MAX_ROWS_PER_TASK = 2_000_000
_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>
"""


def supports_estimator(estimator: Estimator) -> bool:
    """Check for a plain GBT classifier: no weights, subsampling, node limits or early stopping."""
    return (
        isinstance(estimator, GBTClassifier)
        and _get_explicit_params(estimator).keys() <= _SUPPORTED_PARAMS
        and min(estimator.getMaxIter(), estimator.getMaxDepth()) > 0
    )


def fit(estimator: GBTClassifier, train_df: DataFrame) -> GBTClassificationModel:
    """Fit on ``features`` and ``label`` of all rows. Small inputs use MLlib, which is faster."""
    spark = train_df.sparkSession
    row_count = train_df.count()
    if row_count <= int(spark.conf.get(DENSE_ROWS_CONF_KEY, str(DEFAULT_DENSE_ROWS))):
        return estimator.fit(train_df)

    bins = Bins(
        _find_split_thresholds(estimator, train_df.select(FEATURES_COL), row_count)
    )
    num_partitions = max(get_cluster_cores(spark), -(-row_count // _MAX_ROWS_PER_TASK))
    trees: list[Tree] = []
    with placement.cached(
        bins.blocks(_unpack_vectors(train_df, LABEL_COL)).repartition(num_partitions)
    ) as blocks:
        for weight in [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]:
            trees.append(
                grow_tree(blocks, bins, trees, estimator.getMaxDepth(), weight)
            )
    return _to_mllib_model(spark, estimator, bins, trees)


def _get_explicit_params(estimator: Estimator) -> dict[str, object]:
    explicit_params = filter(estimator.isSet, estimator.params)
    return {param.name: estimator.getOrDefault(param) for param in explicit_params}


def _unpack_vectors(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpack each sparse or dense vector into its stored indices (``slots``) and ``values``."""
    fields = F.unwrap_udt(FEATURES_COL)
    indices = F.coalesce(
        fields["indices"], F.sequence(F.lit(0), F.size(fields["values"]) - 1)
    )
    return vectors.select(
        *keep_cols, indices.alias("slots"), fields["values"].alias("values")
    )


def _find_split_thresholds(
    estimator: GBTClassifier, vectors: DataFrame, row_count: int
) -> list[list[float]]:
    """Find each feature's candidate split thresholds from the same sample MLlib would draw."""
    spark = vectors.sparkSession
    max_bins = min(estimator.getMaxBins(), row_count)
    (num_features,) = vectors.select(vector_size(FEATURES_COL)).first()
    fraction = min(1.0, max(max_bins**2, _THRESHOLD_SAMPLE_ROWS) / row_count)
    rng = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        estimator.getSeed()
    )
    sample_rdd = vectors._jdf.javaRDD().sample(False, fraction, rng.nextInt())
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, vectors._jdf.schema()), spark
    )

    entries = _unpack_vectors(sample_df).select(
        F.inline(F.arrays_zip("slots", "values"))
    )
    counts_df = entries.filter(F.col("values") != 0).groupBy("slots", "values").count()
    counts: dict[int, dict[float, float]] = defaultdict(dict)
    for feature, value, count in counts_df.collect():
        counts[feature][value] = count
    return [
        _equal_frequency_splits(counts[feature], fraction * row_count, max_bins)
        for feature in range(num_features)
    ]


def _equal_frequency_splits(
    counts: Mapping[float, float], row_count: float, max_bins: int
) -> list[float]:
    """Return midpoints that split values into similar-sized bins. Uncounted rows are zeros."""
    if (zero_count := row_count - sum(counts.values())) > 1e-6:
        counts = {**counts, 0.0: zero_count}
    values = sorted(counts)
    midpoints = [(low + high) / 2 for low, high in pairwise(values)]
    if len(values) <= max_bins:
        return midpoints
    splits, target = [], row_count / max_bins
    for midpoint, (cum_count, next_cum_count) in zip(
        midpoints, pairwise(accumulate(map(counts.get, values)))
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            splits.append(midpoint)
            target += row_count / max_bins
    return splits


def _to_mllib_model(
    spark: SparkSession, estimator: GBTClassifier, bins: Bins, trees: Sequence[Tree]
) -> GBTClassificationModel:
    """Save the trees in MLlib's format and load them, as the model has no public constructor."""

    def build_metadata(
        class_name: str, uid: str, param_map: Mapping[str, object], **extra: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
        }
        params = {"paramMap": param_map, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps({**header, "timestamp": 0, "uid": uid, **params, **extra})

    tree_class = "regression.DecisionTreeRegressionModel"
    tree_params = {"maxDepth": estimator.getMaxDepth(), "seed": estimator.getSeed()}
    trees_metadata = [
        {
            "_1": i,
            "_2": build_metadata(tree_class, f"{estimator.uid}_{i}", tree_params),
            "_3": tree.weight,
        }
        for i, tree in enumerate(trees)
    ]
    nodes = [
        {"treeID": tree_id, "nodeData": _node_record(bins, index, node)}
        for tree_id, tree in enumerate(trees)
        for index, node in enumerate(tree.nodes)
    ]
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        estimator.uid,
        _get_explicit_params(estimator),
        numFeatures=len(bins.zeros),
        numTrees=len(trees),
    )
    tables = {
        "treesMetadata": from_records(
            spark, trees_metadata, "_1 int, _2 string, _3 double"
        ),
        "data": from_records(spark, nodes, _NODE_SCHEMA),
    }
    with temporary(spark):
        model_dir = new_scratch_path(spark, "boosted-trees")
        files.write_text(
            spark, files.join(model_dir, "metadata", "part-00000"), model_metadata
        )
        for name, df in tables.items():
            df.write.parquet(files.join(model_dir, name))
        return GBTClassificationModel.load(model_dir)


def _node_record(bins: Bins, index: int, node: Node) -> dict[str, object]:
    count, total, sum_squares = node.sums.tolist()
    is_leaf = node.cell is None
    return {
        "id": index,
        "prediction": total / count,
        "impurity": (sum_squares - total * total / count) / count,
        "impurityStats": [count, total, sum_squares],
        "rawCount": int(count),
        "gain": node.gain,
        "leftChild": node.left,
        "rightChild": node.right,
        "split": {
            "featureIndex": -1 if is_leaf else int(bins.slots[node.cell]),
            "leftCategoriesOrThreshold": (
                [] if is_leaf else [float(bins.bounds[node.cell])]
            ),
            "numCategories": -1,
        },
    }
