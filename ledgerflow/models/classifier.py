"""The overdue classifier: gradient-boosted trees on the twelve features.

Training data stays on the executors: each tree is grown from sums that the
tasks make, and only these and the trees reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pyspark
from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import CLASSIFIER_FEATURES, stratified_split
from . import boosting

log = logging.getLogger(__name__)

MIN_TRAINING_ROWS = 50
AUC_WARNING = 0.55


def boosting_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions for boosting input of this size.

    Every tree runs a few short jobs over every partition: small inputs are
    kept together, large ones spread over all cores.
    """
    return min(-(-rows // 25_000) or 1, max(spark.sparkContext.defaultParallelism, -(-rows // 1_000_000)))


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings: 200 trees of depth 4, rate 0.05, 80% row and feature sampling."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42


@dataclass
class TrainedClassifier:
    model: boosting.BoostedTrees | None
    auc_roc: float | None
    accuracy: float | None
    training_rows: int
    test_rows: int

    @property
    def trained(self) -> bool:
        return self.model is not None


def assemble(rows: DataFrame) -> DataFrame:
    """Rows whose twelve features are all valid, with ``features`` (array).

    A row with a NULL or NaN feature is dropped, as in ``feature_matrix``.
    """
    valid = F.lit(True)
    for c in CLASSIFIER_FEATURES:
        v = F.col(c).cast("double")
        valid = valid & v.isNotNull() & ~F.isnan(v)
    return with_features(rows.filter(valid), CLASSIFIER_FEATURES)


def with_features(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.withColumn("features", F.array(*[F.col(c).cast("double") for c in columns]))


def boosted_trees(assembled: DataFrame, rows: int, width: int, params: BoostingParams = BoostingParams()) -> boosting.BoostedTrees:
    """Trees fitted on all given rows, with no hold-out share."""
    partitions = boosting_partitions(assembled.sparkSession, rows)
    return boosting.fit(
        assembled, width, partitions, params.trees, params.depth, params.learning_rate, params.row_sample, params.feature_sample, params.seed
    )


def fit_overdue_classifier(labelled: DataFrame, params: BoostingParams = BoostingParams(), test: float = 0.2) -> TrainedClassifier:
    """Split, fit on the training share and measure on the hold-out share.

    Fewer than 50 labelled rows skips training (no model).
    """
    split = stratified_split(labelled.select("invoice_id", "label"), test=test, seed=params.seed)
    assembled = assemble(labelled.join(split.select("invoice_id", "is_test"), "invoice_id"))
    data = assembled.select("features", "label", "is_test").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["is_test"]: r["n"] for r in data.groupBy("is_test").agg(F.count(F.lit(1)).alias("n")).collect()}
        n_train, n_test = counts.get(False, 0), counts.get(True, 0)
        if n_train + n_test < MIN_TRAINING_ROWS:
            log.warning("only %d labelled rows; the classifier is not trained", n_train + n_test)
            return TrainedClassifier(None, None, None, n_train, n_test)
        model = boosted_trees(data.filter(~F.col("is_test")), n_train, len(CLASSIFIER_FEATURES), params)
        auc, acc = holdout_metrics(model, data.filter(F.col("is_test")))
        if auc is not None and auc < AUC_WARNING:
            log.warning("hold-out AUC %.4f is below %.2f", auc, AUC_WARNING)
        return TrainedClassifier(model, auc, acc, n_train, n_test)
    finally:
        data.unpersist()


def probability(model: boosting.BoostedTrees, assembled: DataFrame) -> DataFrame:
    """Adds ``p`` (probability of overdue) and ``margin`` (the trees' raw sum)."""
    return assembled.withColumn("margin", model.margin("features")).withColumn("p", 1.0 / (1.0 + F.exp(-2.0 * F.col("margin"))))


def holdout_metrics(model: boosting.BoostedTrees, test_rows: DataFrame) -> tuple[float | None, float | None]:
    """AUC (exact, ties half, via MLlib's distributed curve) and accuracy at 0.5."""
    scored = probability(model, test_rows).select(F.col("p"), F.col("label").cast("double").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = scored.agg(
            F.count_if(F.col("label") == 1).alias("pos"),
            F.count_if(F.col("label") == 0).alias("neg"),
            F.avg(((F.col("p") >= 0.5) == (F.col("label") == 1)).cast("double")).alias("acc"),
        ).first()
        if not stats["pos"] or not stats["neg"]:
            return None, stats["acc"]
        auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", metricName="areaUnderROC", numBins=0).evaluate(scored)
        return float(auc), float(stats["acc"])
    finally:
        scored.unpersist()


def engine_version() -> str:
    return f"spark-mllib {pyspark.__version__}"
