"""Deterministic random forests that are independent of input partitioning and row order.

A regression forest handles both numeric targets and 0/1 labels. The variance of a 0/1 label is half
its Gini impurity, so the regressor makes the same splits as a classifier and predicts the same
probability.
"""

import math
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.sampling import SEED

# Every task keeps statistics for all active tree nodes, so small inputs train fastest on few tasks.
MIN_ROWS_PER_TASK = 6_000
TASKS_FOR_MEDIUM_INPUT = 8

# MLlib caches each row densely: a bin per feature, plus a bootstrap count and node ID per tree.
# With 300 features and 100 trees, a task reads almost 4 kB per row at every tree level.
MAX_ROWS_PER_TASK = 50_000

# Targets are quantized to this step so that sums are exact regardless of task completion order.
TARGET_QUANTIZATION_STEP = 2.0**-8


@dataclass(frozen=True)
class Forest:
    """A fitted ``model``, or a ``constant`` prediction if the training target had only one value."""

    model: RandomForestRegressionModel | None
    constant: float | None = None

    @classmethod
    def train(
        cls, rows: DataFrame, key: str, target: str, trees: int, **params
    ) -> "Forest":
        """Train a forest on all rows, passing ``params`` to MLlib. ``key`` must be unique."""
        row_count, min_target, max_target = rows.agg(
            F.count("*"), F.min(target), F.max(target)
        ).first()
        if min_target == max_target:
            return cls(None, min_target)
        regressor = RandomForestRegressor(numTrees=trees, seed=SEED, **params)
        label = (
            F.rint(F.col(target) / TARGET_QUANTIZATION_STEP) * TARGET_QUANTIZATION_STEP
        )
        train_df = rows.select(key, regressor.getFeaturesCol(), label.alias("label"))
        # Bootstrap sampling depends on partitioning and row order, so make both deterministic.
        train_df = train_df.repartition(
            _get_num_partitions(row_count), key
        ).sortWithinPartitions(key)
        return cls(regressor.fit(train_df))

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. For a 0/1 label, this is the probability of 1."""
        if self.model is None:
            return rows.withColumn(output_col, F.lit(self.constant).cast("double"))
        return self.model.transform(rows).withColumnRenamed("prediction", output_col)

    def importances(self, num_features: int) -> list[float]:
        """Return normalized impurity-based feature importances, or all zeros if no tree splits."""
        if self.model is None:
            return [0.0] * num_features
        return self.model.featureImportances.toArray()[:num_features].tolist()


def _get_num_partitions(row_count: int) -> int:
    base_partitions = min(
        math.ceil(row_count / MIN_ROWS_PER_TASK), TASKS_FOR_MEDIUM_INPUT
    )
    return max(2, base_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK))
