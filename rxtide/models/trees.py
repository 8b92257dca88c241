"""Random forests and gradient-boosted trees, as MLlib models.

MLlib's trainer stores a bootstrap weight and a node ID per row and tree, and scans them once per node group. Above
``spark.rxtide.maxMllibRows``, trees are therefore trained by ``rxtide.models.histograms``. It uses the same split
criterion, but derives its bins and bootstrap samples from row IDs, whereas MLlib's depend on partitioning.

Categorical features are target-encoded as each level's mean units in the training set. Under squared error, the optimal
binary split of the levels is a threshold on their means (Breiman et al., 1984), so one split replaces a one-hot
indicator per level. The feature vector, split candidates and histograms then do not grow with the pharmacy network.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import fill_null
from rxtide.functions.stats import SEED
from rxtide.models.base import PREDICTION_COLUMN, Inputs, Stage
from rxtide.models.ensembles import BatchScorer, GrownForest, fit_from_histograms
from rxtide.models.histograms import MAX_DEPTH
from rxtide.operators.features import group_means
from rxtide.operators.joins import Lookup, join_lookups
from rxtide.schema import LABEL, ROW_ID
from rxtide.session import get_max_mllib_rows
from rxtide.workspace import materialize, stage

FOREST_TREES = 100
FOREST_DEPTH = 10
BOOSTED_TREES = 20
BOOSTED_DEPTH = 4
LEARNING_RATE = 0.3

# Each task builds and shuffles a histogram per active node, so balance per-task overhead against parallelism.
MIN_TASK_ROWS = 3_000
MAX_TASK_ROWS = 500_000
HISTOGRAM_MEGABYTES = 64


@dataclass(frozen=True, eq=False)
class TreeModel(Stage):
    """A pipeline that assembles the feature vector and applies a tree ensemble.

    ``level_means`` holds the target encoding of each categorical feature. Null or unseen levels fall back to
    ``overall_mean``. The optional ``scorer`` produces the same predictions as the pipeline, but faster.
    """

    inputs: Inputs
    pipeline: PipelineModel
    level_means: Mapping[str, Lookup] = field(default_factory=dict)
    overall_mean: float | None = None
    scorer: BatchScorer | None = None

    def look_up(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: fill_null(name, self.overall_mean) for name in self.level_means
        }
        return join_lookups(
            df.drop(*self.level_means), self.level_means.values()
        ).withColumns(fill_exprs)

    def compute(self, df: DataFrame) -> DataFrame:
        if self.scorer is not None:
            return df.withColumn(
                PREDICTION_COLUMN,
                self.scorer.score([*self.inputs.numeric, *self.level_means]),
            )
        return self.pipeline.transform(df).select(*df.columns, PREDICTION_COLUMN)

    def importances(self) -> list[float]:
        """Return feature importances as fractions of the total reduction in squared error."""
        if isinstance(self.pipeline, GrownForest):
            return self.pipeline.importances()
        return self.pipeline.stages[-1].featureImportances.toArray().tolist()


def fit_forest(
    design: DataFrame,
    inputs: Inputs,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    side_by_side: int = 1,
) -> TreeModel:
    """Fit a random forest that bootstraps each tree from all rows and considers every feature at each split.

    ``side_by_side`` is the number of concurrent fits sharing the cluster's cores, such as cross-validation folds.
    """
    estimator = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", cacheNodeIds=True
    )
    return _fit(estimator, design, inputs, side_by_side)


def fit_boosted(
    design: DataFrame,
    inputs: Inputs,
    trees: int = BOOSTED_TREES,
    depth: int = BOOSTED_DEPTH,
    rate: float = LEARNING_RATE,
) -> TreeModel:
    """Fit gradient-boosted trees with squared loss."""
    estimator = GBTRegressor(
        maxIter=trees, maxDepth=depth, stepSize=rate, lossType="squared"
    )
    return _fit(estimator, design, inputs)


def _fit(
    estimator: Estimator, design: DataFrame, inputs: Inputs, side_by_side: int = 1
) -> TreeModel:
    encoding_keys = {f"{name}_mean": [name] for name in inputs.categorical}
    assembler = VectorAssembler(
        inputCols=[*inputs.numeric, *encoding_keys], outputCol="features"
    )
    train_df = design.select(ROW_ID, LABEL, *inputs.columns)
    model = TreeModel(inputs, PipelineModel([assembler]))
    row_count = train_df.count()
    cores_per_fit = train_df.sparkSession.sparkContext.defaultParallelism / side_by_side
    use_histograms = (
        row_count > get_max_mllib_rows(train_df.sparkSession)
        and 0 < estimator.getMaxDepth() <= MAX_DEPTH
    )
    if not use_histograms:
        train_df = stage(train_df)
    if encoding_keys:
        level_means = dict(zip(encoding_keys, group_means(train_df, encoding_keys)))
        model = replace(
            model,
            level_means=level_means,
            overall_mean=train_df.agg(F.avg(LABEL)).first()[0],
        )

    estimator.setParams(
        labelCol=LABEL,
        predictionCol=PREDICTION_COLUMN,
        seed=SEED,
        maxMemoryInMB=HISTOGRAM_MEGABYTES,
    )
    encoded_df, scorer = model.look_up(train_df), None
    if use_histograms:
        pipeline, scorer = fit_from_histograms(
            estimator, encoded_df, assembler, row_count, math.ceil(cores_per_fit)
        )
    else:
        num_partitions = math.ceil(
            max(
                1,
                min(cores_per_fit, row_count / MIN_TASK_ROWS),
                row_count / MAX_TASK_ROWS,
            )
        )
        # Bootstrap sampling depends on row order, so sort deterministically to make runs reproducible.
        sorted_df = encoded_df.repartition(num_partitions, ROW_ID).sortWithinPartitions(
            _most_correlated_input(train_df, inputs), ROW_ID
        )
        ensemble = estimator.fit(
            materialize(assembler.transform(sorted_df).select(LABEL, "features"))
        )
        pipeline = PipelineModel([assembler, ensemble])
    return replace(model, pipeline=pipeline, scorer=scorer)


def _most_correlated_input(df: DataFrame, inputs: Inputs) -> str:
    """Return the numeric feature with the largest absolute covariance with the label.

    Sorting by it speeds up training because consecutive rows follow the same tree branches.
    """
    abs_covariances = df.agg(
        *[fill_null(F.abs(F.covar_pop(name, LABEL)), 0.0) for name in inputs.numeric]
    ).first()
    return inputs.numeric[np.argmax(abs_covariances)]
