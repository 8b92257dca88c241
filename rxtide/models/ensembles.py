"""Trees that were grown from histograms as MLlib models, which explain and save them like their own."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import non_null_array, record
from rxtide.models.histograms import (
    BINS,
    NO_CUT,
    Tree,
    binned,
    leaf_means,
    mean_from_totals,
    predict_forest,
)
from rxtide.workspace import join_path, output_folder, create_literal_df

ABSENT = -1
COPIED_PARAMS = (
    "labelCol",
    "predictionCol",
    "seed",
    "impurity",
    "maxDepth",
    "numTrees",
    "maxIter",
    "stepSize",
)


@dataclass(frozen=True, eq=False)
class BatchScorer:
    """A forest as the ``edges`` of its bins and a ``table`` with each tree's ``cuts`` and leaf ``outputs``.

    MLlib walks one row through all trees, which in a large forest are too many for a processor's cache. This gives the
    same scores by taking a batch of rows through one tree at a time.
    """

    edges: Sequence[Sequence[float]]
    table: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, trees: Sequence[Tree], edges: np.ndarray
    ) -> "BatchScorer":
        cuts = [np.concatenate([level.cuts for level in tree]) for tree in trees]
        table = pa.table(
            {
                "tree": range(len(trees)),
                "cuts": cuts,
                "outputs": list(map(leaf_means, trees)),
            }
        )
        return cls(edges.tolist(), spark.createDataFrame(table))

    @cached_property
    def _trees(self) -> list[np.ndarray]:
        table = self.table.toArrow().sort_by("tree")
        return [np.stack(table[name].to_numpy()) for name in ("cuts", "outputs")]

    def score(self, columns: Sequence[str]) -> Column:
        edges, (cuts, outputs) = np.array(self.edges), self._trees

        def predict(*inputs: pa.Array) -> pa.Array:
            return pa.array(
                predict_forest(edges, cuts, outputs, list(map(np.asarray, inputs)))
            )

        return F.arrow_udf(predict, "double")(
            *[F.col(name).cast("double") for name in columns]
        )


class GrownForest(PipelineModel):
    """A forest's pipeline, whose MLlib model is built only when its ``stages`` are first used, as in saving it.

    Building takes every node through files and back. A forest that is only scored or explained is spared that.
    """

    def __init__(
        self,
        assembler: VectorAssembler,
        trees: Sequence[Tree],
        build: Callable[[], Model],
    ) -> None:
        Model.__init__(self)
        self._assembler = assembler
        self._trees = trees
        self._build = build

    @cached_property
    def stages(self) -> list[Transformer]:
        return [self._assembler, self._build()]

    def importances(self) -> list[float]:
        """As in MLlib: each input's share of the squared error that a tree removes, averaged over the trees."""
        total = np.zeros(len(self._assembler.getInputCols()))
        for tree in self._trees:
            cuts, gains, left, right = map(np.concatenate, zip(*tree))
            removed = np.bincount(cuts // BINS, gains * (left + right).real, len(total))
            total += removed / (removed.sum() or 1)
        return (total / (total.sum() or 1)).tolist()


def fit_from_histograms(
    estimator: RandomForestRegressor | GBTRegressor,
    rows: DataFrame,
    assembler: VectorAssembler,
    count: int,
    cores: int,
) -> tuple[PipelineModel, BatchScorer | None]:
    """The ``assembler`` and the estimator's kind of model, with its number of trees, depth and rate, on ``count`` rows.

    A forest comes with its scorer.
    """
    spark = rows.sparkSession
    depth = estimator.getMaxDepth()
    with binned(rows, assembler.getInputCols(), count, cores) as table:
        if isinstance(estimator, GBTRegressor):
            kind, weights = GBTRegressionModel, [1.0] + [estimator.getStepSize()] * (
                estimator.getMaxIter() - 1
            )
            trees = table.boosted(weights, depth)
        else:
            kind, weights = RandomForestRegressionModel, [1.0] * estimator.getNumTrees()
            trees = table.forest(len(weights), depth)
    build = partial(_as_model, spark, kind, estimator, trees, weights, table.edges)
    if kind is GBTRegressionModel:
        return PipelineModel([assembler, build()]), None
    return GrownForest(assembler, trees, build), BatchScorer.of(
        spark, trees, table.edges
    )


def _as_model(
    spark: SparkSession,
    kind: type[RandomForestRegressionModel | GBTRegressionModel],
    estimator: RandomForestRegressor | GBTRegressor,
    trees: Sequence[Tree],
    weights: Sequence[float],
    edges: np.ndarray,
) -> Model:
    """MLlib takes finished trees only from its saved form, so they pass through the shared folder."""
    depth = estimator.getMaxDepth()

    def described(name: str, params: dict, **more: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": estimator.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **more,
            }
        )

    params = {
        name: estimator.getOrDefault(name)
        for name in COPIED_PARAMS
        if estimator.hasParam(name)
    }
    whole = described(
        kind.__name__, params, numFeatures=len(edges), numTrees=len(trees)
    )
    each = described("DecisionTreeRegressionModel", {"maxDepth": depth})
    folder = output_folder(spark)
    create_literal_df(spark, [(whole,)], {"value": "string"}).write.text(
        join_path(folder, "metadata")
    )
    members = [(number, each, weight) for number, weight in enumerate(weights)]
    types = {"treeID": "int", "metadata": "string", "weights": "double"}
    create_literal_df(spark, members, types).write.parquet(
        join_path(folder, "treesMetadata")
    )
    nodes = pa.concat_tables(
        _build_node_table(number, tree, edges) for number, tree in enumerate(trees)
    )
    _to_mllib_format(spark.createDataFrame(nodes.combine_chunks())).write.parquet(
        join_path(folder, "data")
    )
    return kind.read().session(spark).load(folder)


def _build_node_table(number: int, tree: Tree, edges: np.ndarray) -> pa.Table:
    """The nodes that rows can reach, numbered level by level."""
    leaves = 1 << len(tree)
    cuts = np.concatenate([*(level.cuts for level in tree), np.full(leaves, NO_CUT)])
    gains = np.concatenate([*(level.gains for level in tree), np.zeros(leaves)])
    sides = [side for level in tree for side in (level.left, level.right)]
    totals = np.concatenate([sides[0] + sides[1], *sides])
    reached = np.concatenate(
        [[True], *(np.tile(level.cuts != NO_CUT, 2) for level in tree)]
    )
    widths = 1 << np.arange(len(tree) + 1)
    ids = reached.cumsum() - 1
    places = np.arange(len(cuts))
    steps = widths.repeat(widths)
    is_cut = cuts != NO_CUT
    columns = {
        "tree": np.full(len(cuts), number),
        "id": ids,
        "mean": mean_from_totals(totals),
        "size": totals.real.copy(),
        "total": totals.imag.copy(),
        "gain": np.where(is_cut, gains, ABSENT),
        "left": np.where(is_cut, ids.take(places + steps, mode="clip"), ABSENT),
        "right": np.where(is_cut, ids.take(places + 2 * steps, mode="clip"), ABSENT),
        "input": np.where(is_cut, cuts // BINS, ABSENT),
        "edge": pa.array(edges.ravel()[cuts], mask=~is_cut),
    }
    return pa.table(columns).filter(reached)


def _to_mllib_format(nodes: DataFrame) -> DataFrame:
    """Neither scores nor importances need a node's sum of squares or its variance, so those are left unknown."""
    whole = {
        name: F.col(name).cast("int")
        for name in ("tree", "id", "left", "right", "input")
    }
    unknown = F.lit(float("nan"))
    node = record(
        id=whole["id"],
        prediction=F.col("mean"),
        impurity=unknown,
        impurityStats=F.array("size", "total", unknown),
        rawCount=F.col("size").cast("bigint"),
        gain=F.col("gain"),
        leftChild=whole["left"],
        rightChild=whole["right"],
        split=record(
            featureIndex=whole["input"],
            leftCategoriesOrThreshold=non_null_array(F.col("edge")),
            numCategories=ABSENT,
        ),
    )
    return nodes.select(whole["tree"].alias("treeID"), node.alias("nodeData"))
