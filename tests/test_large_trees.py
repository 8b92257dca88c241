"""Test histogram-based tree training, used for large tables, against MLlib."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from rxtide.models import histograms, trees
from rxtide.models.base import FeatureSet, Inputs
from rxtide.models.evaluation import with_contiguous_folds
from rxtide.models.store import ModelStore
from rxtide.models.training import Experiment
from rxtide.session import MLLIB_ROWS_SETTING
from rxtide.workspace import shared_folder
from tests.helpers import values

INPUTS = Inputs(["smooth", "skewed", "few", "constant"])
fit_stump_forest = partial(trees.fit_forest, trees=2, depth=1, side_by_side=5)


@pytest.fixture(scope="module")
def binning(spark):
    session = spark.newSession()
    session.conf.set(MLLIB_ROWS_SETTING, "0")
    return session


def design(spark, num_rows, num_partitions=3):
    def hash_to_uniform(salt):
        return F.pmod(F.xxhash64("row_id", F.lit(salt)), 100_000) / 100_000

    features = {
        "smooth": hash_to_uniform(1),
        "skewed": F.floor(hash_to_uniform(2) ** 6 * 90) * 1.0,
        "few": F.floor(hash_to_uniform(3) * 3) - 1.0,
    }
    units = (
        features["smooth"] ** 2 * 300
        + features["skewed"] * (2 + features["few"])
        + features["few"] * 40
        + hash_to_uniform(4) * 50
    )
    columns = {**features, "constant": F.lit(1.0), "units_sold": units.cast("bigint")}
    return (
        spark.range(num_rows, numPartitions=num_partitions)
        .toDF("row_id")
        .withColumns(columns)
    )


def scores(model, df):
    return values(model.transform(df), "prediction", by="row_id")


def assert_equals_mllib(spark, binning, learner):
    expected, actual = (
        learner(design(session, 5000), INPUTS) for session in (spark, binning)
    )
    assert scores(actual, design(spark, 5000)) == pytest.approx(
        scores(expected, design(spark, 5000)), abs=1e-8
    )
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-4)
    assert actual.importances()[-1] == 0


def test_single_tree_without_sampling_matches_mllib(spark, binning):
    assert_equals_mllib(spark, binning, partial(trees.fit_boosted, trees=1, depth=6))


def test_large_forest_trains_all_trees_without_materializing_bootstrap_weights(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    df = spark.range(80_000).toDF("row_id").withColumn("x", F.col("row_id") % 8)
    df = df.withColumn("units_sold", (F.col("x") - 4) ** 2 + F.col("row_id") % 3)
    store = ModelStore(spark, tmp_path)
    store.save(
        "forest",
        Experiment.prepare(df, FeatureSet("test", ["x"])).fit(trees.fit_forest),
        r2=0.0,
    )
    model = store.load().model
    forest = model.regressor.pipeline.stages[-1]
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getSeed()) == (100, 10, 42)
    root_nodes_df = spark.read.parquet(
        f"{tmp_path}/*/pipeline-*/stages/1_*/data"
    ).filter("nodeData.id = 0")
    sample_sizes = values(root_nodes_df, "nodeData.rawCount")
    assert (
        sample_sizes == pytest.approx([80_000] * 100, rel=0.02)
        and len(set(sample_sizes)) > 80
    )
    predictions = values(
        model.transform(df).select("x", "prediction").distinct(), "prediction", by="x"
    )
    assert predictions == pytest.approx([(x - 4) ** 2 + 1 for x in range(8)], abs=0.05)


def test_forest_is_independent_of_row_and_tree_partitioning(binning, monkeypatch):
    single_partition_model = trees.fit_forest(
        design(binning, 3000, 1), INPUTS, trees=3, depth=4
    )
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(histograms, "TASK_HISTOGRAM_CELLS", 1024)
    multi_partition_model = trees.fit_forest(
        design(binning, 3000, 5), INPUTS, trees=3, depth=4
    )
    df = design(binning, 4000)
    assert (
        scores(single_partition_model, df)
        == scores(multi_partition_model, df)
        == scores(single_partition_model.pipeline, df)
    )


def test_large_forest_feature_importances_match_mllib(spark, binning, monkeypatch):
    expected = trees.fit_forest(
        design(spark, 10_000), INPUTS, trees=10, depth=4
    ).importances()
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    actual = trees.fit_forest(
        design(binning, 10_000), INPUTS, trees=10, depth=4
    ).importances()
    assert actual == pytest.approx(expected, abs=0.02)
    assert (sum(actual), actual[-1]) == (pytest.approx(1), 0)


def test_large_fit_cleans_up_staged_and_cached_data(spark):
    def get_staged_file_sizes():
        return {
            file: file.stat().st_size
            for file in Path(shared_folder(spark)).glob("rxtide-*/**/part-*")
        }

    files_before = get_staged_file_sizes()
    cached_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    trees.fit_forest(design(spark, 100_000), INPUTS, trees=2, depth=2)
    assert (
        sum(
            size
            for file, size in get_staged_file_sizes().items()
            if file not in files_before
        )
        < 100_000
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdds_before


def test_large_forests_train_concurrently_on_contiguous_folds(binning, monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    df = with_contiguous_folds(design(binning, 2000, 1))
    fold_scores = Experiment.prepare(
        df, FeatureSet("test", INPUTS.numeric)
    ).fold_scores(fit_stump_forest)
    assert len(set(fold_scores)) == 5 and all(
        0.3 < score < 0.7 for score in fold_scores
    )


def test_large_forest_splits_categorical_feature_by_label_mean(binning, monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    df = design(binning, 2000, 1).withColumns(
        {"code": F.col("row_id") % 50, "units_sold": F.col("row_id") % 2 * 9}
    )
    assert (
        scores(fit_stump_forest(df, Inputs(["smooth"], {"code": 50})), df)
        == [0, 9] * 1000
    )


def test_boosted_trees_match_mllib(spark, binning, monkeypatch):
    assert_equals_mllib(spark, binning, partial(trees.fit_boosted, trees=4, depth=3))
    monkeypatch.setattr(GBTRegressor, "fit", None)
    model = trees.fit_boosted(design(spark, 60_000), INPUTS, trees=2, depth=1)
    assert model.pipeline.stages[-1].treeWeights == [1.0, trees.LEARNING_RATE]
