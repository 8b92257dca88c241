"""Tests for high-cardinality and multi-split models: sparse least squares, target-encoded forests and encoders from aggregates."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxtide.models import datasets, linear, trees
from rxtide.models.base import FeatureSet
from rxtide.models.evaluation import with_random_folds, with_test_split
from rxtide.models.sparse import conjugate_gradients
from rxtide.models.training import Experiment, Splits
from rxtide.operators.features import build_wide_base_features
from rxtide.session import ABSORBED_COLUMNS_SETTING, MAX_BROADCAST_BYTES, MAX_EQUATIONS
from rxtide.sources.tables import read_sales
from tests.helpers import assert_same_rows, with_read_counter, values

# drug_mean is collinear with the one-hot drug indicators, so the least-squares solution is not unique.
COLLINEAR = FeatureSet(
    "test",
    ["promotion", "drug_mean"],
    ["drug_id", "pharmacy_name", "center_type"],
    {"drug_mean": ["drug_id"]},
)


def level(cardinality, seed):
    return F.pmod(F.xxhash64("row_id", F.lit(seed)), cardinality)


def get_model_weights(model):
    regressor = model.regressor
    category_effects = [
        effect
        for name in ("drug_id_code", "center_type_code")
        for effect in regressor.listed[name]
    ]
    return [regressor.intercept, *regressor.weights.values(), *category_effects]


def test_conjugate_gradients_returns_minimum_norm_solution():
    rng = np.random.default_rng(0)
    factor = rng.standard_normal((30, 12))
    matrix = factor @ factor.T
    target = matrix @ rng.standard_normal(30)
    np.testing.assert_allclose(
        conjugate_gradients(matrix.dot, target),
        np.linalg.lstsq(matrix, target)[0],
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("absorbed", "filled", "room", "broadcast_bytes"),
    [
        ("pharmacy_name", [], 4, 2**25),
        ("pharmacy_name", COLLINEAR.text, 0, 0),
        ("", [], 0, 2**25),
    ],
    ids=["with null levels", "distributed", "nothing absorbed"],
)
def test_sparse_and_dense_solvers_produce_same_model(
    spark, awkward_source, absorbed, filled, room, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(ABSORBED_COLUMNS_SETTING, absorbed)
    df = read_sales(session, awkward_source).dropna(subset=["units_sold", *filled])
    experiment = Experiment.prepare(df, COLLINEAR, "onehot")
    dense_model = experiment.fit(linear.fit_linear)
    session.conf.set(MAX_EQUATIONS.setting, room)
    session.conf.set(MAX_BROADCAST_BYTES.setting, broadcast_bytes)
    sparse_model = experiment.fit(linear.fit_linear)
    np.testing.assert_allclose(
        get_model_weights(sparse_model), get_model_weights(dense_model), atol=1e-6
    )
    predictions = (
        values(experiment.predictions(model), "prediction", by="row_id")
        for model in (sparse_model, dense_model)
    )
    np.testing.assert_allclose(*predictions, atol=1e-6)


def test_linear_model_fits_one_effect_per_drug_at_high_cardinality(spark):
    drug = F.col("row_id") % 20_000
    pharmacy = level(500, 1)
    x = level(100, 2)
    columns = {
        "drug_id": drug.cast("string"),
        "pharmacy_name": pharmacy.cast("string"),
        "x": x,
        "units_sold": drug * drug % 97 + pharmacy % 13 + 2 * x,
    }
    df = spark.range(120_000).toDF("row_id").withColumns(columns)
    experiment = Experiment.prepare(
        df, FeatureSet("test", ["x"], ["drug_id", "pharmacy_name"]), "onehot"
    )
    trial = experiment.trial(linear.fit_linear, in_sample=True)
    assert len(trial.model.regressor.listed["drug_id_code"]) == 20_000
    assert trial.metrics.rmse < 1e-6


def test_forest_target_encodes_high_cardinality_column_as_one_feature(spark):
    pharmacy, x = F.col("row_id") % 2000, level(5, 1)
    columns = {
        "pharmacy_name": pharmacy.cast("string"),
        "x": x,
        "units_sold": F.pmod(F.xxhash64(pharmacy), 4) * 50 + x,
    }
    df = with_test_split(spark.range(20_000).toDF("row_id").withColumns(columns))
    experiment = Experiment.prepare(
        df, FeatureSet("test", ["x"], ["pharmacy_name"]), "onehot"
    )
    trial = experiment.trial(partial(trees.fit_forest, trees=3, depth=3))
    assert trial.model.regressor.pipeline.stages[-1].numFeatures == 2
    assert trial.metrics.r2 > 0.95
    unseen_df = df.filter("row_id < 9").withColumn(
        "pharmacy_name", F.when(F.col("row_id") < 5, "unseen")
    )
    assert all(
        50 <= prediction <= 104
        for prediction in values(trial.model.transform(unseen_df), "prediction")
    )


@pytest.mark.parametrize(
    ("features", "encoding", "fold"),
    [
        (datasets.WIDE, "onehot", 2),
        (datasets.FOCUSED, "label", None),
        (datasets.FOCUSED, "ordinal", 5),
    ],
    ids=["wide", "label", "ordinal"],
)
def test_encoder_from_aggregates_matches_encoder_fitted_on_rows(
    spark, awkward_source, features, encoding, fold
):
    sales_df = read_sales(spark, awkward_source).withColumn("promotion", F.lit(1))
    df = (
        build_wide_base_features(sales_df)
        if features is datasets.WIDE
        else datasets.build_focused_dataset(sales_df)
    )
    df = with_random_folds(with_test_split(df))
    split_df = df if fold is None else df.withColumn("is_test", F.col("fold") == fold)
    aggregated_experiment = Splits.of(df, features, encoding).experiment(fold)
    assert_same_rows(
        aggregated_experiment.design,
        Experiment.prepare(split_df, features, encoding).design,
    )


def test_encoders_for_all_splits_are_fitted_in_one_scan(spark, awkward_source):
    df = with_random_folds(
        with_test_split(build_wide_base_features(read_sales(spark, awkward_source)))
    )
    tracked_df, rows_read = with_read_counter(df)
    splits = Splits.of(tracked_df, COLLINEAR, "onehot")
    for fold in (None, 1, 2, 3, 4, 5):
        splits.experiment(fold)
    assert rows_read.value == df.count()


def assert_scores_equal_refitting(splits):
    refit_scores = splits.cross_validate({"linear": linear.fit_linear})["linear"]
    np.testing.assert_allclose(
        splits.linear_scores(), refit_scores, rtol=1e-6, atol=1e-6
    )


def test_fold_scores_from_shared_aggregates_match_refitting_each_fold(
    any_spark, awkward_source
):
    df = with_random_folds(
        build_wide_base_features(read_sales(any_spark, awkward_source))
    )
    assert_scores_equal_refitting(Splits.of(df, datasets.WIDE, "onehot"))


@pytest.mark.parametrize(
    ("absorbed", "missing"),
    [("pharmacy_name", None), ("pharmacy_name", 3.0), ("", None)],
)
def test_shared_aggregates_handle_null_levels_empty_fold_and_single_fold_values(
    spark, absorbed, missing
):
    session, fold = spark.newSession(), F.col("fold")
    session.conf.set(ABSORBED_COLUMNS_SETTING, absorbed)
    drug = level(5, 1) * F.when(fold == 1, 2).otherwise(1)
    pharmacy = level(7, 2) * F.when(fold == 2, 2).otherwise(1)
    columns = {
        "drug_id": F.when(drug > 0, drug.cast("string")),
        "pharmacy_name": F.when(pharmacy > 0, pharmacy.cast("string")),
        "x": F.when(level(4, 3) > 0, level(50, 4) + 10 * fold),
        "given_once": F.when(fold == 3, level(9, 5)),
        "varying_once": F.when(fold == 4, level(9, 6)).otherwise(1),
        "units_sold": drug * drug + 3 * pharmacy + level(50, 4) + level(9, 7),
    }
    df = (
        session.range(600, numPartitions=2)
        .toDF("row_id")
        .withColumn("fold", (level(4, 0) + 1).cast("int"))
    )
    means = {"drug_mean": ["drug_id"], "pharmacy_mean": ["pharmacy_name"]}
    numeric_columns = ["x", "given_once", "varying_once", *means]
    features = FeatureSet(
        "test", numeric_columns, ["drug_id", "pharmacy_name"], means, missing
    )
    assert_scores_equal_refitting(
        Splits.of(df.withColumns(columns), features, "onehot")
    )


def test_linear_scores_fall_back_to_per_fold_fits_for_label_encoding(
    spark, awkward_source
):
    df = with_random_folds(build_wide_base_features(read_sales(spark, awkward_source)))
    assert_scores_equal_refitting(Splits.of(df, COLLINEAR, "label"))


def test_fitting_and_scoring_all_folds_takes_at_most_three_scans(spark, awkward_source):
    df = with_random_folds(build_wide_base_features(read_sales(spark, awkward_source)))
    tracked_df, rows_read = with_read_counter(df)
    splits = Splits.of(tracked_df, COLLINEAR, "onehot")
    rows_read.value = 0
    assert len(splits.linear_scores()) == 5
    assert rows_read.value <= 3 * df.count()
