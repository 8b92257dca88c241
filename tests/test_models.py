"""Test models against NumPy reference implementations on the same data and check held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from rxtide.models import datasets, evaluation, kernel, linear, moments, sparse, trees
from rxtide.models.base import FeatureSet
from rxtide.models.training import Experiment, Splits
from rxtide.operators.cleaning import UnusableSalesError
from rxtide.operators.features import FOCUSED_NUMERIC, FOCUSED_TEXT, HISTORY_FEATURES
from rxtide.plans import training
from rxtide.schema import NUMERIC_FACTORS, TEXT_COLUMNS
from rxtide.session import ABSORBED_COLUMNS_SETTING, MAX_EQUATIONS, MAX_INDICATORS
from rxtide.sources.tables import read_sales
from tests.helpers import (
    make_sales_df,
    make_sales_rows,
    run_named_sql,
    values,
    write_tables,
)

# The pharmacy mean is collinear with the one-hot pharmacy columns, so the optimal weights are not unique.
CATEGORICAL_FEATURE_SET = FeatureSet(
    "test",
    numeric=["effectiveness_rating", "pharmacy_mean"],
    text=["pharmacy_name", "drug_id", "center_type"],
    means={"pharmacy_mean": ["pharmacy_name"]},
)


def standardize(pdf, train_pdf=None):
    train_pdf = pdf if train_pdf is None else train_pdf
    return ((pdf - train_pdf.mean()) / train_pdf.std(ddof=0).replace(0, np.inf)).astype(
        float
    )


def least_squares(train_pdf, label, test_pdf, ridge=0.0):
    x = standardize(train_pdf).to_numpy()
    augmented_system = np.vstack([x, np.sqrt(ridge) * np.eye(x.shape[1])]), np.append(
        label - label.mean(), np.zeros(x.shape[1])
    )
    weights = np.linalg.lstsq(*augmented_system)[0]
    return label.mean() + standardize(test_pdf, train_pdf).to_numpy() @ weights, weights


def rmse(label, prediction):
    return np.sqrt(np.mean((label - prediction) ** 2))


def r2(label, prediction):
    return 1 - rmse(label, prediction) ** 2 / np.var(label)


@pytest.fixture(scope="module")
def focused(small_source):
    return run_named_sql(small_source, "focused_features")


@pytest.fixture(scope="module")
def held_out(focused):
    """Return a function mapping a ridge penalty to labels and out-of-fold predictions per contiguous fold."""

    def predict(ridge=0.0):
        x = focused[datasets.LABEL_FREE.numeric]
        y = focused.units_sold
        folds = np.array_split(np.arange(len(x)), 5)
        return [
            (
                y[test_idx],
                least_squares(
                    x.drop(test_idx), y.drop(test_idx), x.loc[test_idx], ridge
                )[0],
            )
            for test_idx in folds
        ]

    return predict


@pytest.fixture(scope="module")
def linear_scores(spark, small_source):
    return training.fit_linear(spark, small_source).orderBy("row_id").toPandas()


def test_linear_model_matches_least_squares_without_label_leakage(
    linear_scores, focused, small_source
):
    pdf = focused.merge(
        run_named_sql(small_source, "labelled_sales")[
            ["row_id", "drug_id", "sale_date"]
        ]
    )
    is_train = ~linear_scores.is_test
    series = pdf.sort_values(["sale_date", "row_id"]).groupby(
        ["pharmacy_name", "drug_id"]
    )
    for name in ("stock_turnover_ratio", "rolling_7day_mean"):
        pdf[name] = series[name].shift().fillna(0)
    groups = pdf.units_sold.where(is_train).groupby([pdf.province, pdf.drug_id])
    pdf["province_drug_avg"] = groups.transform("mean").fillna(0)
    for name in FOCUSED_TEXT:
        levels = sorted(set(pdf[name][is_train].dropna()))
        pdf[name] = (
            pdf[name].map({level: code for code, level in enumerate(levels)}).fillna(0)
        )
    x = pdf[[*FOCUSED_NUMERIC, *FOCUSED_TEXT]]
    expected, _ = least_squares(x[is_train], pdf.units_sold[is_train], x)
    np.testing.assert_allclose(linear_scores.prediction, expected, atol=1e-6)
    assert linear_scores.is_test.mean() == pytest.approx(0.2, abs=0.025)


@pytest.mark.parametrize(
    "job", [training.fit_forest, training.fit_boosted, training.fit_kernel]
)
def test_nonlinear_models_outperform_linear_model_and_baselines(
    spark, small_source, linear_scores, focused, job
):
    scores = job(spark, small_source).orderBy("row_id").toPandas()
    is_test, label = scores.is_test, scores.units_sold
    assert is_test.equals(linear_scores.is_test)
    assert np.isfinite(scores.prediction).all()
    if job is training.fit_forest:
        assert scores.prediction.between(
            label[~is_test].min(), label[~is_test].max()
        ).all()
    assert rmse(label[~is_test], scores.prediction[~is_test]) < rmse(
        label[~is_test], linear_scores.prediction[~is_test]
    )
    baseline_rmses = rmse(label[is_test], label[~is_test].mean()), rmse(
        label[is_test], focused.prev_day_sales[is_test]
    )
    assert rmse(label[is_test], scores.prediction[is_test]) < min(baseline_rmses)


def test_model_confidence_uses_test_rows_per_pharmacy(
    spark, small_source, linear_scores, focused
):
    actual = (
        training.model_confidence(spark, small_source)
        .toPandas()
        .set_index("pharmacy_name")
        .sort_index()
    )
    test_pdf = linear_scores[linear_scores.is_test]
    errors = (
        (test_pdf.units_sold - test_pdf.prediction).abs().groupby(focused.pharmacy_name)
    )
    assert actual.row_count.to_dict() == errors.size().to_dict()
    np.testing.assert_allclose(actual.mae, errors.mean())


def test_split_is_independent_of_partitioning_and_handles_small_tables(spark):
    ids_df = spark.range(500).toDF("row_id")
    splits = (
        values(evaluation.with_test_split(df), "is_test", by="row_id")
        for df in (ids_df, ids_df.repartition(7))
    )
    assert next(splits) == next(splits)
    assert values(
        evaluation.with_test_split(ids_df.where("row_id < 9")).where("is_test"),
        "row_id",
    ) == [8]


@pytest.mark.parametrize("count", [3, 12, 9001])
def test_contiguous_folds_handle_sparse_and_negative_ids(any_spark, count):
    df = any_spark.range(count).select(
        (F.col("id") * F.col("id") - 5000).alias("row_id")
    )
    expected = [
        fold
        for fold, indices in enumerate(np.array_split(range(count), 5), start=1)
        for _ in indices
    ]
    assert values(evaluation.with_contiguous_folds(df), "fold", by="row_id") == expected


def test_ridge_and_lasso_satisfy_optimality_conditions(spark, small_source, focused):
    coefficients = (
        training.fit_regularized(spark, small_source)
        .toPandas()
        .set_index(["model", "feature"])
        .coefficient
    )
    feature_names = datasets.LABEL_FREE.numeric
    label = focused.units_sold
    x = standardize(focused[feature_names])
    lasso = coefficients["lasso"][feature_names]
    _, ridge = least_squares(
        focused[feature_names], label, focused[feature_names], ridge=1.0
    )
    np.testing.assert_allclose(coefficients["ridge"][feature_names], ridge, atol=1e-8)
    negative_gradient = x.T @ (label - label.mean() - x @ lasso) / len(x)
    np.testing.assert_allclose(
        negative_gradient[lasso != 0], np.sign(lasso[lasso != 0]), atol=1e-8
    )
    assert 0 < (lasso == 0).sum() == (negative_gradient[lasso == 0].abs() <= 1).sum()
    assert list(coefficients[:, "intercept"]) == pytest.approx([label.mean()] * 2)


def test_cross_validation_matches_five_separate_fits(any_spark, small_source, held_out):
    folds = training.cross_validate(any_spark, small_source).orderBy("fold").toPandas()
    scores = [r2(*fold) for fold in held_out()]
    assert list(folds.test_rows) == [len(label) for label, _ in held_out()]
    assert list(folds.r2) == pytest.approx(scores)
    assert (folds.mean_r2[0], folds.std_r2[0]) == pytest.approx(
        (np.mean(scores), np.std(scores))
    )


def test_tuning_scores_all_candidates_and_flags_best(
    spark, small_source, held_out, tmp_path
):
    grid = training.tune_model(spark, small_source, str(tmp_path)).toPandas()
    for candidate in grid[grid.model == "ridge"].itertuples():
        assert candidate.mean_r2 == pytest.approx(
            np.mean([r2(*fold) for fold in held_out(candidate.setting)])
        )
    assert grid.mean_r2[grid.model == "forest"].between(0, 1).sum() == 2
    (best,) = grid[grid.is_best].itertuples()
    assert best.mean_r2 == grid.mean_r2.max()
    catalog_df = spark.read.parquet(str(tmp_path / "models/catalog"))
    assert values(catalog_df, "name") == [f"tuned_{best.model}_{best.setting}"]


def test_residual_summary_uses_out_of_fold_residuals(spark, small_source, held_out):
    actual = (
        training.residual_summary(spark, small_source).orderBy("bin_index").toPandas()
    )
    residuals = np.concatenate([label - prediction for label, prediction in held_out()])
    counts, edges = np.histogram(residuals, 20)
    assert list(actual.row_count) == list(counts)
    assert [*actual.bin_low, actual.bin_high.iloc[-1]] == pytest.approx(list(edges))
    assert (actual.mean_residual[0], actual.std_residual[0]) == pytest.approx(
        (residuals.mean(), residuals.std(ddof=1))
    )


def test_permutation_importance_matches_theoretical_value(spark, small_source, focused):
    actual = (
        training.permutation_importance(spark, small_source)
        .toPandas()
        .set_index("feature")
    )
    x = focused[datasets.LABEL_FREE.numeric]
    expected = (
        2 * least_squares(x, focused.units_sold, x)[1] ** 2 / np.var(focused.units_sold)
    )
    np.testing.assert_allclose(
        actual.importance[x.columns], expected, rtol=0.1, atol=0.005
    )
    assert actual.sort_values("importance_rank").importance.is_monotonic_decreasing


def test_one_hot_coefficients_minimize_squared_error(spark, awkward_source):
    actual = (
        training.coefficient_importance(spark, awkward_source)
        .toPandas()
        .set_index("feature")
    )
    sales_pdf = run_named_sql(awkward_source, "series_sales")
    numeric_pdf = sales_pdf[list(NUMERIC_FACTORS)]
    one_hot_pdf = pd.get_dummies(
        sales_pdf[list(TEXT_COLUMNS)], prefix_sep="=", dtype=float
    )
    x = standardize(numeric_pdf.fillna(numeric_pdf.median())).join(one_hot_pdf)
    assert sorted(actual.index) == sorted([*x.columns, "intercept"])
    prediction = x @ actual.coefficient[x.columns] + actual.coefficient["intercept"]
    np.testing.assert_allclose(
        prediction, least_squares(x, sales_pdf.units_sold, x)[0], atol=1e-6
    )
    ranked = actual.dropna().sort_values("absolute_rank")
    assert list(ranked.absolute_rank) == list(range(1, len(x.columns) + 1))
    assert ranked.coefficient.abs().is_monotonic_decreasing


@pytest.mark.parametrize(
    "count", [1, 2, 3], ids=["one absorbed", "two absorbed", "all absorbed"]
)
@pytest.mark.parametrize("null_levels", [False, True])
def test_absorbed_fixed_effects_minimize_squared_error(
    spark, awkward_source, count, null_levels
):
    features = FeatureSet(
        "test", ["effectiveness_rating"], CATEGORICAL_FEATURE_SET.text
    )
    session = spark.newSession()
    session.conf.set(MAX_INDICATORS.setting, 0)
    session.conf.set(ABSORBED_COLUMNS_SETTING, ", ".join(features.text[:count]))
    sales_df = read_sales(session, awkward_source).dropna(
        subset=["units_sold", *([] if null_levels else features.text)]
    )
    model = Experiment.prepare(sales_df, features, "onehot").fit(linear.fit_linear)
    assert len(model.regressor.absorbed) == count
    scored_pdf = (
        model.transform(sales_df)
        .select("units_sold", "prediction", *features.numeric, *features.text)
        .toPandas()
    )
    x = pd.get_dummies(scored_pdf.iloc[:, 2:], dtype=float).fillna(0)
    optimal_rmse = rmse(
        scored_pdf.units_sold, least_squares(x, scored_pdf.units_sold, x)[0]
    )
    assert rmse(scored_pdf.units_sold, scored_pdf.prediction) == pytest.approx(
        optimal_rmse, rel=1e-6
    )


def test_fit_raises_when_solver_does_not_converge(spark, awkward_source, monkeypatch):
    session = spark.newSession()
    session.conf.set(ABSORBED_COLUMNS_SETTING, "pharmacy_name, drug_id")
    sales_df = read_sales(session, awkward_source).dropna(subset="units_sold")
    experiment = Experiment.prepare(sales_df, CATEGORICAL_FEATURE_SET, "onehot")
    monkeypatch.setattr(linear, "MAX_SWEEPS", 1)
    monkeypatch.setattr(moments, "LASSO_SWEEPS", 1)
    with pytest.raises(moments.ConvergenceError):
        experiment.fit(linear.fit_linear)
    with pytest.raises(moments.ConvergenceError):
        moments.moments_of(experiment.design, experiment.encoder.inputs).lasso(0.01)
    monkeypatch.setattr(sparse, "MAX_STEPS", 1)
    session.conf.set(MAX_EQUATIONS.setting, 0)
    with pytest.raises(moments.ConvergenceError, match="steps"):
        experiment.fit(linear.fit_linear)


def test_target_encoding_does_not_leak_labels_across_folds(spark):
    unique_drug_columns = {
        "drug_id": F.col("row_id").cast("string"),
        "units_sold": F.pmod(F.xxhash64("row_id"), 100),
    }
    df = evaluation.with_random_folds(
        spark.range(300).toDF("row_id").withColumns(unique_drug_columns)
    )
    features = FeatureSet("test", ["drug_mean"], means={"drug_mean": ["drug_id"]})
    assert (
        max(
            Splits.of(df, features, "onehot").cross_validate(
                {"linear": linear.fit_linear}
            )["linear"]
        )
        <= 0
    )


def test_tree_importance_ranks_all_features(spark, small_source):
    actual = (
        training.tree_importance(spark, small_source)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert sorted(actual.feature) == sorted([*FOCUSED_NUMERIC, *FOCUSED_TEXT])
    assert list(actual.importance_rank) == list(range(1, 21))
    assert actual.importance.is_monotonic_decreasing and actual.importance.min() >= 0
    assert actual.importance.sum() == pytest.approx(1)
    assert actual.importance[actual.feature.isin(HISTORY_FEATURES)].sum() > 0.2


def test_grade_thresholds_are_exclusive(spark):
    scores_df = spark.createDataFrame(
        [(r2,) for r2 in (-1.0, 0.4, 0.41, 0.6, 0.61, 0.8, 0.81)], "r2 double"
    )
    expected = ["POOR", "POOR", "MODERATE", "MODERATE", "GOOD", "GOOD", "EXCELLENT"]
    assert (
        values(
            scores_df.withColumn("grade", evaluation.grade(F.col("r2"))),
            "grade",
            by="r2",
        )
        == expected
    )


def test_large_forest_bootstraps_each_tree_from_all_rows(spark, tmp_path):
    df = spark.range(40_000).toDF("row_id").withColumn("x", F.col("row_id") % 8)
    df = df.withColumn("units_sold", (F.col("x") - 4) ** 2 + F.col("row_id") % 3)
    model = Experiment.prepare(df, FeatureSet("test", ["x"])).fit(trees.fit_forest)
    _, forest = model.regressor.pipeline.stages
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getSeed()) == (100, 10, 42)
    forest.write().session(spark).save(str(tmp_path / "forest"))
    root_nodes_df = spark.read.parquet(str(tmp_path / "forest/data")).where(
        "nodeData.id = 0"
    )
    assert values(root_nodes_df, "nodeData.rawCount") == pytest.approx(
        [40_000] * 100, rel=0.03
    )
    predictions = values(
        model.transform(df).select("x", "prediction").distinct(), "prediction", by="x"
    )
    assert predictions == pytest.approx([(x - 4) ** 2 + 1 for x in range(8)], abs=0.05)


def test_kernel_model_outperforms_linear_model_on_quadratic_data(spark):
    x = F.col("row_id") % 40 / 10
    level = (F.col("row_id") % 3).cast("string")
    df = spark.range(1200).toDF("row_id").withColumns({"x": x, "level": level})
    units = (x - 2) ** 2 * 20 + F.when(level == "1", 9).otherwise(0)
    df = evaluation.with_test_split(df.withColumn("units_sold", units))
    experiment = Experiment.prepare(df, FeatureSet("test", ["x"], ["level"]), "onehot")
    kernel_trial = experiment.trial(kernel.fit_kernel)
    assert (
        kernel_trial.metrics.r2
        > 0.98
        > 0.2
        > experiment.trial(linear.fit_linear).metrics.r2
    )
    assert (
        kernel_trial.model.transform(df)
        .select("x", "level", "prediction")
        .distinct()
        .count()
        == 120
    )


def test_regression_metrics_match_known_values(spark):
    scored_df = make_sales_df(
        spark,
        {"units_sold": 0, "price_per_unit": 1.0},
        {"units_sold": 10, "price_per_unit": 8.0},
    )
    scored_df = scored_df.withColumnRenamed("price_per_unit", "prediction")
    metrics = evaluation.regression_metrics(scored_df).first()
    expected = {"mse": 2.5, "mae": 1.5, "r2": 0.9, "mape": 10, "confidence": 0.9}
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)
    assert metrics.r2 == pytest.approx(
        RegressionEvaluator(labelCol="units_sold", metricName="r2").evaluate(scored_df)
    )


@pytest.mark.parametrize(
    "job", [training.train_basic_models, training.train_demand_models]
)
def test_training_raises_without_labelled_rows(spark, tmp_path, job):
    with pytest.raises(UnusableSalesError):
        job(
            spark,
            write_tables(
                tmp_path, pharmacy_sales=make_sales_rows({"units_sold": None})
            ),
        )
