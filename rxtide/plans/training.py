"""Jobs that train, compare and explain demand models."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.demand import rule_based_demand
from rxtide.models import (
    datasets,
    evaluation,
    importance,
    kernel,
    linear,
    training,
    trees,
)
from rxtide.models.base import PREDICTION_COLUMN, Learner
from rxtide.models.evaluation import (
    FOLD_NUMBERS,
    FOLDS,
    with_contiguous_folds,
    with_random_folds,
    with_test_split,
)
from rxtide.models.moments import moments_of
from rxtide.models.monitoring import release_errors
from rxtide.models.releases import release_models
from rxtide.models.serving import MAIN_MODEL
from rxtide.models.store import ModelStore
from rxtide.models.training import Experiment, LinearFolds
from rxtide.operators import features
from rxtide.operators.cleaning import (
    check_columns,
    drop_null_rows,
    has_columns,
    impute_median,
    require_rows,
)
from rxtide.operators.demand_factors import season_category_matrix
from rxtide.operators.series import get_latest_sale_date, series_sales
from rxtide.schema import LABEL, NUMERIC_FACTORS
from rxtide.sources.reports import write_report
from rxtide.sources.tables import read_sales
from rxtide.workspace import join_path, output_folder, create_literal_df

LEARNERS = {
    "linear": linear.fit_linear,
    "forest": partial(trees.fit_forest, side_by_side=FOLDS + 1),
    "kernel": kernel.fit_kernel,
}
RIDGE_PENALTIES = (1, 100, 10_000)
FOREST_DEPTHS = (5, 10)
TUNING_TREES = 20


def train_demand_models(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    encoding: str = "label",
    leaky: bool = False,
) -> DataFrame:
    """Train and save linear, forest and kernel demand models on the focused feature set, and select the best.

    ``encoding`` is label, ordinal or onehot. Each model is saved to ``models`` as ``pharmacy_<model>`` right after
    evaluation. Publishes the leaderboard, the season-category matrix and, if the forest is best, its feature
    importances. ``leaky`` keeps the label in the features to show how much target leakage inflates the scores.
    """
    sales = read_sales(spark, source)
    output_dir = output_folder(spark, out_dir)
    store = ModelStore(spark, join_path(output_dir, "models"))
    dataset = with_random_folds(
        with_test_split(datasets.build_focused_dataset(sales, leaky))
    )
    leaderboard, trials = training.compare_learners(
        dataset,
        datasets.FOCUSED,
        LEARNERS,
        encoding,
        lambda name, trial: store.save_trial(f"pharmacy_{name}", trial),
    )
    tables = {"leaderboard": leaderboard}
    if has_columns(sales, "atc_code", "season"):
        tables["season_category_matrix"] = season_category_matrix(sales)
    if training.best(trials) == "forest":
        tables["feature_importance"] = importance.tree_importances(
            spark, trials["forest"].model
        )
    write_report(spark, output_dir, tables)
    return leaderboard


def train_basic_models(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    forest_depth: int = trees.FOREST_DEPTH,
) -> DataFrame:
    """Compare linear, forest and kernel regression using only numeric columns and global lag features.

    Publishes the leaderboard, each feature's null count and whether it was dropped as sparse, and the forest's top ten
    features by importance. Fails if no training rows remain.
    """
    features_df, profile = features.build_basic_features(
        check_columns(read_sales(spark, source)), leak_free=True
    )
    dataset = with_contiguous_folds(with_test_split(features_df), features.SEQUENCE)
    learners = LEARNERS | {"forest": partial(LEARNERS["forest"], depth=forest_depth)}
    leaderboard, trials = training.compare_learners(dataset, datasets.BASIC, learners)
    leaderboard = leaderboard.select(
        "model", "total_rows", "test_rows", "mse", "r2", "cv_r2_mean", "cv_r2_std"
    )
    tables = {
        "leaderboard": leaderboard,
        "missing_values": profile.select(
            "column_name", "null_count", F.col("is_sparse").alias("is_dropped")
        ),
        "feature_importance": importance.tree_importances(
            spark, trials["forest"].model
        ).filter("importance_rank <= 10"),
    }
    write_report(spark, out_dir, tables)
    return leaderboard


def release_model(
    spark: SparkSession,
    source: str,
    model_store: str | None = None,
    released_on: date | None = None,
) -> DataFrame:
    """Train the main linear model on all sales before ``released_on`` and release it to ``model_store`` for that date.

    ``released_on`` defaults to the day after the latest sale. ``serve_with_reload`` routes requests to the model from
    that date until the next release. Returns the release with its training metrics. Fails if there are no training rows.
    """
    sales = check_columns(read_sales(spark, source))
    released_on = released_on or get_latest_sale_date(sales) + timedelta(days=1)
    trials = release_models(
        ModelStore(spark, output_folder(spark, model_store)), sales, [released_on]
    )
    require_rows(len(trials))
    metrics = trials[released_on].metrics
    schema = {
        "name": "string",
        "released_on": "date",
        "training_rows": "bigint",
        "rmse": "double",
        "r2": "double",
    }
    return create_literal_df(
        spark,
        [(MAIN_MODEL, released_on, metrics.row_count, metrics.rmse, metrics.r2)],
        schema,
    )


def monitor_releases(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Evaluate each release on sales from its active period, against the demand rule and the previous release.

    ``model_store`` defaults to ``models`` in ``out_dir``. ``status`` flags releases that fail to load or underperform
    either baseline. The result is published as ``release_errors``.
    """
    output_dir = output_folder(spark, out_dir)
    errors = release_errors(
        ModelStore(spark, model_store or join_path(output_dir, "models")),
        read_sales(spark, source),
    )
    write_report(spark, output_dir, {"release_errors": errors})
    return errors


def fit_linear(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least-squares model on 80% of the sales, without target leakage, and score every row."""
    return _fit_and_predict(read_sales(spark, source), linear.fit_linear, scaled=False)


def fit_forest(spark: SparkSession, source: str) -> DataFrame:
    """Fit a random forest on the same split as ``fit_linear`` and score every row."""
    return _fit_and_predict(read_sales(spark, source), trees.fit_forest)


def fit_kernel(spark: SparkSession, source: str) -> DataFrame:
    """Fit RBF kernel regression on the same split as ``fit_linear`` and score every row."""
    return _fit_and_predict(read_sales(spark, source), kernel.fit_kernel)


def fit_boosted(spark: SparkSession, source: str) -> DataFrame:
    """Fit gradient-boosted trees on the same split as ``fit_linear`` and score every row."""
    return _fit_and_predict(read_sales(spark, source), trees.fit_boosted)


def fit_regularized(
    spark: SparkSession, source: str, penalty: float = 1.0
) -> DataFrame:
    """Return standardized ridge and lasso coefficients, showing which features each model retains."""
    experiment = Experiment.prepare(
        datasets.build_label_free_dataset(read_sales(spark, source)),
        datasets.LABEL_FREE,
    )
    moments = moments_of(experiment.design, experiment.encoder.inputs)
    feature_names = [*experiment.encoder.feature_order, importance.INTERCEPT]
    rows = [
        (model, name, coefficient)
        for model, weights in {
            "ridge": moments.least_squares(penalty),
            "lasso": moments.lasso(penalty),
        }.items()
        for name, coefficient in zip(
            feature_names, [*weights.tolist(), moments.intercept(weights)]
        )
    ]
    return create_literal_df(
        spark, rows, {"model": "string", "feature": "string", "coefficient": "double"}
    )


def cross_validate(spark: SparkSession, source: str) -> DataFrame:
    """Return the linear model's R2 on each of five contiguous folds, with the mean and standard deviation."""
    folds = LinearFolds.of(_prepare_cv_experiment(read_sales(spark, source)))
    scores = folds.scores()
    mean, stddev = training.spread(scores)
    rows = [
        (fold, folds.moments[fold].count, score, mean, stddev)
        for fold, score in zip(FOLD_NUMBERS, scores)
    ]
    schema = {
        "fold": "int",
        "test_rows": "bigint",
        "r2": "double",
        "mean_r2": "double",
        "std_r2": "double",
    }
    return create_literal_df(spark, rows, schema)


def tune_model(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate a grid of ridge penalties and forest depths, then refit the best model on all rows and save it."""
    experiment = _prepare_cv_experiment(read_sales(spark, source), scaled=True)
    folds = LinearFolds.of(experiment)
    learners = {
        ("ridge", penalty): partial(linear.fit_ridge, penalty=penalty)
        for penalty in RIDGE_PENALTIES
    }
    scores = {
        (model, penalty): training.spread(folds.scores(penalty))
        for model, penalty in learners
    }
    for depth in FOREST_DEPTHS:
        learners["forest", depth] = partial(
            trees.fit_forest, trees=TUNING_TREES, depth=depth
        )
        fold_learner = partial(learners["forest", depth], side_by_side=FOLDS)
        scores["forest", depth] = training.spread(experiment.fold_scores(fold_learner))

    best = max(scores, key=lambda candidate: scores[candidate][0])
    store = ModelStore(spark, join_path(output_folder(spark, out_dir), "models"))
    store.save(
        "tuned_{}_{}".format(*best), experiment.fit(learners[best]), r2=scores[best][0]
    )
    rows = [
        (*candidate, *score, candidate == best) for candidate, score in scores.items()
    ]
    schema = {
        "model": "string",
        "setting": "int",
        "mean_r2": "double",
        "std_r2": "double",
        "is_best": "boolean",
    }
    return create_literal_df(spark, rows, schema)


def tree_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank the focused features by the random forest's impurity-based importance."""
    return importance.tree_importances(
        spark, _split(read_sales(spark, source)).fit(trees.fit_forest)
    )


def coefficient_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank demand factors, including individual pharmacies and drugs, by their coefficients in one linear model."""
    dataset = impute_median(
        series_sales(check_columns(read_sales(spark, source))), NUMERIC_FACTORS
    )
    model = Experiment.prepare(dataset, datasets.RAW_FEATURES, "onehot").fit(
        linear.fit_linear
    )
    return importance.ranked_coefficients(importance.coefficients(spark, model))


def permutation_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank features by the drop in the linear model's R2 when each one is permuted."""
    return importance.shuffled_importances(
        datasets.build_label_free_dataset(read_sales(spark, source)),
        datasets.LABEL_FREE,
    )


def residual_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the bias, spread and histogram of the linear model's out-of-fold residuals."""
    return evaluation.residual_summary(
        LinearFolds.of(
            _prepare_cv_experiment(read_sales(spark, source))
        ).held_out_predictions()
    )


def rule_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Return per-pharmacy error metrics and confidence for the demand rule against actual sales."""
    sales = drop_null_rows(read_sales(spark, source), "pharmacy_name", LABEL)
    return evaluation.regression_metrics(
        sales.withColumn(PREDICTION_COLUMN, rule_based_demand()), "pharmacy_name"
    )


def model_confidence(spark: SparkSession, source: str) -> DataFrame:
    """Return per-pharmacy error metrics and confidence for the linear model on the test set."""
    dataset = with_test_split(datasets.build_focused_dataset(read_sales(spark, source)))
    model = Experiment.prepare(dataset, datasets.FOCUSED, scaled=False).fit(
        linear.fit_linear
    )
    test_df = drop_null_rows(dataset.filter(evaluation.IS_TEST), "pharmacy_name")
    return evaluation.regression_metrics(model.transform(test_df), "pharmacy_name")


def _split(sales: DataFrame, scaled: bool = True) -> Experiment:
    return Experiment.prepare(
        with_test_split(datasets.build_focused_dataset(sales)),
        datasets.FOCUSED,
        scaled=scaled,
    )


def _prepare_cv_experiment(sales: DataFrame, scaled: bool = False) -> Experiment:
    dataset = with_contiguous_folds(datasets.build_label_free_dataset(sales))
    return Experiment.prepare(dataset, datasets.LABEL_FREE, scaled=scaled)


def _fit_and_predict(
    sales: DataFrame, learner: Learner, scaled: bool = True
) -> DataFrame:
    experiment = _split(sales, scaled)
    return experiment.predictions(experiment.fit(learner))
