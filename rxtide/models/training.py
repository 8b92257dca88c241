"""Train, cross-validate and compare demand models."""

import logging
import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean, pstdev

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rxtide.models.base import (
    PREDICTION_COLUMN,
    DemandModel,
    Encoder,
    FeatureSet,
    Learner,
)
from rxtide.models.evaluation import (
    FOLD,
    FOLD_NUMBERS,
    IS_TEST,
    grade,
    regression_metrics,
)
from rxtide.models.folds import FoldSums
from rxtide.models.linear import LinearModel, fit_linear, solve
from rxtide.models.moments import Moments, merge_moments_except, moments_by, moments_of
from rxtide.models.splits import PartTotals
from rxtide.operators.cleaning import existing_columns, require_rows
from rxtide.operators.encoding import Scaler
from rxtide.schema import LABEL, ROW_ID
from rxtide.session import run_concurrently
from rxtide.workspace import create_literal_df, stage

log = logging.getLogger(__name__)

PASSTHROUGH_COLUMNS = (ROW_ID, LABEL, IS_TEST, FOLD)
LEADERBOARD_TYPES = {
    "model": "string",
    "total_rows": "bigint",
    "test_rows": "bigint",
    "mse": "double",
    "rmse": "double",
    "mae": "double",
    "r2": "double",
    "cv_r2_mean": "double",
    "cv_r2_std": "double",
}


@dataclass(frozen=True)
class Trial:
    """A fitted model with its ``regression_metrics`` and training time in seconds."""

    model: DemandModel
    metrics: Row
    seconds: float


@dataclass(frozen=True, eq=False)
class Experiment:
    """An encoded dataset shared across learners, with an encoder fitted on the training set only."""

    encoder: Encoder
    design: DataFrame

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: FeatureSet,
        encoding: str = "label",
        scaled: bool = True,
    ) -> "Experiment":
        """Build an experiment that holds out the ``is_test`` rows, or trains on all rows if that column is missing.

        Linear models derive feature scales from their own moments. Unless the weights need to be comparable, disable
        ``scaled`` to get the same predictions with one fewer pass.
        """
        if IS_TEST not in df.columns:
            df = df.withColumn(IS_TEST, F.lit(False))
        encoder = Encoder.fit_lookups(df.filter(~F.col(IS_TEST)), features, encoding)
        joined_df = _apply_encoder_lookups(df, encoder)
        return cls.of(
            joined_df, encoder.fit_scaling(joined_df.filter(~F.col(IS_TEST)), scaled)
        )

    @classmethod
    def of(cls, joined_df: DataFrame, encoder: Encoder) -> "Experiment":
        return cls(
            encoder,
            encoder.compute(joined_df).select(
                *existing_columns(joined_df, PASSTHROUGH_COLUMNS),
                *encoder.inputs.columns
            ),
        )

    def fit(self, learner: Learner) -> DemandModel:
        return DemandModel(
            self.encoder,
            learner(self.design.filter(~F.col(IS_TEST)), self.encoder.inputs),
        )

    def predictions(self, model: DemandModel) -> DataFrame:
        return model.regressor.transform(self.design).select(
            ROW_ID, LABEL, IS_TEST, PREDICTION_COLUMN
        )

    def trial(self, learner: Learner, in_sample: bool = False) -> Trial:
        """Fit a model and evaluate it on the test set, or on the training set if ``in_sample`` is true."""
        start_time = time.perf_counter()
        model = self.fit(learner)
        fit_seconds = time.perf_counter() - start_time
        predictions_df = model.regressor.transform(
            self.design.filter(F.col(IS_TEST) != in_sample)
        )
        return Trial(model, regression_metrics(predictions_df).first(), fit_seconds)

    def fold_scores(self, learner: Learner) -> list[float]:
        """Return the learner's out-of-fold R2 for each fold, reusing the existing encoding."""
        splits = [
            replace(self, design=self.design.withColumn(IS_TEST, F.col(FOLD) == fold))
            for fold in FOLD_NUMBERS
        ]
        trials = run_concurrently(
            self.design.sparkSession,
            [partial(split.trial, learner) for split in splits],
        )
        return [trial.metrics.r2 for trial in trials]


@dataclass(frozen=True, eq=False)
class LinearFolds:
    """Cross-validation for linear models, using per-fold moments computed in a single pass."""

    experiment: Experiment
    moments: Mapping[int, Moments]

    @classmethod
    def of(cls, experiment: Experiment) -> "LinearFolds":
        moments = moments_by(experiment.design, experiment.encoder.inputs, F.col(FOLD))
        return cls(experiment, {fold: moments[fold] for fold in FOLD_NUMBERS})

    def scores(self, ridge: float = 0.0) -> list[float]:
        """Return the out-of-fold R2 for each fold."""
        scores = []
        for fold, test_moments in self.moments.items():
            train_moments = merge_moments_except(self.moments, fold)
            weights = train_moments.least_squares(ridge)
            scores.append(
                test_moments.r2(
                    test_moments.squared_error(
                        train_moments.intercept(weights), weights
                    )
                )
            )
        return scores

    def held_out_predictions(self) -> DataFrame:
        """Return every row with its out-of-fold ``prediction``."""
        models = {
            fold: solve(
                merge_moments_except(self.moments, fold), self.experiment.encoder.inputs
            )
            for fold in self.moments
        }
        prediction_exprs = [
            F.when(F.col(FOLD) == fold, model.score()) for fold, model in models.items()
        ]
        return self.experiment.design.withColumn(
            PREDICTION_COLUMN, F.coalesce(*prediction_exprs)
        )


@dataclass(frozen=True, eq=False)
class Splits:
    """Train/test splits defined by ``fold`` and optionally ``is_test``. All their encoders are built from one scan."""

    rows: DataFrame
    totals: PartTotals
    encoding: str

    @classmethod
    def of(
        cls, df: DataFrame, features: FeatureSet, encoding: str = "label"
    ) -> "Splits":
        return cls(
            df,
            PartTotals.of(df, features, existing_columns(df, [FOLD, IS_TEST])),
            encoding,
        )

    def experiment(self, fold: int | None = None) -> Experiment:
        """Build an experiment that holds out ``fold`` (default: the test set) from both the encoder and the model."""
        is_held_out = F.col(IS_TEST) if fold is None else F.col(FOLD) == fold
        encoder = self.totals.encoder(~is_held_out, self.encoding)
        return Experiment.of(
            _apply_encoder_lookups(self.rows.withColumn(IS_TEST, is_held_out), encoder),
            encoder,
        )

    def cross_validate(self, learners: Mapping[str, Learner]) -> dict[str, list[float]]:
        """Return each learner's out-of-fold R2 for every fold."""

        def score_fold(fold: int) -> dict[str, float]:
            experiment = self.experiment(fold)
            return {
                name: experiment.trial(learner).metrics.r2
                for name, learner in learners.items()
            }

        scores_by_fold = run_concurrently(
            self.rows.sparkSession, [partial(score_fold, fold) for fold in FOLD_NUMBERS]
        )
        return {name: [scores[name] for scores in scores_by_fold] for name in learners}

    def linear_scores(self) -> list[float]:
        """Return the ``cross_validate`` scores for ``fit_linear``, using sums shared across folds where possible."""
        fold_sums = FoldSums.of(
            self.rows, self.totals.encoder(F.lit(True), self.encoding)
        )
        return (
            fold_sums.scores()
            if fold_sums
            else self.cross_validate({"linear": fit_linear})["linear"]
        )


def run_linear_trial(df: DataFrame, features: FeatureSet) -> Trial:
    """Fit least squares on all rows and report ``row_count``, ``rmse`` and ``r2``. Raise if the input is empty.

    The weights, feature scales and errors all come from cross-product sums computed in a single pass.
    """
    experiment = Experiment.prepare(df, features, scaled=False)
    start_time = time.perf_counter()
    encoder = experiment.encoder
    moments = moments_of(experiment.design, encoder.inputs)
    row_count = require_rows(moments.count)
    weights = moments.least_squares()
    scales, (*means, mean_units) = (
        moments.scales[:-1] * math.sqrt(row_count),
        moments.means.tolist(),
    )
    stddevs = np.divide(1, scales, out=np.zeros_like(scales), where=scales > 0)
    scaler = Scaler(
        dict(zip(encoder.numbers, means)), dict(zip(encoder.numbers, stddevs.tolist()))
    )
    regressor = LinearModel.of(encoder.inputs, mean_units, weights * stddevs)
    sse = max(moments.squared_error(moments.intercept(weights), weights), 0.0)
    metrics = Row(
        row_count=row_count, rmse=math.sqrt(sse / row_count), r2=moments.r2(sse)
    )
    return Trial(
        DemandModel(replace(encoder, scaler=scaler), regressor),
        metrics,
        time.perf_counter() - start_time,
    )


def compare_learners(
    df: DataFrame,
    features: FeatureSet,
    learners: Mapping[str, Learner],
    encoding: str = "label",
    on_trial: Callable[[str, Trial], object] | None = None,
) -> tuple[DataFrame, dict[str, Trial]]:
    """Train learners on the same split and return the leaderboard and trials. Requires ``is_test`` and ``fold``.

    The best model has the highest test R2, with ties going to the earlier learner. ``on_trial`` is called as soon as
    each model is evaluated, so a later failure does not lose completed results.
    """
    spark = df.sparkSession
    splits = Splits.of(df, features, encoding)

    def run_trials() -> dict[str, Trial]:
        experiment, trials = splits.experiment(), {}
        for name, learner in learners.items():
            trials[name] = experiment.trial(learner)
            log.info(
                "The %s model reached R2 %.4f in %.1f s",
                name,
                trials[name].metrics.r2,
                trials[name].seconds,
            )
            if on_trial is not None:
                on_trial(name, trials[name])
        return trials

    trials, cv_scores, total_rows = run_concurrently(
        spark, [run_trials, partial(splits.cross_validate, learners), df.count]
    )
    entries = [
        (
            name,
            total_rows,
            *(trial.metrics[key] for key in ("row_count", "mse", "rmse", "mae", "r2")),
            *spread(cv_scores[name]),
        )
        for name, trial in trials.items()
    ]
    leaderboard_df = create_literal_df(spark, entries, LEADERBOARD_TYPES)
    return (
        leaderboard_df.withColumns(
            {"grade": grade(F.col("r2")), "is_best": F.col("model") == best(trials)}
        ),
        trials,
    )


def best(trials: Mapping[str, Trial]) -> str:
    return max(trials, key=lambda name: trials[name].metrics.r2)


def spread(scores: Sequence[float]) -> tuple[float, float]:
    """Return the mean and population standard deviation of the fold scores."""
    return fmean(scores), pstdev(scores)


def _apply_encoder_lookups(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Join the lookups, staging the result only if a shuffle is needed. Broadcast joins are cheaper to recompute."""
    joined_df = encoder.look_up(df).select(
        *existing_columns(df, PASSTHROUGH_COLUMNS),
        *encoder.features.numeric,
        *encoder.code_columns
    )
    return (
        joined_df
        if all(lookup.is_small for lookup in encoder.lookups)
        else stage(joined_df)
    )
