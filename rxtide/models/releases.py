"""Release models and score each request with the release that was active when the request was received."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import constant, alias_columns
from rxtide.models import datasets
from rxtide.models.serving import MAIN_MODEL, LiveSales, RequestModel, needs_history
from rxtide.models.store import Entry, ModelStore, UnusableModelError
from rxtide.models.training import Trial, run_linear_trial
from rxtide.operators.calls import RECORD_KEY, predict_daily_demand
from rxtide.operators.features import impute_focused_features, build_unimputed_features
from rxtide.operators.request_features import with_series_history
from rxtide.operators.scoring import BY_MODEL, RULE_NAME, get_model_name
from rxtide.session import run_concurrently
from rxtide.sources.tables import append_new
from rxtide.workspace import materialize, create_literal_df, stage

log = logging.getLogger(__name__)

RELEASE = "released_on"
DAILY_PREDICTION_TYPES = {
    "payload_id": "bigint",
    "record_index": "int",
    "forecast_date": "date",
    "kind": "string",
    "model_date": "date",
    "raw_score": "double",
    "predicted_demand": "bigint",
    "model_name": "string",
}
DAILY_KEY = (*RECORD_KEY, "forecast_date")
FAILURE_TYPES = {
    "entry": "string",
    RELEASE: "date",
    "name": "string",
    "reason": "string",
}


class ReleaseServer:
    """Scores successive batches, picking up new releases and sales as they arrive.

    A release that fails to load is logged and appended to the table at ``failures``. Its requests fall back to the
    demand rule rather than an earlier release, so predictions never come from a superseded model.
    """

    def __init__(self, store: ModelStore, sales: LiveSales, failures: str) -> None:
        self.store = store
        self.sales = sales
        self.failures = failures
        self._reported: set[str] = set()

    def answer(self, validated_df: DataFrame) -> DataFrame:
        """Score the accepted records in the stored ``validate_records`` output, returning ``DAILY_PREDICTION_TYPES``.

        A record's history ends before both its first forecast date and the date it was received, so predictions do not
        depend on processing time. ``model_date`` and ``raw_score`` are null for rule-based predictions.
        """
        schedule = self.store.releases()
        records = validated_df.filter(F.col("error_code").isNull()).withColumn(
            RELEASE, active_release_date(list(schedule))
        )
        days = [day for (day,) in records.select(RELEASE).dropna().distinct().collect()]
        models, load_errors = load_releases(
            self.store, {day: schedule[day] for day in days}
        )
        self._report({schedule[day]: reason for day, reason in load_errors.items()})

        if any(needs_history(model.model) for model in models.values()):
            records = materialize(self._with_history(records))
        fallback_df = records.filter(
            F.col(RELEASE).isNull() | ~F.col(RELEASE).isin(list(models))
        )
        scored_dfs = [
            _score_records(records.filter(F.col(RELEASE) == day), model, day)
            for day, model in models.items()
        ]
        return reduce(DataFrame.union, scored_dfs, _score_records(fallback_df))

    def _report(self, load_errors: dict[Entry, str]) -> None:
        failures = [
            (entry.file, entry.released_on, entry.name, reason)
            for entry, reason in load_errors.items()
        ]
        if failures := [
            failure for failure in failures if failure[0] not in self._reported
        ]:
            append_new(
                create_literal_df(self.store.spark, failures, FAILURE_TYPES),
                self.failures,
                ["entry"],
            )
        for file, day, _, reason in failures:
            log.warning(
                "The release of %s fails to load, so the demand rule answers its calls: %s",
                day,
                reason,
            )
            self._reported.add(file)

    def _with_history(self, records: DataFrame) -> DataFrame:
        first_day = F.when(F.col("kind") == "range", F.col("start_date")).otherwise(
            F.col("target_date")
        )
        with_cutoff_df = records.withColumn(
            "known_before", F.least(first_day, F.col("received_at").cast("date"))
        )
        return with_series_history(
            with_cutoff_df, self.sales.history_for(records), "known_before"
        )


def release_models(
    store: ModelStore, sales: DataFrame, days: Sequence[date]
) -> dict[date, Trial]:
    """Train and release the main linear model for each date, using only the sales before that date.

    Dates with no training rows are skipped. Lag features only use earlier rows, so the series are sorted once for all
    dates. Medians, group means, category codes and scales are fitted separately for each release.
    """
    unimputed_df = stage(
        build_unimputed_features(sales.filter(F.col("sale_date") < max(days)))
    )

    def train_and_release(day: date) -> Trial | None:
        history_df = unimputed_df.filter(F.col("sale_date") < day)
        if history_df.isEmpty():
            return None
        trial = run_linear_trial(
            datasets.remove_label_leakage(impute_focused_features(history_df)),
            datasets.FOCUSED,
        )
        store.save_trial(MAIN_MODEL, trial, day)
        return trial

    trials = run_concurrently(
        store.spark, [partial(train_and_release, day) for day in days]
    )
    return {day: trial for day, trial in zip(days, trials) if trial}


def load_releases(
    store: ModelStore, entries: Mapping[date, Entry]
) -> tuple[dict[date, RequestModel], dict[date, str]]:
    """Return the models that loaded and the error messages of those that failed, both keyed by release date."""

    def try_load(entry: Entry) -> RequestModel | str:
        try:
            return RequestModel(*store.open(entry))
        except UnusableModelError as error:
            return str(error)

    results = dict(
        zip(
            entries,
            run_concurrently(
                store.spark, [partial(try_load, entry) for entry in entries.values()]
            ),
        )
    )
    models = {
        day: model for day, model in results.items() if isinstance(model, RequestModel)
    }
    return models, {day: reason for day, reason in results.items() if day not in models}


def active_release_date(days: list[date], as_of_col: str = "received_at") -> Column:
    """Return the latest release date in ``days`` on or before the date in ``as_of_col``, or null if there is none."""
    return F.array_max(
        F.filter(
            constant(days, "array<date>"),
            lambda day: day <= F.col(as_of_col).cast("date"),
        )
    )


def _score_records(
    records: DataFrame,
    model: RequestModel | None = None,
    model_date: date | None = None,
) -> DataFrame:
    is_model_scored = F.col("answered_by") == BY_MODEL
    output_columns = {
        "model_date": F.when(is_model_scored, F.lit(model_date).cast("date")),
        "raw_score": F.when(is_model_scored, F.col("raw_score")),
        "predicted_demand": F.col("predicted_demand"),
        "model_name": F.when(is_model_scored, get_model_name(model)).otherwise(
            RULE_NAME
        ),
    }
    return predict_daily_demand(records, model).select(
        *DAILY_KEY, "kind", *alias_columns(output_columns)
    )
