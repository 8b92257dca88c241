"""Serve demand models, building for each request the features its model was trained on."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from rxtide.domain import TRAINING_PROFILE
from rxtide.functions.seasons import drug_category
from rxtide.models import datasets
from rxtide.models.base import DemandModel
from rxtide.models.history import SalesHistory
from rxtide.models.linear import fit_linear
from rxtide.models.store import ModelStore, SavedModel
from rxtide.models.training import Experiment
from rxtide.operators.cleaning import (
    check_columns,
    clean,
    existing_columns,
    select_or_null,
)
from rxtide.operators.request_features import (
    SERIES_HISTORY,
    daily_history,
    proxy_features,
    with_request_features,
    with_series_history,
)
from rxtide.operators.series import series_sales
from rxtide.schema import LABEL, ROW_ID, SERIES
from rxtide.sources.files import get_path_summary
from rxtide.sources.tables import read_sales, sales_path
from rxtide.workspace import join_path

log = logging.getLogger(__name__)

MAIN_MODEL = "pharmacy_linear"
VARIANT_BY_FEATURE_SET = {
    features.name: variant for variant, features in datasets.STOCK_PROXIES.items()
}


@dataclass(frozen=True, eq=False)
class RequestModel:
    """A named model and, if it uses lag features, the ``daily_history`` to compute them from."""

    name: str
    model: DemandModel
    history: DataFrame | None = None

    @classmethod
    def of(
        cls, saved_model: SavedModel, load_history: Callable[[], DataFrame]
    ) -> "RequestModel":
        """Wrap a saved model, loading the sales history only if the model needs it."""
        return cls(
            *saved_model, load_history() if needs_history(saved_model.model) else None
        )

    def look_up(self, requests: DataFrame, start_date_col: str) -> DataFrame:
        if self.history is not None:
            requests = with_series_history(requests, self.history, start_date_col)
        return self.model.look_up(
            requests.withColumn(
                "drug_category", drug_category("atc_code", TRAINING_PROFILE)
            )
        )

    def compute(self, df: DataFrame, date_col: str) -> DataFrame:
        if variant := VARIANT_BY_FEATURE_SET.get(self.model.encoder.features.name):
            return self.model.compute(df.withColumns(proxy_features(variant, date_col)))
        return self.model.compute(with_request_features(df, date_col))


class LiveSales:
    """Sales history for a long-running service, reloaded whenever the source files change."""

    def __init__(self, spark: SparkSession, source: str) -> None:
        self.spark = spark
        self.path = sales_path(spark, source)
        self._opened = lru_cache(1)(self._open)

    def history_for(self, requests: DataFrame) -> DataFrame:
        """Return the current ``daily_history`` for only the series referenced by ``requests``."""
        return self._opened(get_path_summary(self.spark, self.path)).asked_by(requests)

    def _open(self, _cache_key: object) -> SalesHistory:
        """Load series sales, imputing missing stock as in training. A new ``_cache_key`` recomputes the median."""
        sales = check_columns(read_sales(self.spark, self.path))
        selected_df = select_or_null(
            sales,
            ROW_ID,
            *SERIES,
            "sale_date",
            LABEL,
            *existing_columns(sales, ["available_stock"]),
        )
        return SalesHistory(series_sales(clean(selected_df)))


def needs_history(model: DemandModel) -> bool:
    """Return whether the model was trained on actual sales lags rather than proxy estimates."""
    features = model.encoder.features
    return features.name not in VARIANT_BY_FEATURE_SET and not set(
        SERIES_HISTORY
    ).isdisjoint(features.numeric)


def newest_model(
    store: ModelStore, name: str | None, sales: LiveSales, requests: DataFrame
) -> RequestModel | None:
    """Like ``load_serving_model``, but load the current model and sales for one streaming micro-batch."""
    saved_model = _load_if_usable(store, name)
    return saved_model and RequestModel.of(
        saved_model, lambda: sales.history_for(requests)
    )


def load_serving_model(
    spark: SparkSession, source: str, root: str | None, name: str | None = None
) -> RequestModel | None:
    """Load a saved model for scoring requests, with sales history from ``source``.

    Return None to fall back to the demand rule if there is no store or it has no usable model. A model requested by
    name must exist.
    """
    saved_model = (
        None if root is None else _load_if_usable(ModelStore(spark, root), name)
    )
    return saved_model and RequestModel.of(
        saved_model,
        lambda: daily_history(
            datasets.build_focused_history(read_sales(spark, source))
        ),
    )


def load_or_train_main_model(
    spark: SparkSession,
    source: str,
    output_dir: str,
    root: str | None = None,
    name: str | None = None,
) -> RequestModel | None:
    """Like ``load_serving_model``, but train the main linear model on all sales and save it if no store is given."""
    if root is not None:
        return load_serving_model(spark, source, root, name)
    history = datasets.build_focused_history(read_sales(spark, source))
    store = ModelStore(spark, join_path(output_dir, "models"))
    experiment = Experiment.prepare(
        datasets.remove_label_leakage(history), datasets.FOCUSED
    )
    store.save_trial(MAIN_MODEL, experiment.trial(fit_linear, in_sample=True))
    return RequestModel.of(store.load(MAIN_MODEL), lambda: daily_history(history))


def _load_if_usable(store: ModelStore, name: str | None) -> SavedModel | None:
    saved_model = store.find() if name is None else store.load(name)
    if saved_model is None:
        log.warning(
            "%s holds no usable model, so requests are answered by the demand rule",
            store.root,
        )
    return saved_model
