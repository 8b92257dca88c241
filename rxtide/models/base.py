"""Shared demand model components: a feature set, an encoder fitted on training data, and a regressor."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import fill_null
from rxtide.operators.cleaning import has_columns, existing_columns
from rxtide.operators.encoding import UNSEEN_CODES, Scaler, Vocabulary, code_column
from rxtide.operators.features import GroupTotals
from rxtide.operators.joins import Lookup, join_lookups
from rxtide.session import run_concurrently

PREDICTION_COLUMN = "prediction"


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns.

    ``means`` maps target-encoded numeric features (mean units per group) to their grouping keys. They are fitted on
    training data only, to prevent label leakage. ``missing`` fills numeric nulls; None imputes the training mean.
    """

    name: str
    numeric: Sequence[str]
    text: Sequence[str] = ()
    means: Mapping[str, Sequence[str]] = field(default_factory=dict)
    missing: float | None = 0.0

    @property
    def groupings(self) -> list[Sequence[str]]:
        """The grouping keys needed to fit group means and category codes."""
        return [*self.means.values(), *([name] for name in self.text)]

    def available_in(self, df: DataFrame) -> "FeatureSet":
        means = {
            name: keys for name, keys in self.means.items() if has_columns(df, *keys)
        }
        numeric = [name for name in self.numeric if name in df.columns or name in means]
        return replace(
            self, numeric=numeric, text=existing_columns(df, self.text), means=means
        )


@dataclass(frozen=True)
class Inputs:
    """A regressor's input columns: standardized numeric features, and category codes with their cardinalities."""

    numeric: Sequence[str]
    categorical: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]


class Stage(ABC):
    """A fitted pipeline stage that joins its lookup tables and then applies a row-wise transformation.

    Separating the two lets a forecast join once per series and then compute each day.
    """

    def look_up(self, df: DataFrame) -> DataFrame:
        return df

    @abstractmethod
    def compute(self, df: DataFrame) -> DataFrame: ...

    def transform(self, df: DataFrame) -> DataFrame:
        return self.compute(self.look_up(df))


Learner = Callable[[DataFrame, Inputs], Stage]


@dataclass(frozen=True, eq=False)
class Encoder(Stage):
    """Transforms features into a regressor's ``inputs``, using only statistics fitted on the training data.

    Text columns become numeric codes with ``label`` or ``ordinal`` encoding, and indicators with ``onehot``.
    """

    features: FeatureSet
    encoding: str
    means: Sequence[Lookup]
    vocabulary: Vocabulary | None
    scaler: Scaler

    @classmethod
    def fit_lookups(
        cls, df: DataFrame, features: FeatureSet, encoding: str
    ) -> "Encoder":
        """Fit group means and the vocabulary in one scan.

        The result supports ``look_up``; call ``fit_scaling`` to finish fitting it.
        """
        features = features.available_in(df)
        totals = GroupTotals.of(df, features.groupings) if features.groupings else None
        return cls.from_totals(totals, features, encoding)

    @classmethod
    def from_totals(
        cls, totals: GroupTotals | None, features: FeatureSet, encoding: str
    ) -> "Encoder":
        """Fit like ``fit_lookups``, using precomputed totals for the feature set's ``groupings``."""
        if encoding not in UNSEEN_CODES:
            raise ValueError(
                f"The encoding must be one of {list(UNSEEN_CODES)}, not {encoding!r}."
            )
        if not features.groupings:
            return cls(features, encoding, [], None, Scaler({}, {}))
        means, vocabulary = run_concurrently(
            totals.table.sparkSession,
            [
                lambda: totals.means(features.means) if features.means else [],
                lambda: (
                    Vocabulary.fit(totals.table, features.text)
                    if features.text
                    else None
                ),
            ],
        )
        return cls(features, encoding, means, vocabulary, Scaler({}, {}))

    def fit_scaling(self, joined_df: DataFrame, standardize: bool = True) -> "Encoder":
        """Fit the scaler on all numeric inputs, including group means and codes, from training data after ``look_up``.

        Values are left unscaled if ``standardize`` is False and mean imputation is not required.
        """
        numeric_columns = self.numbers
        if not standardize and self.features.missing is not None:
            return replace(
                self,
                scaler=Scaler(
                    dict.fromkeys(numeric_columns, 0.0),
                    dict.fromkeys(numeric_columns, 1.0),
                ),
            )
        return replace(
            self, scaler=Scaler.fit(self.aligned(joined_df), numeric_columns)
        )

    @property
    def numbers(self) -> list[str]:
        """The numeric columns to scale."""
        return [
            *self.features.numeric,
            *(() if self.encoding == "onehot" else self.code_columns),
        ]

    @property
    def code_columns(self) -> list[str]:
        return [code_column(name) for name in self.features.text]

    @property
    def feature_order(self) -> list[str]:
        """The feature names in the same order as ``inputs.columns``."""
        return [*self.features.numeric, *self.features.text]

    @property
    def inputs(self) -> Inputs:
        cardinalities = (
            self.vocabulary.sizes
            if self.vocabulary and self.encoding == "onehot"
            else {}
        )
        categorical = {
            code_column(name): cardinality
            for name, cardinality in cardinalities.items()
        }
        return Inputs([f"scaled_{name}" for name in self.scaler.means], categorical)

    @property
    def lookups(self) -> list[Lookup]:
        return [*self.means, *(self.vocabulary.lookups() if self.vocabulary else ())]

    def look_up(self, df: DataFrame) -> DataFrame:
        join_keys = {
            *self.features.text,
            *(key for lookup in self.means for key in lookup.keys),
        }
        df = df.withColumns(
            {key: F.lit(None).cast("string") for key in join_keys - set(df.columns)}
        )
        df = join_lookups(df.drop(*self.features.means), self.lookups)
        if self.vocabulary is None:
            return df
        codes = {
            name: fill_null(name, UNSEEN_CODES[self.encoding])
            for name in self.code_columns
        }
        return df.withColumns(self.vocabulary.listed_codes()).withColumns(codes)

    def compute(self, df: DataFrame) -> DataFrame:
        scaled_columns = (
            fill_null(self.scaler.scaled(name), 0.0) for name in self.scaler.means
        )
        return self.aligned(df).withColumns(
            dict(zip(self.inputs.numeric, scaled_columns))
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Add any missing numeric feature columns and fill nulls with ``features.missing``."""
        fill_value = F.lit(self.features.missing).cast("double")
        input_columns = set(df.columns)
        return df.withColumns(
            {
                name: (
                    F.coalesce(name, fill_value)
                    if name in input_columns
                    else fill_value
                )
                for name in self.features.numeric
            }
        )


@dataclass(frozen=True, eq=False)
class DemandModel(Stage):
    """An encoder followed by a regressor. ``transform`` adds an unrounded ``prediction`` of units sold."""

    encoder: Encoder
    regressor: Stage

    def look_up(self, df: DataFrame) -> DataFrame:
        return self.regressor.look_up(self.encoder.look_up(df))

    def compute(self, df: DataFrame) -> DataFrame:
        return self.regressor.compute(self.encoder.compute(df))
