"""A file-based store of demand models, with a catalog table for their metadata.

A model is stored as a JSON description, Parquet tables and MLlib pipelines. Its catalog entry is written last, so only
fully written models are listed. Each entry is a separate file in a directory named after its release date. A corrupt
entry or model therefore does not affect the others, and the affected release can still be identified.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import fields, is_dataclass
from datetime import date, datetime, timezone
from functools import lru_cache
from itertools import count
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide import domain
from rxtide.models.base import DemandModel, Encoder, FeatureSet, Inputs
from rxtide.models.ensembles import BatchScorer
from rxtide.models.kernel import KernelModel
from rxtide.models.linear import LinearModel
from rxtide.models.training import Trial
from rxtide.models.trees import TreeModel
from rxtide.operators.encoding import Scaler, Vocabulary
from rxtide.operators.joins import Lookup
from rxtide.schema import to_ddl
from rxtide.sources import files
from rxtide.workspace import join_path, create_literal_df

log = logging.getLogger(__name__)

PREFERRED_NAME = "pharmacy"
MAX_CACHED_MODELS = 16
# Exceptions that can be raised when reading corrupt files or deserializing a corrupt model description.
CORRUPTION_ERRORS = (
    PySparkException,
    Py4JJavaError,
    AttributeError,
    ImportError,
    LookupError,
    TypeError,
    ValueError,
)
# Error message substrings that indicate a cluster failure or cancelled job, where the files may still be intact.
CLUSTER_ERROR_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "SparkContext was shut down",
    "stopped SparkContext",
    "InterruptedException",
    "InterruptedIOException",
    "ClosedByInterruptException",
    "ExecutorLostFailure",
    "FetchFailedException",
    "OutOfMemoryError",
    "ConnectException",
    "TimeoutException",
    "UnknownHostException",
)
COMMIT_MARKER = "_SUCCESS"
CATALOG_TYPES = {
    "name": "string",
    "saved_at": "timestamp",
    "released_on": "date",
    "r2": "double",
    "training_seconds": "double",
    "encoding": "string",
    "feature_set": "string",
    "feature_order": "array<string>",
    "lookups": "string",
    "folder": "string",
    "description": "string",
}
SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        BatchScorer,
        DemandModel,
        Encoder,
        FeatureSet,
        Inputs,
        KernelModel,
        LinearModel,
        Lookup,
        Scaler,
        TreeModel,
        Vocabulary,
    )
}
TRAINING_LOOKUPS = {
    "season_codes": domain.SEASON_CODES,
    "density_codes": domain.DENSITY_CODES,
    "income_codes": domain.INCOME_CODES,
    "drug_classes": {
        code: drug_class._asdict()
        for code, drug_class in domain.TRAINING_PROFILE.classes.items()
    },
}


class UnusableModelError(RuntimeError):
    """A saved model or its catalog entry is corrupt."""


class SavedModel(NamedTuple):
    name: str
    model: DemandModel


class Entry(NamedTuple):
    """Metadata for one catalog ``file``. A corrupt entry has only fields derived from its path and modification time."""

    file: str
    released_on: date
    saved_micros: int
    name: str | None = None
    folder: str | None = None
    description: str | None = None

    @property
    def precedence(self) -> tuple[bool, int]:
        """The sort key that ranks models with "pharmacy" in their name highest, then by most recent save time."""
        return (
            PREFERRED_NAME in (self.name or PREFERRED_NAME).lower(),
            self.saved_micros,
        )


class ModelStore:
    """Saves and loads models under ``root``. The store is append-only: saving never modifies an existing model.

    Any number of jobs can save and load concurrently. Loaded models are cached until their files change.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self._catalog = join_path(self.root, "catalog")
        self._opened = lru_cache(MAX_CACHED_MODELS)(self._read_model)

    def catalog(self) -> DataFrame:
        """Return one row per readable catalog entry, with its file name in ``entry_file``."""
        if not files.exists(self.spark, self._catalog):
            return create_literal_df(
                self.spark, [], CATALOG_TYPES | {"entry_file": "string"}
            )
        reader = self.spark.read.schema(to_ddl(CATALOG_TYPES)).options(
            ignoreCorruptFiles=True, recursiveFileLookup=True
        )
        catalog_df = reader.parquet(self._catalog).withColumn(
            "entry_file", F.col("_metadata.file_name")
        )
        return catalog_df.dropna(subset=["name", "saved_at", "folder", "description"])

    def entries(self) -> list[Entry]:
        """Return all entries, including corrupt ones, in descending order of ``precedence``."""
        entry_files = _entry_files(files.list_files(self.spark, self._catalog))
        catalog_df = self.catalog().select(
            "entry_file", F.unix_micros("saved_at"), "name", "folder", "description"
        )
        metadata_by_file = (
            {name: metadata for name, *metadata in catalog_df.collect()}
            if entry_files
            else {}
        )

        def build_entry(file: files.StoredFile) -> Entry:
            saved_micros, *metadata = metadata_by_file.get(
                file.name.rpartition("/")[2], [file.modified * 1000]
            )
            return Entry(
                file.name,
                _release_day(file.name, saved_micros),
                saved_micros,
                *metadata,
            )

        return sorted(
            map(build_entry, entry_files),
            key=lambda entry: entry.precedence,
            reverse=True,
        )

    def releases(self) -> dict[date, Entry]:
        """Return the entry with the highest ``precedence`` for each release date, in date order.

        A corrupt entry remains the release for its date until another model is released for that date.
        """
        entries_by_date = {}
        for entry in sorted(
            self.entries(), key=lambda entry: (entry.released_on, entry.saved_micros)
        ):
            existing = entries_by_date.get(entry.released_on, entry)
            if existing.name is None or entry.precedence >= existing.precedence:
                entries_by_date[entry.released_on] = entry
        return entries_by_date

    def save(
        self,
        name: str,
        model: DemandModel,
        r2: float,
        training_seconds: float | None = None,
        released_on: date | None = None,
    ) -> None:
        """Save a model and add it to the catalog. ``released_on`` defaults to the current UTC date."""
        folder, encoder = uuid.uuid4().hex, model.encoder
        description = self._write(model, join_path(self.root, folder), count())
        now = datetime.now(timezone.utc)
        released_on = released_on or now.date()
        entry = (
            name,
            now.isoformat(),
            released_on,
            r2,
            training_seconds,
            encoder.encoding,
            encoder.features.name,
            encoder.feature_order,
            json.dumps(TRAINING_LOOKUPS),
            folder,
            json.dumps(description),
        )
        entry_path = join_path(self._catalog, f"release={released_on}_{folder}")
        create_literal_df(self.spark, [entry], CATALOG_TYPES).write.parquet(entry_path)
        log.info("Saved the model %s in %s", name, self.root)

    def save_trial(
        self, name: str, trial: Trial, released_on: date | None = None
    ) -> None:
        self.save(name, trial.model, trial.metrics.r2, trial.seconds, released_on)

    def open(self, entry: Entry) -> SavedModel:
        """Load an entry's model and verify its table checksums. Raise ``UnusableModelError`` if it is corrupt.

        Cluster failures are re-raised unchanged so that the caller's job fails and is retried. Falling back instead
        would write predictions that differ from those of the intact model.
        """
        if entry.folder is None:
            raise UnusableModelError(f"The catalog entry {entry.file} cannot be read.")
        model_dir = join_path(self.root, entry.folder)
        try:
            return SavedModel(
                entry.name,
                self._opened(
                    entry.description,
                    model_dir,
                    files.get_path_summary(self.spark, model_dir),
                ),
            )
        except CORRUPTION_ERRORS as error:
            if any(marker in str(error) for marker in CLUSTER_ERROR_MARKERS):
                raise
            raise UnusableModelError(
                f"The model {entry.name} cannot be read: {files.format_root_cause(error)}"
            ) from error

    def find(self, name: str | None = None) -> SavedModel | None:
        """Return the latest usable model named ``name``, or None. Corrupt models are logged and skipped.

        If no name is given, try models with "pharmacy" in their name first, then all others.
        """
        for entry in self.entries():
            if name is None or entry.name in (name, None):
                try:
                    return self.open(entry)
                except UnusableModelError as error:
                    log.warning("Passing over a model in %s. %s", self.root, error)
        return None

    def load(self, name: str | None = None) -> SavedModel:
        """Like ``find``, but raise ``LookupError`` if there is no usable model."""
        saved_model = self.find(name)
        if saved_model is None:
            raise LookupError(
                f"{self.root} holds no usable model"
                + (f" called {name}." if name else ".")
            )
        return saved_model

    def _write(self, value: Any, model_dir: str, artifact_ids: Iterator[int]) -> Any:
        """Serialize a value to JSON-compatible data, writing its tables and pipelines to numbered subdirectories."""
        if isinstance(value, DataFrame):
            subdir = f"table-{next(artifact_ids)}"
            value.write.parquet(join_path(model_dir, subdir))
            written_df = self.spark.read.schema(value.schema).parquet(
                join_path(model_dir, subdir)
            )
            return {
                "table": subdir,
                "schema": to_ddl(dict(value.dtypes)),
                "checksum": _checksum(written_df),
            }
        if isinstance(value, PipelineModel):
            subdir = f"pipeline-{next(artifact_ids)}"
            value.write().session(self.spark).save(join_path(model_dir, subdir))
            return {"pipeline": subdir}
        if is_dataclass(value):
            members = {
                field.name: getattr(value, field.name) for field in fields(value)
            }
            return {
                "part": type(value).__name__,
                **self._write(members, model_dir, artifact_ids),
            }
        if isinstance(value, Mapping):
            return {
                "items": {
                    key: self._write(item, model_dir, artifact_ids)
                    for key, item in value.items()
                }
            }
        if isinstance(value, (list, tuple)):
            return [self._write(item, model_dir, artifact_ids) for item in value]
        return value

    def _read_model(
        self, description: str, model_dir: str, _cache_key: object
    ) -> DemandModel:
        """Deserialize a model. ``_cache_key`` is only used to invalidate the cache when the model's files change."""
        model = self._read(json.loads(description), model_dir)
        if not isinstance(model, DemandModel):
            raise TypeError("The description is not that of a demand model.")
        return model

    def _read(self, serialized: Any, model_dir: str) -> Any:
        match serialized:
            case {"table": subdir, "schema": schema}:
                df = self.spark.read.schema(schema).parquet(
                    join_path(model_dir, subdir)
                )
                if (actual_checksum := _checksum(df)) != serialized.get(
                    "checksum", actual_checksum
                ):
                    raise ValueError(
                        f"The rows of {subdir} are not those that were saved."
                    )
                return df
            case {"pipeline": subdir}:
                return (
                    PipelineModel.read()
                    .session(self.spark)
                    .load(join_path(model_dir, subdir))
                )
            case {"items": items}:
                members = {
                    key: self._read(item, model_dir) for key, item in items.items()
                }
                return (
                    SERIALIZABLE_CLASSES[serialized["part"]](**members)
                    if "part" in serialized
                    else members
                )
            case list():
                return [self._read(item, model_dir) for item in serialized]
        return serialized


def _checksum(df: DataFrame) -> list[int | None]:
    return list(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())


def _entry_files(catalog_files: list[files.StoredFile]) -> list[files.StoredFile]:
    """Return the catalog's Parquet files, plus the commit marker of any release whose Parquet file is missing."""
    parquet_files = [file for file in catalog_files if file.name.endswith(".parquet")]
    parquet_files = [
        file
        for file in parquet_files
        if not any(map(files.is_hidden, file.name.split("/")))
    ]
    matched_markers = {
        join_path(file.name.rpartition("/")[0], COMMIT_MARKER) for file in parquet_files
    }
    markers = [
        file
        for file in catalog_files
        if re.fullmatch(f"release=[^/]+/{COMMIT_MARKER}", file.name)
    ]
    return parquet_files + [
        marker for marker in markers if marker.name not in matched_markers
    ]


def _release_day(entry_file: str, saved_micros: int) -> date:
    """Parse the release date from the entry's directory name, falling back to the UTC date it was saved."""
    if date_match := re.match(r"release=(\d{4}-\d\d-\d\d)", entry_file):
        with suppress(ValueError):
            return date.fromisoformat(date_match[1])
    return datetime.fromtimestamp(saved_micros / 1e6, timezone.utc).date()
