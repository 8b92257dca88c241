"""Toxicity filtering: score texts with a convolutional classifier and reject them using per-language thresholds."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import fill_null
from rxtide.llm.blocks import blocks, release_memory, sanitize_text, with_kernel_columns
from rxtide.llm.sampling import SampleLimit, sample_texts
from rxtide.llm.text import hash_texts
from rxtide.llm.text_cnn import TRAINING_BLOCK_BYTES, CnnSettings, TextCnn, train_cnn
from rxtide.operators.joins import Lookup
from rxtide.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
MIN_CLASS_EXAMPLES = 20
CALIBRATION_FOLDS = 2


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A trained ``network`` and the out-of-fold scores of its training texts, keyed by text hash."""

    network: TextCnn
    out_of_fold: Mapping[int, float]

    def scores(self, texts: pa.Array) -> dict:
        scores = np.asarray(self.network.probabilities(texts))
        return {
            "score": scores,
            "unseen_score": list(
                map(self.out_of_fold.get, hash_texts(texts).tolist(), scores)
            ),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    settings: CnnSettings = CnnSettings(),
) -> ToxicityModel:
    """Train on the ``text`` of the documents in ``labels`` (doc_id, toxic), sampled up to ``limit``.

    Labels for missing documents and values other than 0 and 1 are ignored. A document with conflicting labels is toxic.
    If either class has no texts, as with an empty input, a warning is logged and the model scores every text 0.
    """
    matched_labels = _deduplicate_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = sample_texts(
        docs.select("doc_id", "text"), materialize(matched_labels), limit
    )
    classes = [sample.get(label, pa.array([], pa.string())) for label in ("0", "1")]
    if not all(classes):
        log.warning(
            "There are %d clean and %d toxic texts to learn from, so nothing is toxic",
            *map(len, classes)
        )
    return _cross_fit(classes, settings)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. It depends only on the text, which is not truncated.

    Scores on training texts are optimistically biased, so ``unseen_score`` holds the out-of-fold score for those texts
    and equals ``score`` for all others. Null texts are scored as empty strings. Rows are processed independently, so
    duplicates are preserved and an empty input gives an empty output. Existing columns of the same names are replaced.
    """
    return with_kernel_columns(
        docs, sanitize_text(text), model.scores, "score double, unseen_score double"
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = MIN_CLASS_EXAMPLES
) -> Lookup:
    """Find the ``unseen_score`` threshold per ``lang`` that misclassifies the fewest of all its labelled documents.

    Thresholds are searched in steps of 0.01. Ties go to the one closest to 0.5, then to the lower. Null languages and
    languages with fewer than ``min_examples`` in either class get no threshold. Duplicate rows are each counted.
    """
    score_bin = F.floor(F.col("unseen_score") * THRESHOLD_STEPS).alias("level")
    binned = scored.select("doc_id", "lang", score_bin).dropna()
    histogram = (
        binned.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "level", "toxic")
        .count()
    )
    step = F.col("step")
    is_toxic = F.col("toxic") == 1
    count = F.col("count")
    candidates = (
        histogram.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(
            F.sum(count * ((F.col("level") >= step) != is_toxic).cast("int")).alias(
                "errors"
            ),
            F.least(
                F.sum(count * is_toxic.cast("int")),
                F.sum(count * (~is_toxic).cast("int")),
            ).alias("examples"),
        )
    )
    sort_key = F.struct(
        "errors", F.abs(step - DEFAULT_THRESHOLD * THRESHOLD_STEPS), step
    )
    best_threshold = (F.min_by(step, sort_key) / THRESHOLD_STEPS).alias("threshold")
    return Lookup.of(
        candidates.filter(F.col("examples") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold),
        ["lang"],
    )


def calibrate_model(docs: DataFrame, model: ToxicityModel, labels: DataFrame) -> Lookup:
    """Score the documents, then run ``calibrate_thresholds`` on them.

    If the labels are small enough to broadcast, only labelled documents are scored. Otherwise all documents are scored
    to avoid shuffling the texts. The thresholds are the same either way.
    """
    texts = docs.select("doc_id", "lang", "text")
    label_lookup = Lookup.of(_deduplicate_labels(labels), ["doc_id"])
    docs_to_score = (
        label_lookup.match(texts, "left_semi") if label_lookup.is_small else texts
    )
    return calibrate_thresholds(with_toxicity(docs_to_score, model), label_lookup.table)


def apply_thresholds(scored: DataFrame, thresholds: Lookup) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (default 0.5) and a ``rejected`` flag (``score >= threshold``)."""
    scored = scored.drop("threshold", "rejected")
    threshold = fill_null("threshold", DEFAULT_THRESHOLD)
    return thresholds.attach(scored).withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    )


def _cross_fit(classes: list[pa.Array], settings: CnnSettings) -> ToxicityModel:
    """Compute out-of-fold scores, then train the final network on all texts.

    Networks are trained sequentially and memory is released between them, so peak usage is that of a single network.
    """
    out_of_fold = {}
    for fold in range(CALIBRATION_FOLDS):
        release_memory()
        out_of_fold |= _score_held_out_fold(classes, fold, settings)
    release_memory()
    network = train_cnn(*classes, settings)
    release_memory()
    return ToxicityModel(network, out_of_fold)


def _score_held_out_fold(
    classes: list[pa.Array], fold: int, settings: CnnSettings
) -> dict[int, float]:
    """Score the texts that hash into ``fold`` with a network trained on the other folds."""
    fold_masks = [hash_texts(texts) % CALIBRATION_FOLDS == fold for texts in classes]
    network = train_cnn(
        *(texts.filter(~mask) for texts, mask in zip(classes, fold_masks)), settings
    )
    scores = {}
    for texts, mask in zip(classes, fold_masks):
        for block in blocks(texts.filter(mask), TRAINING_BLOCK_BYTES):
            scores.update(
                zip(hash_texts(block).tolist(), network.probabilities(block).tolist())
            )
    return scores


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
