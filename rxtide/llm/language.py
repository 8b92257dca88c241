"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting among linear support vector machines (SVMs) on hashed character n-grams.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxtide.llm.blocks import blocks, sanitize_text, with_kernel_columns
from rxtide.llm.sampling import SampleLimit, sample_texts
from rxtide.llm.text import SPACE, as_strings, normalize_letters, segment_sums

# ISO 639-1 codes by language family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "bantu": ("lg", "rn", "rw", "sw", "xh", "zu"),
    "austronesian": ("id", "ms", "tl"),
}
UNDETERMINED = "und"
DEFAULT_SAMPLE_LIMIT = SampleLimit(4000, 12 << 20)
MAX_NGRAM_SIZE = 4
BUCKET_BITS = 15
HASH_BASE = np.uint32(0x9E3779B1)
SVM_COST = 1.0
EPOCHS = 8
EXCERPT_WORDS = 8
# Slope of the sigmoid that maps an SVM margin to a confidence score. A margin of 1 scores 0.98.
MARGIN_SLOPE = 4.0
SEED = 42

# Sparse feature vector for one text: (hash buckets, values).
Example = tuple[np.ndarray, np.ndarray]


class Features(NamedTuple):
    """Sparse CSR matrix: row ``i`` holds the ``buckets`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def rows(self, row_mask: np.ndarray) -> "Features":
        sizes = np.diff(self.bounds)
        entry_mask = np.repeat(row_mask, sizes)
        return Features(
            self.buckets[entry_mask],
            self.values[entry_mask],
            np.append(0, np.cumsum(sizes[row_mask])),
        )


@dataclass(frozen=True, eq=False)
class OneVersusOne:
    """One-vs-one SVM with a row of ``weights`` per pair of ``classes``. A positive margin votes for the first class."""

    classes: Sequence[str]
    weights: Sequence[np.ndarray]

    @classmethod
    def fit(cls, examples: Mapping[str, list[Example]]) -> "OneVersusOne":
        classes = sorted(examples)
        return cls(
            classes,
            [
                _fit_linear_svm(examples[pos], examples[neg])
                for pos, neg in combinations(classes, 2)
            ],
        )

    def choose(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class index and a score from its smallest margin. The score also breaks ties."""
        votes = np.zeros((len(self.classes), len(features.bounds) - 1))
        min_margins = np.full_like(votes, np.inf)
        for (pos, neg), weights in zip(
            combinations(range(len(votes)), 2), self.weights
        ):
            margins = segment_sums(
                weights[features.buckets] * features.values, features.bounds
            )
            for class_idx, class_margins in ((pos, margins), (neg, -margins)):
                votes[class_idx] += class_margins > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margins
                )
        scores = (1 + np.tanh(MARGIN_SLOPE * min_margins / 2)) / 2
        predictions = (votes + scores).argmax(axis=0)
        return predictions, scores[predictions, np.arange(len(predictions))]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Hierarchical classifier: ``families`` predicts the family, and ``languages`` holds one classifier per family."""

    families: OneVersusOne
    languages: Sequence[OneVersusOne]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in as_strings(texts)]
            )
            features = ngram_features(texts)
            family_indices, family_scores = self.families.choose(features)
            for family_idx, classifier in enumerate(self.languages):
                family_mask = has_letter & (family_indices == family_idx)
                language_indices, language_scores = classifier.choose(
                    features.rows(family_mask)
                )
                predictions[family_mask] = np.array(classifier.classes, object)[
                    language_indices
                ]
                scores[family_mask] = family_scores[family_mask] * language_scores
        return {"lang_pred": predictions, "score": scores}


def fit_language_model(
    docs: DataFrame,
    limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a sample capped by ``limit``, ignoring rows with a null doc_id, text or lang.

    The model covers every language. Languages not listed in ``families`` are clustered by text similarity.
    """
    return train_language_classifiers(
        sample_texts(
            docs.select("doc_id", "text"), docs.select("doc_id", "lang"), limit
        ),
        families,
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a confidence ``score`` from 0 to 1, based on the full text.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model had no training data. Ties
    are broken by class name in ascending order. Rows are processed independently, so duplicates are preserved and empty
    input produces empty output. Existing columns with the same names are overwritten.
    """
    return with_kernel_columns(
        docs, sanitize_text(text_col), model.predict, "lang_pred string, score double"
    )


def train_language_classifiers(
    texts: Mapping[str, pa.Array], families: Mapping[str, Sequence[str]]
) -> LanguageModel:
    """Fit both stages on texts grouped by language, augmented with an excerpt of each text to handle short inputs."""
    examples = {
        language: [
            *_build_examples(samples),
            *_build_examples(_extract_excerpts(samples)),
        ]
        for language, samples in texts.items()
    }
    language_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    language_to_family |= _cluster_language_families(
        {
            language: vectors
            for language, vectors in examples.items()
            if language not in language_to_family
        }
    )
    examples_by_family: dict[str, dict[str, list[Example]]] = defaultdict(dict)
    for language, vectors in examples.items():
        examples_by_family[language_to_family[language]][language] = vectors
    family_classifier = OneVersusOne.fit(
        {
            family: sum(members.values(), [])
            for family, members in examples_by_family.items()
        }
    )
    return LanguageModel(
        family_classifier,
        [
            OneVersusOne.fit(examples_by_family[family])
            for family in family_classifier.classes
        ],
    )


def ngram_features(texts: pa.Array) -> Features:
    """Return a unit-norm vector per text: the square roots of the relative frequencies of its hashed letter n-grams."""
    code_points, offsets = normalize_letters(texts)
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    # Collapse consecutive spaces. Each text's trailing space also serves as the next text's leading space.
    keep_mask = (code_points != SPACE) | (np.roll(code_points, 1) != SPACE)
    code_points = code_points[keep_mask]
    row_ids = row_ids[keep_mask]
    keys = []
    hashes = np.zeros_like(code_points)
    in_bounds = np.ones(len(code_points), bool)
    for lag in range(MAX_NGRAM_SIZE):
        hashes = (hashes ^ np.roll(code_points, lag)) * HASH_BASE
        keys.append((row_ids << BUCKET_BITS | hashes >> (32 - BUCKET_BITS))[in_bounds])
        in_bounds = np.roll(row_ids, lag) == row_ids
        in_bounds[:lag] = False
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys >> BUCKET_BITS, np.arange(len(texts) + 1))
    frequencies = counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets))
    return Features(
        (keys % (1 << BUCKET_BITS)).astype(np.uint16),
        np.sqrt(frequencies, dtype=np.float32),
        offsets,
    )


def _cluster_language_families(examples: Mapping[str, list[Example]]) -> dict[str, str]:
    """Cluster ``n`` languages in groups of about ``sqrt(n)``: the first unassigned one and its nearest neighbours.

    With one family per language, the number of pairwise classifiers would grow quadratically.
    """
    languages = sorted(examples)
    centroids = np.zeros((len(examples), 1 << BUCKET_BITS), np.float32)
    for centroid, language in zip(centroids, languages):
        for buckets, values in examples[language]:
            centroid[buckets] += values
        centroid /= np.linalg.norm(centroid) or 1
    unassigned, language_to_family, similarity = (
        list(range(len(languages))),
        {},
        centroids @ centroids.T,
    )
    while unassigned:
        members = sorted(
            sorted(unassigned, key=lambda idx: -similarity[unassigned[0], idx])[
                : math.ceil(len(languages) ** 0.5)
            ]
        )
        language_to_family |= {
            languages[member]: "+".join(languages[idx] for idx in members)
            for member in members
        }
        unassigned = [idx for idx in unassigned if idx not in members]
    return language_to_family


def _build_examples(texts: pa.Array) -> list[Example]:
    examples = []
    for buckets, values, offsets in map(ngram_features, blocks(texts)):
        examples += zip(
            np.split(buckets, offsets[1:-1]), np.split(values, offsets[1:-1])
        )
    return examples


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    """Extract one to ``EXCERPT_WORDS`` words from the middle of each text."""
    tokenized = enumerate(text.split() for text in as_strings(texts))
    return pa.array(
        [
            " ".join(words[len(words) // 2 :][: 1 + idx % EXCERPT_WORDS])
            for idx, words in tokenized
        ]
    )


def _fit_linear_svm(positives: list[Example], negatives: list[Example]) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008). Assumes unit-norm examples."""
    examples = [*positives, *negatives]
    labels = [1] * len(positives) + [-1] * len(negatives)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(SEED)
    for _ in range(EPOCHS):
        for idx in rng.permutation(len(examples)).tolist():
            (buckets, values), label, old_alpha = (
                examples[idx],
                labels[idx],
                alphas[idx],
            )
            margin_violation = 1 - label * float(weights.take(buckets) @ values)
            alphas[idx] = min(max(old_alpha + margin_violation, 0.0), SVM_COST)
            if alphas[idx] != old_alpha:
                weights[buckets] += (alphas[idx] - old_alpha) * label * values
    return weights
