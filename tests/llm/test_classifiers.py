"""Tests for the toxicity and language classifiers on held-out rows. All texts and toxic terms are synthetic."""

import random
import zlib
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from rxtide.llm import jobs, language, text_cnn, toxicity
from rxtide.llm.sampling import SampleLimit, sample_texts
from rxtide.llm.text import hash_texts
from tests.conftest import stored_source
from tests.helpers import assert_same_rows, values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_documents_table,
    make_long_text,
    make_random_text,
    with_clashing_columns,
    write_source,
)

SMALL_CNN = text_cnn.CnnSettings(buckets=1 << 14, steps=300)
LABELS_SCHEMA = "doc_id bigint, toxic int"
MIXED_TEXTS = [
    "One",
    "",
    "Two  WORDS!",
    "12 ?",
    " é-ü, 漢字 x",
    make_random_text(1, 60, "de"),
    make_random_text(2, 200, "fr"),
    "a",
]


def make_text_with_phrases(seed, *phrases):
    words = make_random_text(seed, 30).split()
    rng = random.Random(seed)
    for position, phrase in zip(rng.sample(range(0, 30, 5), len(phrases)), phrases):
        words[position] = phrase
    return " ".join(words)


def tokenize_words(text):
    return "".join(char if char.isalpha() else " " for char in text.lower()).split()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_padded_examples(rng, *lengths):
    return [
        np.pad(rng.integers(9, size=(n_words, 3)), ((0, 3), (0, 0)))
        for n_words in lengths
    ]


def reference_k_max_pool(model, example):
    k = len(model.weights)
    padding_index = len(example) - 1
    activations = model.convolve(model.embed(example))[
        :, [*range(padding_index), *[padding_index] * k]
    ]
    return -np.sort(-activations)[:, :k].T


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    texts = [
        None if i % 50 == 1 else make_random_text(i % 700, 20) for i in range(1400)
    ]
    docs = documents(
        spark, texts, lang=["rare" if i % 70 == 0 else "common" for i in range(1400)]
    )
    input_dfs = docs.select("doc_id", "text"), docs.select("doc_id", "lang")
    sample = sample_texts(*input_dfs, SampleLimit(rows=200))
    assert len(sample["rare"]) == 10
    assert 60 < len(sample["common"]) == len(sample["common"].unique()) < 140
    assert sample == sample_texts(
        *(df.repartition(5) for df in input_dfs), SampleLimit(rows=200)
    )
    byte_limited = sample_texts(*input_dfs, SampleLimit(text_bytes=2000))
    assert [
        800 < sum(map(len, group.to_pylist())) <= 1000
        for group in byte_limited.values()
    ] == [True, True]
    with pytest.raises(ValueError, match="every label"):
        sample_texts(*input_dfs, SampleLimit(rows=1))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = [
        rng.standard_normal(shape).astype(np.float32) / 2
        for shape in ((9, 4), (3, 5, 4), 5, (2, 5), 1)
    ]
    model = text_cnn.TextCnn(*params)
    labels = np.array([0.0, 1.0])
    examples = make_padded_examples(rng, 7, 10)

    def compute_loss():
        pooled = [reference_k_max_pool(model, example) for example in examples]
        return -np.log(np.abs(1 - labels - model.classify(np.array(pooled))[1])).mean()

    active_buckets, embedding_grads, dense_grads = text_cnn.compute_gradients(
        model, examples, labels
    )
    assert list(active_buckets) == list(range(9))
    for param, grad in zip(params, [embedding_grads, *dense_grads]):
        step = 1e-3 * rng.standard_normal(param.shape)
        base_loss = compute_loss()
        param += step
        assert compute_loss() - base_loss == pytest.approx(
            (grad * step).sum(), rel=0.1, abs=1e-5
        )
        param -= step


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    negatives = pa.array(
        [make_text_with_phrases(seed, "mud", "face") for seed in range(400)]
    )
    positives = pa.array(
        [make_text_with_phrases(seed, "mud face") for seed in range(400, 800)]
    )
    model = text_cnn.train_cnn(negatives[:300], positives[:300], SMALL_CNN)
    assert (model.probabilities(positives[300:]) >= 0.5).mean() > 0.95
    assert (model.probabilities(negatives[300:]) >= 0.5).mean() < 0.05


def test_batched_pooling_matches_per_text_reference():
    rng = np.random.default_rng(1)
    model = text_cnn.TextCnn(
        *(rng.standard_normal(shape) for shape in ((9, 4), (3, 5, 4), 5, (3, 5), 1))
    )
    examples = make_padded_examples(rng, 0, 1, 2, 40, 0)
    activations = model.convolve(model.embed(np.concatenate(examples)))
    _, pooled = model.pool(activations, np.cumsum([0, *map(len, examples)]))
    assert pooled == pytest.approx(
        np.array([reference_k_max_pool(model, example) for example in examples]),
        abs=1e-4,
    )


def test_scores_match_reference_forward_pass():
    rng = np.random.default_rng(2)
    model = text_cnn.TextCnn(
        *(
            rng.standard_normal(shape) / 3
            for shape in ((99, 4), (3, 5, 4), 5, (3, 5), 1)
        )
    )
    model.embeddings[0] = 0

    def embed_word(word):
        forms = [word, *(word[:size] for size in text_cnn.STEM_LENGTHS)]
        hashes = [
            xxhash.xxh3_64_intdigest(form.encode()) + i for i, form in enumerate(forms)
        ]
        return sum(model.embeddings[1 + hash_value % 98] for hash_value in hashes)

    def score_text(text):
        vectors = dict(enumerate(map(embed_word, tokenize_words(text))))
        log_odds = model.bias[0]
        for filter_index, bias in enumerate(model.filter_biases):
            taps, ends = list(enumerate(model.filters[:, filter_index])), range(
                len(vectors) + 5
            )
            activations = [
                sum(tap @ vectors.get(end - lag, np.zeros(4)) for lag, tap in taps)
                for end in ends
            ]
            top_k = zip(
                model.weights[:, filter_index], sorted(activations, reverse=True)
            )
            log_odds += sum(
                weight * max(activation + bias, 0) for weight, activation in top_k
            )
        return 1 / (1 + np.exp(-log_odds))

    assert model.probabilities(pa.array(MIXED_TEXTS)) == pytest.approx(
        list(map(score_text, MIXED_TEXTS)), abs=1e-5
    )


def test_pooling_distinguishes_single_from_repeated_occurrences():
    negatives = pa.array([make_text_with_phrases(seed, "mud") for seed in range(400)])
    positives = pa.array(
        [make_text_with_phrases(seed, "mud", "mud", "mud") for seed in range(400, 800)]
    )
    model = text_cnn.train_cnn(negatives[:300], positives[:300], SMALL_CNN)
    assert (model.probabilities(positives[300:]) >= 0.5).mean() > 0.95
    assert (model.probabilities(negatives[300:]) >= 0.5).mean() < 0.05


def test_word_learned_at_end_of_text_is_detected_at_any_position():
    clean = [make_random_text(seed, 60) for seed in range(161)]
    model = text_cnn.train_cnn(
        pa.array(clean[1:121]),
        pa.array(f"{text} blorptard" for text in clean[121:]),
        SMALL_CNN,
    )
    toxic_texts = [
        f"blorptard {clean[0]}",
        f"{clean[0]} blorptard {clean[0]}",
        "blorptard",
    ]
    assert (model.probabilities(pa.array(toxic_texts)) >= 0.5).all()


def test_toxicity_handles_edge_cases_and_term_at_end_of_long_text(spark):
    texts = [
        make_text_with_phrases(seed, *["Blorptard!"] * (seed % 4 == 0))
        for seed in range(200)
    ]
    labels = [
        *((seed, int(seed % 4 == 0)) for seed in range(200)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (200, 1),
    ]
    training_dfs = documents(spark, [*texts, None]), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )
    training_dfs = [with_clashing_columns(df, "id", "label") for df in training_dfs]
    model = toxicity.fit_toxicity(*training_dfs, settings=SMALL_CNN)
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, make_long_text(), f"{make_long_text()} “blorptards”"]
    )
    scores = values(
        toxicity.with_toxicity(with_clashing_columns(docs, "score"), model),
        "score",
        by="doc_id",
    )
    assert all(0 <= score < 0.5 for score in scores[:-1])
    assert 0.5 < scores[-1] <= 1
    assert scores[0] == scores[1]


@pytest.mark.parametrize("labels", [[], [(0, 1)]], ids=["no labels", "one class"])
def test_nothing_is_flagged_when_a_training_class_is_missing(spark, labels, caplog):
    docs = documents(spark, ["some words"])
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    scored_df = toxicity.with_toxicity(
        docs, toxicity.fit_toxicity(docs, labels, settings=SMALL_CNN)
    )
    result_df = toxicity.apply_thresholds(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels)
    )
    assert values(result_df, "score", "rejected") == [(0, False)]
    assert "so nothing is toxic" in caplog.text


def test_thresholds_are_calibrated_by_language(spark):
    scores = {
        "high": (0.705, 0.9),
        "low": (0.1, 0.305),
        "plain": (0.1, 0.9),
        None: (0.705, 0.9),
    }
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in (0, 1)
        for _ in range(20)
    ]
    rows += [("rare", 0.705, 0), ("rare", 0.9, 1)]
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["doc_id", "lang", "score", "toxic"]
    )
    df = df.withColumn("unseen_score", F.col("score"))
    result_df = toxicity.apply_thresholds(
        with_clashing_columns(df, "threshold"), toxicity.calibrate_thresholds(df, df)
    )
    assert dict(values(result_df, "lang", "threshold")) == {
        "high": 0.71,
        "low": 0.3,
        "plain": 0.5,
        "rare": 0.5,
        None: 0.5,
    }
    assert set(
        values(result_df.where(F.col("rejected") != (F.col("toxic") == 1)), "lang")
    ) == {"rare", None}


def test_calibration_uses_all_labels_with_or_without_broadcast(any_spark):
    stub_model = toxicity.ToxicityModel(
        SimpleNamespace(probabilities=lambda texts: texts.cast(pa.float64())), {}
    )
    docs = documents(
        any_spark, [*["0.605", "0.9"] * 20, "0.705", "0.805"], lang=["en"] * 42
    )
    labels = any_spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(41)], LABELS_SCHEMA
    )
    thresholds = toxicity.calibrate_model(
        with_clashing_columns(docs, "toxic", "score"), stub_model, labels
    )
    assert values(thresholds.table, "lang", "threshold") == [("en", 0.71)]


def test_thresholds_match_brute_force_search(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            "ab"[n % 2],
            rng.betavariate(2 + 2 * (n % 3 == 0) + n % 2, 3),
            int(n % 3 == 0),
        )
        for n in range(400)
    ]
    rows += rows[:40]
    df = spark.createDataFrame(rows, ["doc_id", "lang", "unseen_score", "toxic"])

    def compute_cost(lang, step):
        return sum(
            (score >= step / 100) != toxic
            for _, row_lang, score, toxic in rows
            if row_lang == lang
        ), abs(step - 50)

    expected = {
        lang: min(range(1, 100), key=lambda step: compute_cost(lang, step)) / 100
        for lang in "ab"
    }
    assert dict(toxicity.calibrate_thresholds(df, df).table.collect()) == expected


def test_calibration_scores_are_out_of_fold(spark, monkeypatch):
    def train_memorizing_stub(negatives, positives, _):
        seen = {*negatives.to_pylist(), *positives.to_pylist()}
        return SimpleNamespace(
            probabilities=lambda texts: np.array(
                [float(t in seen) for t in texts.to_pylist()]
            )
        )

    monkeypatch.setattr(toxicity, "train_cnn", train_memorizing_stub)
    docs = documents(spark, [make_random_text(n % 60, 9) for n in range(120)])
    model = toxicity.fit_toxicity(
        docs, spark.createDataFrame([(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    )
    assert Counter(
        values(toxicity.with_toxicity(docs, model), "score", "unseen_score")
    ) == {(1, 0): 100, (0, 0): 20}


def test_orphan_labels_do_not_count_toward_sample_limit(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train_cnn",
        lambda *_: SimpleNamespace(probabilities=lambda batch: np.zeros(len(batch))),
    )
    texts = [make_random_text(n, 9) for n in range(40)]
    labels = spark.range(300_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic")
    )
    model = toxicity.fit_toxicity(
        documents(spark, texts), labels, SampleLimit(rows=100)
    )
    assert set(model.out_of_fold) == set(hash_texts(pa.array(texts)).tolist())


def test_language_model_scales_to_100_languages(spark):
    def make_text(lang_index, seed):
        rng = random.Random(seed)
        alphabet = [chr(0x4E00 + 12 * lang_index + offset) for offset in range(12)]
        return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(25))

    langs = [f"l{n % 100}" for n in range(500)]
    docs = documents(spark, [make_text(n % 100, n) for n in range(500)], lang=langs)
    model = language.fit_language_model(docs.where("doc_id < 400"))
    assert (
        values(
            language.with_language(docs.where("doc_id >= 400"), model),
            "lang_pred",
            by="doc_id",
        )
        == langs[400:]
    )
    assert (
        sum(
            len(classifier.weights) for classifier in (model.families, *model.languages)
        )
        < 500
    )


def test_one_vs_one_voting_matches_reference_and_ties_go_to_first_class():
    rng = np.random.default_rng(2)
    pairs = list(combinations(range(4), 2))
    weights = rng.standard_normal((len(pairs), 1 << language.BUCKET_BITS)) / 4
    features = language.ngram_features(
        pa.array([make_random_text(seed, 5) for seed in range(200)])
    )
    expected = []
    for start, stop in zip(features.bounds, features.bounds[1:]):
        margins = dict(
            zip(
                pairs,
                weights[:, features.buckets[start:stop]] @ features.values[start:stop],
            )
        )
        margins |= {(j, i): -margin for (i, j), margin in margins.items()}
        class_margins = [[margins[i, j] for j in range(4) if j != i] for i in range(4)]
        expected.append(
            max(
                range(4),
                key=lambda i: (
                    sum(margin > 0 for margin in class_margins[i]),
                    min(class_margins[i]),
                ),
            )
        )
    assert list(language.OneVersusOne("abcd", weights).choose(features)[0]) == expected
    assert not language.OneVersusOne("abcd", weights * 0).choose(features)[0].any()


def test_distinguishes_languages_within_families(spark):
    langs = [[*SYLLABLES, "xx", None][i % 6] for i in range(360)]
    texts = [
        make_random_text(n, 40, lang) if lang in SYLLABLES else "ыж жы" + "ш" * (n // 6)
        for n, lang in enumerate(langs)
    ]
    model = language.fit_language_model(
        with_clashing_columns(documents(spark, texts, lang=langs), "id", "label")
    )
    assert model.families.classes == ["germanic", "romance", "xx"]
    assert [classifier.classes for classifier in model.languages] == [
        ["de", "en"],
        ["es", "fr"],
        ["xx"],
    ]

    cases = [
        (make_random_text(seed, 6, lang).upper(), lang)
        for lang in SYLLABLES
        for seed in range(1000, 1020)
    ]
    cases += [(None, "und"), ("", "und"), ("12 3! \u0301", "und"), ("ыж", "xx")]
    cases.append((make_random_text(0, 99, "fr") + make_long_text(), "en"))
    docs = with_clashing_columns(
        documents(spark, [text for text, _ in cases]), "score", "lang_pred"
    )
    predicted, scores = zip(
        *values(language.with_language(docs, model), "lang_pred", "score", by="doc_id")
    )
    assert list(predicted) == [lang for _, lang in cases]
    assert all(
        score == 0 if lang == "und" else 0.25 < score <= 1
        for lang, score in zip(predicted, scores)
    )


def test_features_match_reference_ngram_counts():
    def hash_to_bucket(ngram):
        hash_value = 0
        for char in reversed(ngram):
            hash_value = (hash_value ^ ord(char)) * int(language.HASH_BASE) % 2**32
        return hash_value >> (32 - language.BUCKET_BITS)

    actual = language.ngram_features(pa.array(MIXED_TEXTS))
    for text, start, stop in zip(MIXED_TEXTS, actual.bounds, actual.bounds[1:]):
        padded, sizes = " ".join(["", *tokenize_words(text), ""]), range(
            1, language.MAX_NGRAM_SIZE + 1
        )
        # The leading space is included in longer n-grams but is not counted as a unigram.
        ends = range(2, len(padded) + 1)
        counts = Counter(
            hash_to_bucket(padded[end - size : end])
            for size in sizes
            for end in ends
            if size <= end
        )
        expected = {
            key: (count / counts.total()) ** 0.5 for key, count in counts.items()
        }
        assert dict(
            zip(actual.buckets[start:stop].tolist(), actual.values[start:stop])
        ) == pytest.approx(expected)


def test_svm_hinge_loss_is_near_optimal():
    texts = [
        make_random_text(seed, 1 + seed % 6, lang)
        for lang in ("es", "fr")
        for seed in range(60)
    ]
    features = language.ngram_features(pa.array(texts))
    signs = np.repeat([1, -1], 60)
    examples = list(
        zip(
            np.split(features.buckets, features.bounds[1:-1]),
            np.split(features.values, features.bounds[1:-1]),
        )
    )
    (weights,) = language.OneVersusOne.fit(
        {"es": examples[:60], "fr": examples[60:]}
    ).weights
    signed_features = np.zeros((len(texts), len(weights)))
    for row, sign, (buckets, feature_values) in zip(signed_features, signs, examples):
        row[buckets] = sign * feature_values
    loss = (
        weights @ weights / 2
        + language.SVM_COST * np.maximum(1 - signed_features @ weights, 0).sum()
    )

    # Any feasible point of the dual problem gives a lower bound on the optimal loss.
    gram_matrix = signed_features @ signed_features.T
    multipliers = np.zeros(len(texts))
    for _ in range(20_000):
        multipliers = np.clip(
            multipliers + (1 - gram_matrix @ multipliers) / len(texts),
            0,
            language.SVM_COST,
        )
    lower_bound = multipliers.sum() - multipliers @ gram_matrix @ multipliers / 2
    assert lower_bound <= loss <= 1.02 * lower_bound


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["", " Ab, c", "!", "d", "é  f ", "d"]
    batch_features = language.ngram_features(pa.array(texts))
    for i, text in enumerate(texts):
        expected = language.ngram_features(pa.array([text]))
        actual = batch_features.rows(np.arange(len(texts)) == i)
        assert all(map(np.array_equal, expected, actual))


def test_language_is_undetermined_without_training_data(spark):
    model = language.fit_language_model(documents(spark, []))
    assert values(
        language.with_language(documents(spark, ["words"]), model), "lang_pred", "score"
    ) == [("und", 0)]


def test_jobs_are_accurate_on_held_out_data(spark, medium_source):
    docs, labels = (
        pq.read_table(f"{medium_source}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    languages_pdf = jobs.identify_languages(spark, medium_source).toPandas().merge(docs)
    assert list(languages_pdf.held_out) == list(map(is_held_out, languages_pdf.doc_id))
    assert (languages_pdf.lang_pred == languages_pdf.lang)[
        languages_pdf.held_out
    ].mean() > 0.98
    scored_pdf = jobs.score_toxicity(spark, medium_source).toPandas()
    assert list(scored_pdf.predicted) == list(scored_pdf.score >= 0.5)
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels)
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.5
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.05


def test_held_out_toxicity_recall_is_at_least_90_percent(spark):
    source = stored_source("sf0.1")
    held_out_pdf = jobs.score_toxicity(spark, source).where("held_out").toPandas()
    positive_rates = (
        held_out_pdf.merge(pq.read_table(f"{source}/labels.parquet").to_pandas())
        .groupby("toxic")
        .mean()
    )
    for column in ("predicted", "rejected"):
        assert (
            positive_rates[column][1] >= 0.9 and positive_rates[column][0] <= 0.01
        ), positive_rates[column]


@pytest.mark.parametrize("job", [jobs.score_toxicity, jobs.identify_languages])
def test_jobs_handle_empty_input(spark, tmp_path, job):
    labels = pa.table({"doc_id": [1, 2], "toxic": [0, 1]})
    assert (
        job(
            spark,
            write_source(tmp_path, documents=make_documents_table([]), labels=labels),
        ).collect()
        == []
    )


@pytest.mark.parametrize("job", [jobs.score_toxicity, jobs.identify_languages])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory, job):
    def run_job(flip_held_out):
        is_flipped = [flip_held_out and is_held_out(n) for n in range(120)]
        texts = [
            (
                make_random_text(n, 30, "de") + " blorptard"
                if n % 2
                else make_random_text(n, 30)
            )
            for n in range(120)
        ]
        classes = [(n + is_flipped[n]) % 2 for n in range(120)]
        docs = make_documents_table(
            texts, lang=[("en", "de")[class_id] for class_id in classes]
        )
        labels = pa.table({"doc_id": range(120), "toxic": classes})
        return job(
            spark,
            write_source(
                tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
            ),
        )

    assert_same_rows(run_job(flip_held_out=True), run_job(flip_held_out=False))
