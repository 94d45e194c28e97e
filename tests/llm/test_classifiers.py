import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.documents import in_fold
from fleetlens.llm.language import (
    Calibration,
    LanguageModel,
    fit_language_model,
    identify_language,
)
from fleetlens.llm.queries import document_languages, read_input, toxicity_scores
from fleetlens.llm.sampling import SampleBounds, collect_labelled_sample
from fleetlens.llm.subwords import (
    SubwordClassifier,
    SubwordHasher,
    TrainingConfig,
    fit_classifier,
)
from fleetlens.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    assert_ignores_conflicting_columns,
    documents,
    edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def language_model(spark, small_dir):
    return fit_language_model(
        read_input(spark, small_dir, "documents").filter(~in_fold(4, 2))
    )


@pytest.fixture(scope="module")
def toxicity_model(spark, small_dir):
    return fit_toxicity_model(
        read_input(spark, small_dir, "documents"),
        read_input(spark, small_dir, "labels"),
    )


def test_subwords_are_per_word_ngrams_with_boundary_markers():
    hasher = SubwordHasher(sizes=(1, 2, 3, 4), bits=20)
    ngrams = "a b c <a ab b> <c c> <ab ab> <c> <ab>".split()
    buckets, frequencies = hasher.bag("Ab, c")
    assert frequencies == pytest.approx([1 / len(ngrams)] * len(ngrams))
    assert list(hasher.bag("C 42 aB")[0]) == list(buckets)


def test_classifier_separates_many_classes():
    texts = [prose(label) for label in range(20)]
    examples = [(text, label) for label, text in enumerate(texts)]
    classifier = fit_classifier(
        examples,
        range(20),
        SubwordHasher(sizes=(3, 4), bits=16),
        TrainingConfig(steps=2000),
    )
    assert classifier.logits(texts)[0].argmax(axis=1).tolist() == list(range(20))


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [
        (doc_id, prose(doc_id, words=10), "rare" if doc_id < 20 else "common")
        for doc_id in range(1000)
    ]
    docs = documents(
        spark,
        [
            *rows,
            *[rows[0]] * 200,
            (None, "no id"),
            (1001, None),
            (1002, "no label", None),
        ],
    )
    labels = docs.selectExpr("doc_id", "lang AS label")
    sample = collect_labelled_sample(docs, labels, SampleBounds(documents=30))
    assert len(set(sample)) == len(sample) == 30
    assert 8 <= sum(label == "rare" for _, label in sample) <= 20
    assert (
        collect_labelled_sample(docs.repartition(5), labels, SampleBounds(documents=30))
        == sample
    )
    assert (
        400
        < sum(
            len(text)
            for text, _ in collect_labelled_sample(
                docs, labels, SampleBounds(characters=500)
            )
        )
        <= 500
    )


def test_language_accuracy_on_held_out_documents(spark, small_dir):
    result = document_languages(spark, small_dir).join(
        read_input(spark, small_dir, "documents"), "doc_id"
    )
    held_out = result.filter("held_out").collect()
    assert len(held_out) > 200
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in held_out])
        >= 0.98
    )


def test_single_word_scores_are_calibrated(spark, small_dir, language_model):
    held_out = read_input(spark, small_dir, "documents").filter(in_fold(4, 2))
    words_df = held_out.withColumn(
        "text",
        F.explode(F.slice(F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0), 15, 10)),
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("double")
    groups = (
        identify_language(words_df, language_model)
        .groupBy("rejected")
        .agg(F.avg("score"), F.avg(is_correct))
        .collect()
    )
    assert len(groups) == 2
    assert all(abs(score - accuracy) < 0.1 for _, score, accuracy in groups)


def test_unknown_scripts_are_rejected(spark, language_model):
    texts = [
        "Это предложение написано по-русски, и модель его не знает. " * 9,
        "これは日本語で書かれた文章です。" * 9,
    ]
    result = identify_language(documents(spark, list(enumerate(texts))), language_model)
    assert all(row.rejected for row in result.collect())


def test_identify_language_handles_edge_cases(spark, language_model):
    result = identify_language(
        documents(spark, edge_case_rows()), language_model
    ).collect()
    assert len(result) == len(edge_case_rows())
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("de", "en", "es", "fr") and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


@pytest.mark.parametrize(("label", "predicted"), [(None, "und"), ("xx", "xx")])
def test_model_with_at_most_one_language_rejects_only_texts_without_letters(
    spark, label, predicted
):
    docs = documents(spark, [(1, prose(1), label), (2, "12", label)])
    result = (
        identify_language(docs, fit_language_model(docs)).orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.rejected) for row in result] == [
        (predicted, False),
        ("und", True),
    ]


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    result = (
        toxicity_scores(spark, large_dir)
        .join(read_input(spark, large_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    positive_rates = dict(result.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


@pytest.mark.parametrize(
    ("query", "table", "label", "other", "fold"),
    [
        (document_languages, "documents", "lang", "xx", (4, 2)),
        (toxicity_scores, "labels", "toxic", 1, (5, 0)),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tiny_dir, tmp_path, query, table, label, other, fold
):
    for name in ("documents", "labels"):
        df = read_input(spark, tiny_dir, name)
        overrides = (
            {label: F.when(in_fold(*fold), other).otherwise(F.col(label))}
            if name == table
            else {}
        )
        df.withColumns(overrides).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, tiny_dir).collect()
    )


def test_toxicity_model_generalises_to_unseen_misspellings(spark, toxicity_model):
    # Synthetic insults with intentional misspellings.
    texts = [
        "the stuupid idiott is of the",
        "that was pathetik and disgustng",
        "that was the one of the",
    ]
    result = score_toxicity(
        documents(spark, list(enumerate(texts))), toxicity_model
    ).orderBy("doc_id")
    assert [row.predicted for row in result.collect()] == [1, 1, 0]


def test_score_toxicity_handles_edge_cases(spark, toxicity_model):
    result = score_toxicity(
        documents(spark, edge_case_rows()), toxicity_model
    ).collect()
    assert len(result) == len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert {row.score for row in result if not (row.text or "").strip()} == {0}


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1), (99, 1), (15, 0), (15, 0)]]
)
def test_no_toxic_predictions_without_positive_examples(spark, labels):
    docs = documents(spark, edge_case_rows())
    model = fit_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    )
    assert score_toxicity(docs, model).filter("predicted = 1").isEmpty()


def test_ignores_conflicting_columns(spark, language_model, toxicity_model):
    docs = documents(spark, [(1, prose(1)), (2, None)])
    assert_ignores_conflicting_columns(
        lambda df: identify_language(df, language_model), docs
    )
    assert_ignores_conflicting_columns(
        lambda df: score_toxicity(df, toxicity_model), docs
    )


def reference_ngram_frequencies(text, hasher):
    """Return a dense vector of relative n-gram frequencies per hash bucket, and the total n-gram count."""
    counts = np.zeros(2**hasher.bits)
    for word in text.lower().split():
        codepoints = [1, *map(ord, word), 1]
        for ngram in (
            codepoints[i : i + size]
            for size in hasher.sizes
            for i in range(len(codepoints) - size + 1)
        ):
            hash_value = 0
            for codepoint in ngram:
                hash_value = (
                    (hash_value ^ hash_value >> 15 ^ codepoint) * 0x9E3779B1 % 2**32
                )
            counts[hash_value >> 32 - hasher.bits] += ngram != [1]
    counts[0] = 0
    return counts / counts.sum(), counts.sum()


def reference_softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def test_scores_are_softmax_of_mean_ngram_weights(
    spark, language_model, toxicity_model
):
    docs = documents(spark, [(1, "The and"), (2, "die der und ist"), (3, prose(1))])
    for row in identify_language(docs, language_model).collect():
        classifier = language_model.classifier
        calibration = language_model.calibration
        frequencies, ngram_count = reference_ngram_frequencies(
            row.text, classifier.subwords
        )
        logit_scale = (
            calibration.sharpness * ngram_count / (ngram_count + calibration.half_trust)
        )
        probabilities = reference_softmax(frequencies @ classifier.votes * logit_scale)
        assert row.lang_pred == classifier.labels[probabilities.argmax()]
        assert row.score == pytest.approx(probabilities.max(), rel=1e-4)
    for row in score_toxicity(docs, toxicity_model).collect():
        logits = (
            reference_ngram_frequencies(row.text, toxicity_model.subwords)[0]
            @ toxicity_model.votes
            + toxicity_model.bias
        )
        assert row.score == pytest.approx(reference_softmax(logits)[1], rel=1e-4)


def test_training_matches_gradient_descent_on_cross_entropy():
    hasher = SubwordHasher(sizes=(2, 3), bits=6)
    config = TrainingConfig(dimensions=3, steps=4, biased=True)
    frequencies, _ = reference_ngram_frequencies("one two two", hasher)
    output_weights = np.random.default_rng(config.seed).normal(0, 3**-0.5, (3, 2))
    embeddings, bias = np.zeros((64, 3)), np.zeros(2)
    for step in range(config.steps):
        lr = config.learning_rate * (1 - step / config.steps)
        mean_embedding = frequencies @ embeddings
        error = reference_softmax(mean_embedding @ output_weights + bias) - [0, 1]
        # Scale the embedding update so the mean embedding takes the same step as a single vector would.
        embeddings = embeddings - lr * np.outer(frequencies, output_weights @ error) / (
            frequencies @ frequencies
        )
        output_weights = output_weights - lr * np.outer(mean_embedding, error)
        bias = bias - lr * error
    model = fit_classifier([("one two two", "b")], ["a", "b"], hasher, config)
    assert model.votes == pytest.approx(
        embeddings @ output_weights, abs=1e-5
    ) and model.bias == pytest.approx(bias, abs=1e-5)


def test_ties_resolve_to_first_language_and_toxic_class(spark):
    docs = documents(spark, [(1, "any words")])
    hasher = SubwordHasher(sizes=(3,), bits=4)
    uniform_classifier = SubwordClassifier(
        hasher, ("de", "en"), np.ones((16, 2)), np.zeros(2)
    )
    assert identify_language(
        docs, LanguageModel(uniform_classifier, Calibration(), 0.5)
    ).first()[-3:] == ("de", 0.5, False)
    assert score_toxicity(docs, uniform_classifier).first()[-2:] == (0.5, 1)
