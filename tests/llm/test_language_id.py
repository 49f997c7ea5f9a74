"""Tests for GRU gradients and language identification."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from docketlake.llm import gru, queries
from docketlake.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_language,
)
from tests.expected import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)

ALPHABETS = {"one": "abcdefg", "two": "defgäöü"}
FAST_TRAINING = TrainingConfig(n_steps=30, windows_per_step=32)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(40, n, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(30)
    ]
    invalid_rows = [(None, "three"), ("123", "four"), ("abc", None)]
    return spark.createDataFrame(
        [*rows, *invalid_rows, rows[0]], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING)


@pytest.fixture
def network():
    weights = gru.init_network(n_units=3, n_labels=2, random=np.random.default_rng(1))
    return gru.Network(*(array.astype(float) for array in weights))


def test_backpropagation_matches_finite_differences(network):
    symbols = np.array([[1, 2, 3, 1], [2, 2, gru.PADDING, gru.PADDING]]).T
    labels = np.array([0, 1])

    def compute_loss(weights):
        true_label_probs = gru.predict_position_probabilities(weights, symbols)[
            labels, :, [0, 1]
        ].T
        return -np.log(true_label_probs[symbols != gru.PADDING]).mean()

    gradients = gru.compute_gradients(network, symbols, labels)
    rng = np.random.default_rng(2)
    for name, weights in network._asdict().items():
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(getattr(gradients, name), step), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding(network):
    def predict_middle(*symbols):
        return gru.predict_position_probabilities(network, np.array([symbols]).T)[
            0, 1, 0
        ]

    assert (
        len({predict_middle(1, 2, 3), predict_middle(9, 2, 3), predict_middle(1, 2, 9)})
        == 3
    )
    assert predict_middle(1, 2, 3, gru.PADDING, gru.PADDING) == pytest.approx(
        predict_middle(1, 2, 3)
    )


def test_training_ignores_invalid_rows_and_partitioning(labelled, model):
    retrained_model = fit_language_model(labelled.repartition(3), FAST_TRAINING)
    assert model.languages == retrained_model.languages == ("one", "two")
    assert all(map(np.array_equal, model.network, retrained_model.network))


@pytest.mark.parametrize("filler", ["text", "string(id)"], ids=["copies", "letterless"])
def test_duplicate_and_non_alphabetic_rows_do_not_affect_sampling(
    spark, labelled, model, filler
):
    filler_df = labelled.crossJoin(spark.range(500)).selectExpr(
        f"{filler} AS text", "lang"
    )
    retrained_model = fit_language_model(labelled.union(filler_df), FAST_TRAINING)
    assert retrained_model.languages == model.languages
    assert all(map(np.array_equal, model.network, retrained_model.network))


def test_prediction_uses_full_text(spark, model):
    texts = [
        generate_text(300, 1, ALPHABETS[prefix_lang])
        + generate_text(3000, 2, ALPHABETS[body_lang]) * 30
        for prefix_lang, body_lang in (("two", "one"), ("one", "two"))
    ]
    predictions_df = identify_language(documents(spark, texts), model).select(
        "doc_id", "lang_pred"
    )
    assert dict(predictions_df.collect()) == {0: "one", 1: "two"}


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 ½ !", "a", "数"]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    rows = identify_language(docs, model).select("text", "lang_pred", "score").collect()
    assert len(rows) == len(texts)
    for text, language, score in rows:
        if any(map(str.isalpha, text or "")):
            assert language in ALPHABETS and 0.5 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    docs = documents(spark, ["abc"]).withColumn("lang", lit(None).cast("string"))
    assert identify_language(docs, fit_language_model(docs)).first()[-2:] == ("und", 0)
    assert identify_language(docs.limit(0), model).collect() == []


def test_held_out_accuracy(spark, sample_tables):
    true_labels = dict(
        query_corpus(sample_tables, "SELECT doc_id, lang FROM documents")
    )
    rows = queries.predict_document_languages(spark, sample_tables).collect()
    match_counts = to_multiset(
        (true_labels[doc_id] == lang,) for doc_id, held_out, lang, _ in rows if held_out
    )
    assert (
        len(rows) == len(true_labels)
        and match_counts[(True,)] >= 0.98 * match_counts.total() > 0
    )
