"""Test GRU gradients against finite differences, and language identification on held-out rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm import gru, inputs, queries
from tillhouse.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {
    "up": ("abc", "bcd", "cde", "dea", "eab"),
    "down": ("cba", "dcb", "edc", "aed", "bae"),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(30, seed, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(["up", "up", "down"] * 30)
    ]
    edge_case_rows = [
        (None, None, "up"),
        (91, "", "empty"),
        (92, "123", "digits"),
        (93, "abc", None),
    ]
    return spark.createDataFrame(
        rows + edge_case_rows, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=80)


def test_backpropagation_matches_numerical_derivatives():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(3, size=(6, 5))
    labels = rng.integers(3, size=5)
    symbols[4:, 0] = gru.PADDING

    def compute_loss(perturbed_network):
        return -np.log(
            gru.predict_probabilities(perturbed_network, symbols)[
                labels, :, np.arange(5)
            ].T[symbols != gru.PADDING]
        ).mean()

    for name, gradient in (
        gru.compute_gradient(network, symbols, labels)._asdict().items()
    ):
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * perturbation})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(2, 8, np.random.default_rng(0))
    sequences = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    unpadded_probs = gru.predict_probabilities(network, sequences)
    padded_probs = gru.predict_probabilities(
        network, np.pad(sequences, ((0, 5), (0, 0)), constant_values=gru.PADDING)
    )
    assert len(set(unpadded_probs[0, 1])) == 3
    assert (
        np.allclose(padded_probs[:, :3], unpadded_probs, atol=1e-6)
        and not padded_probs[:, 3:].any()
    )


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, model):
    up_text, down_text = (
        generate_text(40, 500, SYLLABLES[lang]) for lang in ("up", "down")
    )
    texts = [
        up_text.upper(),
        down_text,
        down_text,
        f"{up_text} " * 2000 + f"{down_text} " * 6000,
        None,
        "",
        " 12 ?! 🙂",
    ]
    predictions_df = identify_language(
        with_conflicting_columns(create_documents_df(spark, texts)), model
    ).orderBy("doc_id")
    languages, scores, passthrough_values = zip(
        *collect_rows(predictions_df, "lang_pred", "score", "kept")
    )
    assert model.languages == ["down", "up"]
    assert languages == ("up", "down", "down", "down", "und", "und", "und")
    assert scores == pytest.approx([1, 1, 1, 0.75, 0, 0, 0], abs=0.03)
    assert set(passthrough_values) == {"own kept"}


def test_drops_low_confidence_texts_in_one_udf_pass(spark, model):
    up_text, down_text = (
        generate_text(400, 500, SYLLABLES[lang]) for lang in ("up", "down")
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, [up_text, f"{up_text} {down_text}", None, "123"])
    )
    filtered_df = filter_by_language_score(docs, model, min_score=0.8)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(filtered_df, collect_rows(docs.filter("doc_id = 0")))


def test_model_is_independent_of_partitioning_and_held_out_labels(labelled):
    relabelled_df = labelled.withColumn(
        "lang", when(inputs.is_held_out(), "leaked").otherwise(col("lang"))
    )
    baseline_model, relabelled_model = (
        inputs.fit_on_training_split(df)
        for df in (labelled, relabelled_df.repartition(5))
    )
    assert baseline_model.languages == relabelled_model.languages
    assert all(map(np.array_equal, baseline_model.network, relabelled_model.network))


def test_handles_empty_and_single_language_training_sets(spark, labelled):
    docs = create_documents_df(spark, ["abc", None])
    empty_model, single_language_model = (
        train_language_model(labelled.filter(condition))
        for condition in ("false", "lang = 'up'")
    )
    assert_same_rows(
        identify_language(docs, empty_model).drop("text"),
        [(0, "und", 0.0), (1, "und", 0.0)],
    )
    assert_same_rows(
        identify_language(docs, single_language_model).drop("text"),
        [(0, "up", 1.0), (1, "und", 0.0)],
    )
    assert collect_rows(filter_by_language_score(docs, empty_model)) == [(0, "abc")]
    assert identify_language(
        create_documents_df(spark, []), single_language_model
    ).isEmpty()


def test_query_meets_accuracy_target_on_held_out_sample(spark, data_root):
    true_labels = dict(read_sample_rows(data_root, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
