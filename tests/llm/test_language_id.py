import zlib

import numpy as np
import pytest

from pointfold.llm import language_id, queries
from pointfold.llm.gru import PADDING, ByteGRU
from pointfold.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_document,
    collect_by_id,
    documents,
    edge_case_rows,
    generate_text,
    read,
)

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 40, lang), lang, "web")
    for doc_id, lang in enumerate(list(SYLLABLES) * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, TRAINING_ROWS + edge_case_rows()), max_cuts=1000, steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(*(weights.astype(float) for weights in ByteGRU.random(4, 3, rng)))
    symbols = rng.integers(0, 5, (9, 6))
    classes = rng.integers(0, 3, 6)
    symbols[5:, :2] = PADDING

    def compute_loss():
        return -np.log(
            network.probabilities(symbols)[:, classes, range(6)][symbols != PADDING]
        ).mean()

    for weights, gradient in zip(network, network.gradients(symbols, classes)):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = ByteGRU.random(4, 2, np.random.default_rng(0))

    def predict_middle(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[1, 0, 0]

    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)
    assert predict_middle(1, 2, 3, PADDING, PADDING) == predict_middle(1, 2, 3)


def test_scores_full_text_and_labels_language_spans(spark, model):
    head = generate_text(1, 3000, "bb") + " "
    tail = generate_text(2, 9000, "aa")
    row = identify_languages(
        documents(spark, [(1, head + tail)]), model, with_spans=True
    ).first()
    labels = [span.lang for span in row.lang_spans for _ in range(span.start, span.end)]
    true_labels = ["bb"] * len(head.encode()) + ["aa"] * len(tail.encode())
    assert row.lang_pred == "aa" and row.score == pytest.approx(
        true_labels.count("aa") / len(true_labels), abs=0.03
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(labels, true_labels, strict=True)
            ]
        )
        > 0.98
    )


def reference_forward_pass(network, content):
    """Return the class probabilities for each byte, computed sequentially in double precision."""
    inputs, recurrent, readout, bias = (weights.astype(float) for weights in network)
    logits = np.tile(bias.T, (len(content), 1))
    for direction, positions in enumerate(
        [range(len(content)), range(len(content) - 1, -1, -1)]
    ):
        state = np.zeros(inputs.shape[-1])
        for pos in positions:
            input_proj = inputs[direction, :, content[pos]]
            hidden_proj = state @ recurrent[direction]
            update, reset = np.clip(
                input_proj[:2] + hidden_proj[:2], [[1 / 16], [0]], 1
            )
            candidate = input_proj[2] + reset * hidden_proj[2]
            state = (1 - update) * state + update * candidate / (1 + abs(candidate))
            logits[pos] += readout[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


@pytest.mark.parametrize("long_memory", [False, True])
def test_windowed_inference_matches_reference_forward_pass(
    spark, model, monkeypatch, long_memory
):
    monkeypatch.setattr(language_id, "WINDOW_BYTES", 16)
    network = ByteGRU(*map(np.copy, model.network))
    # With the update gates near zero for all but one byte value, the hidden state persists across many windows.
    network.inputs[:, 0, np.arange(257) != ord("q")] -= 9 * long_memory
    rows = [
        (1, f"q{generate_text(1, 60, 'bb')} {generate_text(2, 60, 'cc')}q"),
        (2, "ka"),
        (3, generate_text(3, 9)),
    ]
    for row in identify_languages(
        documents(spark, rows).coalesce(1), model._replace(network=network), True
    ).collect():
        expected = reference_forward_pass(network, row.text.encode())
        assert row.score == pytest.approx(expected.mean(axis=0).max(), abs=1e-5)
        labels = [
            span.lang for span in row.lang_spans for _ in range(span.start, span.end)
        ]
        assert labels == [
            model.languages[class_index] for class_index in expected.argmax(axis=1)
        ]


def test_training_samples_from_end_of_long_texts(spark):
    rows = [
        (1, "0 " * 5000 + generate_text(lang, 1500, lang), lang, "web")
        for lang in SYLLABLES
    ]
    fitted_model = fit_language_model(documents(spark, rows), max_cuts=1500, steps=60)
    held_out_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 30, lang))
            for doc_id, lang in enumerate(SYLLABLES)
        ],
    )
    assert collect_by_id(
        identify_languages(held_out_df, fitted_model), "lang_pred"
    ) == dict(enumerate(SYLLABLES))


def test_training_sample_covers_many_languages(spark):
    docs_df = spark.range(150 * 2200).selectExpr(
        "id AS doc_id", "'text ' || id AS text", "string(id % 150) AS lang"
    )
    assert len(fit_language_model(docs_df, steps=1).languages) == 150


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = LanguageModel(
        model.languages, ByteGRU(*map(np.zeros_like, model.network))
    )
    row = identify_languages(documents(spark, [(1, "text")]), uniform_model).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_handles_edge_case_rows(spark, model):
    predictions = collect_by_document(
        identify_languages(documents(spark, edge_case_rows()), model, with_spans=True),
        "lang_pred",
        "score",
    )
    for (_, text), (language, score) in predictions.items():
        assert (
            language in SYLLABLES and 0 < score <= 1
            if any(map(str.isalpha, text or ""))
            else score == 0
        )
        assert (language == "und") == (score == 0)


@pytest.mark.parametrize("lang", [None, "aa"])
def test_fewer_than_two_languages_predicts_only_language_or_undetermined(spark, lang):
    docs_df = documents(spark, [(1, "some words", lang, "web")])
    assert collect_by_id(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred"
    ) == {1: lang or "und"}


def test_model_is_independent_of_ids_and_partitioning(spark, model):
    rows = [(None, *rest) for _, *rest in TRAINING_ROWS + edge_case_rows()]
    refitted_model = fit_language_model(
        documents(spark, rows[::-1]).repartition(5), max_cuts=1000, steps=60
    )
    assert all(map(np.array_equal, model.network, refitted_model.network))


def test_job_is_accurate_on_held_out_documents(spark, folders):
    true_labels = {row["doc_id"]: row["lang"] for row in read(folders["given"])}
    rows = queries.language_predictions(spark, folders["given"]).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
