import math
import shutil
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointfold.bounded import create_local_df
from pointfold.llm import queries
from pointfold.llm.label_model import UNLABELLED, fit_label_model
from pointfold.llm.terms import TermCounts, select_informative_terms
from pointfold.llm.toxicity import fit_toxicity_model, score_toxicity
from pointfold.llm.voters import LEXICONS, PATTERNS, STYLE_PATTERNS, VoterEnsemble
from tests.llm.corpora import (
    collect_by_id,
    documents,
    edge_case_rows,
    generate_text,
    read,
)


def make_synthetic_corpus():
    """Return synthetic documents and their labels: 10% with a lexicon insult, 10% invented slang, 10% non-toxic all caps."""
    suffixes = {0: "Idiot!", 1: "grubz{}", 2: "BUY THIS NOW!!"}
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {suffixes.get(doc_id % 10, '').format(generate_text(doc_id, 1))}",
        )
        for doc_id in range(100, 900)
    ]
    return rows, {doc_id: int(doc_id % 10 < 2) for doc_id, _ in rows}


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def test_label_model_recovers_accuracies_and_discounts_correlated_voters():
    rng = np.random.default_rng(0)
    true_labels = rng.random(60_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.75, 0.4], [0.02, 0.05, 0.01, 0.03, 0.2]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)[
        :, [0, 1, 2, 3, 4, 4, 4, 4]
    ]
    unique_votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        unique_votes,
        counts,
        np.full(len(counts), UNLABELLED),
        unique_votes.mean(axis=1),
        iterations=200,
    )
    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.04
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1, 1], [1, 0, 1, 0, 0, 0, 0, 0]])
    )
    assert p_correlated < 0.05 and p_independent > 0.9


def test_posteriors_match_enumerated_joint_distribution():
    vote_patterns = np.array(list(product([0, 1], repeat=5)))
    counts = 1 + 400 * (vote_patterns[:, 0] == vote_patterns[:, 1]) * (
        1 + vote_patterns.sum(axis=1) % 3
    ) * (1 + vote_patterns[:, 4])
    model = fit_label_model(
        vote_patterns, counts, np.full(32, UNLABELLED), vote_patterns.mean(axis=1)
    )

    def joint_probability(votes, toxic):
        parent_votes = [votes[parent] if parent >= 0 else 0 for parent in model.parents]
        likelihoods = [
            model.chances[voter, toxic, parent_votes[voter], vote]
            for voter, vote in enumerate(votes)
        ]
        return math.prod(likelihoods) * (
            model.positive_share if toxic else 1 - model.positive_share
        )

    joint_probs = np.array(
        [
            [joint_probability(votes, toxic) for toxic in (0, 1)]
            for votes in vote_patterns
        ]
    )
    assert (model.parents >= 0).any() and joint_probs.sum() == pytest.approx(1)
    assert model.posterior(vote_patterns) == pytest.approx(
        joint_probs[:, 1] / joint_probs.sum(axis=1)
    )


def test_term_selection_keeps_all_informative_terms_in_large_vocabulary(spark):
    slang = " ".join(f"w{i}" for i in range(20_000)).encode()
    rows = [(i / 100, float(i < 2), slang if i < 2 else b"calm") for i in range(100)]
    selected = select_informative_terms(
        create_local_df(spark, rows, "draw double, target double, text binary")
    )
    assert (
        set(selected.terms) == set(TermCounts([slang]).terms)
        and len(selected.terms) > 20_000
    )


def test_each_voter_type_fires_only_on_matching_text():
    # The abusive texts are synthetic test data.
    texts = [
        b"You are such an IDIOT.",
        b"i will hurt you",
        b"oh sh*t, SHUT UP NOW!!",
        b"oxymoron in Scunthorpe",
        b"",
    ]
    ensemble = VoterEnsemble.of(LEXICONS, PATTERNS | STYLE_PATTERNS)
    assert [
        set(np.compress(votes, ensemble.names))
        for votes in ensemble.vote(texts, TermCounts(texts))
    ] == [
        {"stupidity", "name calling"},
        {"threat"},
        {"masked swearing", "dismissal", "shouting", "exclamations"},
        set(),
        set(),
    ]


def test_model_learns_new_slang_and_discounts_shouting_from_few_labels(
    spark, fragmented
):
    rows, true_labels = make_synthetic_corpus()
    labels_df = make_labels_df(
        spark,
        [
            *list(true_labels.items())[:200] * 2,
            (None, 1),
            (5000, 1),
            (899, None),
            (100, 0),
        ],
    )
    model = fit_toxicity_model(documents(spark, rows), labels_df, max_examples=500)
    assert (
        collect_by_id(score_toxicity(documents(spark, rows), model), "predicted")
        == true_labels
    )
    weights = dict(zip(model.terms, model.weights))
    scores = collect_by_id(score_toxicity(documents(spark, rows), model), "score")
    for doc_id, text in rows[:40]:
        logit = model.bias + sum(
            weights.get(term, 0) for term in TermCounts([text.encode()]).terms
        )
        assert scores[doc_id] == pytest.approx(1 / (1 + math.exp(-logit)))
    accuracies = dict(zip(model.panel.names, model.label_model.accuracies))
    assert accuracies["shouting"] < 0.1 and accuracies["stupidity"] > 0.9

    refit_model = fit_toxicity_model(
        documents(spark, rows[::-1]).repartition(5), labels_df, max_examples=500
    )
    assert np.array_equal(refit_model.weights, model.weights)


def test_unsupervised_model_detects_insult_at_end_of_long_text(spark):
    rows = (
        make_synthetic_corpus()[0]
        + edge_case_rows()
        + [(50, generate_text("long", 160_000) + " idiot")]
    )
    scored_rows = score_toxicity(
        documents(spark, rows), fit_toxicity_model(documents(spark, rows))
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == ("idiot" in (row.text or "").lower())
        for row in scored_rows
    )


def test_clean_corpus_has_no_false_positives(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(50)]
    )
    model = fit_toxicity_model(docs_df, make_labels_df(spark, [(1, 0)]))
    assert not any(collect_by_id(score_toxicity(docs_df, model), "predicted").values())


def test_job_meets_f1_threshold_on_held_out_documents(spark, folders):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read(folders["given"], "labels")
    }
    rows = queries.toxicity_scores(spark, folders["given"]).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    y_pred, y_true = np.array(held_out_pairs).T
    assert 2 * (y_pred @ y_true) / (y_pred.sum() + y_true.sum()) > 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, folders, tmp_path):
    labels = read(folders["tiny"], "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{folders['tiny']}/documents.parquet", tmp_path)
    original_scores, flipped_scores = (
        sorted(queries.toxicity_scores(spark, str(folder)).collect())
        for folder in (folders["tiny"], tmp_path)
    )
    assert flipped_labels != labels and original_scores == flipped_scores
