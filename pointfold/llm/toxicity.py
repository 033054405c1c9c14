"""A toxicity classifier trained by weak supervision."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import check_model_size, collect_bounded, create_local_df
from pointfold.llm.adam import Adam
from pointfold.llm.batches import add_text_columns
from pointfold.llm.documents import KEY, document_key, text_bytes, uniform
from pointfold.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from pointfold.llm.shuffles import settle
from pointfold.llm.terms import TermCounts, TermTable, select_informative_terms
from pointfold.llm.voters import LEXICONS, PATTERNS, STYLE_PATTERNS, VoterEnsemble

MAX_VOTERS = 63
# Posteriors are quantized to this many levels so that their sums are exact.
TARGET_QUANTIZATION_LEVELS = 1 << 12
# L1 and L2 regularisation strengths, in units of one document's loss.
SPARSITY, SHRINKAGE = 0.03, 0.01
TRAINING_STEPS = 500


class ToxicityModel(NamedTuple):
    """A logistic regression on the presence of sorted `terms`, with the voters and label model used to train it."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    panel: VoterEnsemble
    label_model: LabelModel


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    ensemble: VoterEnsemble | None = None,
    max_examples: int = 30_000,
    seed: int = 42,
) -> ToxicityModel:
    """Train a classifier from voters (labelling functions) and optional `labels` with `doc_id` and `toxic` (0 or 1).

    1. Mine lexicons from the labelled texts and add them to the `ensemble` of fixed lexicons and patterns.
    2. Apply the voters to all documents, and fit a generative model of their accuracies and
       correlations to the counts of distinct vote patterns.
    3. Train a linear classifier over words and stems on that model's posterior labels.

    Steps 1 and 3 each fit on a seeded sample of at most `max_examples` documents, using every term
    that discriminates between its classes. Null labels and labels with no matching document are ignored,
    and conflicting labels resolve to toxic. Training is deterministic for the same rows and seed.
    """
    spark = documents.sparkSession
    labels = (
        create_local_df(spark, [], "doc_id long, toxic int")
        if labels is None
        else labels
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("int")).alias("label"))
        .dropna()
    )
    texts = documents.select(document_key().alias(KEY), text_bytes().alias("text"))
    keys = settle(_join_labels(texts.select(KEY), doc_labels), "labels")
    labelled = keys.filter(F.col("label") != UNLABELLED).withColumn(
        "target", F.col("label").cast("double")
    )

    ensemble = (
        VoterEnsemble.of(LEXICONS, PATTERNS | STYLE_PATTERNS)
        if ensemble is None
        else ensemble
    )
    lexicon_terms = ensemble.vocabulary
    ensemble = ensemble.with_mined(
        select_informative_terms(
            _sample_training_texts(texts, labelled, max_examples, seed)
        )
    )
    votes_df = settle(
        _join_labels(_apply_labelling_functions(texts, ensemble), doc_labels), "votes"
    )
    label_model, posteriors = _aggregate_votes(votes_df, ensemble)
    examples = _sample_training_texts(
        texts,
        votes_df.join(F.broadcast(posteriors), ["votes", "label"]),
        max_examples,
        seed + 1,
    )
    return ToxicityModel(
        *_fit_logistic(
            select_informative_terms(examples, lexicon_terms), lexicon_terms
        ),
        ensemble,
        label_model,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    The score uses every word of the text and no other features. A null or empty text gets the same
    score as any text with none of the model's terms. Requires no shuffle.
    """
    terms = model.terms
    weights = model.weights
    bias = model.bias

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        text_indices, term_indices, _ = TermCounts(texts).among(terms)
        return [
            _sigmoid(
                bias + np.bincount(text_indices, weights[term_indices], len(texts))
            )
        ]

    scored = add_text_columns(
        documents, score_batch, pa.schema({"score": pa.float64()})
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _join_labels(df: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Deduplicate rows and attach their `label`. Rows with a null id bypass the join to avoid null-key skew."""
    df = df.distinct().withColumn("doc_id", F.col(KEY).doc_id)
    joined = df.filter("doc_id IS NOT NULL").join(doc_labels, "doc_id", "left")
    return joined.unionByName(
        df.filter("doc_id IS NULL"), allowMissingColumns=True
    ).fillna({"label": UNLABELLED})


def _sample_training_texts(
    texts: DataFrame, targets: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample at most `limit` distinct texts from `targets` and materialise their `draw`, `target` and `text`.

    Texts are deduplicated, or every rare word in a heavily duplicated text would look predictive of its class.
    """
    check_model_size(2 * limit, "the sample's keys")
    sample_key = uniform(seed, F.col(KEY).digest).alias("draw")
    candidates = settle(
        targets.groupBy(sample_key).agg(F.max("target").alias("target")), "drawn"
    )
    sampled = (
        candidates.filter(F.col("draw") * candidates.count() <= 2 * limit)
        .orderBy("draw")
        .limit(limit)
    )
    return settle(
        texts.select(sample_key, "text")
        .join(F.broadcast(sampled), "draw")
        .dropDuplicates(["draw"]),
        "examples",
    )


def _apply_labelling_functions(texts: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    """Return each document key with a `votes` bitmask that has one bit per voter."""
    if len(ensemble.names) > MAX_VOTERS:
        raise ValueError(
            f"a panel may have at most {MAX_VOTERS} voters, the mined ones included"
        )

    def compute_vote_masks(batch: list[bytes]) -> list[np.ndarray]:
        return [
            ensemble.vote(batch, TermCounts(batch))
            @ (1 << np.arange(len(ensemble.names)))
        ]

    return settle(
        add_text_columns(
            texts, compute_vote_masks, pa.schema({"votes": pa.int64()})
        ).drop("text"),
        "ballots",
    )


def _aggregate_votes(
    votes_df: DataFrame, ensemble: VoterEnsemble
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the `target` for each observed (`votes`, `label`) pair."""
    pattern_counts = collect_bounded(
        votes_df.groupBy("votes", "label").count(),
        4 * len(ensemble.names),
        "the rows of votes",
    )
    vote_masks, labels, counts = (
        np.array(sorted(pattern_counts), dtype=np.int64).reshape(-1, 3).T
    )
    votes = vote_masks[:, None] >> np.arange(len(ensemble.names)) & 1
    initial_posteriors = 1 - 0.1 ** (
        votes @ [name not in STYLE_PATTERNS for name in ensemble.names]
    )
    model = fit_label_model(votes, counts, labels, initial_posteriors)
    targets = np.where(
        labels == UNLABELLED,
        np.round(model.posterior(votes) * TARGET_QUANTIZATION_LEVELS)
        / TARGET_QUANTIZATION_LEVELS,
        labels,
    )
    rows = zip(vote_masks.tolist(), labels.tolist(), targets.tolist())
    return model, create_local_df(
        votes_df.sparkSession, rows, "votes long, label int, target double"
    )


def _fit_logistic(
    examples: TermTable, lexicon_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a logistic regression and return its terms, weights and bias.

    Weights are non-negative, so padding an abusive text with benign words cannot lower its score.
    Each of the `lexicon_terms` is added as one toxic pseudo-example, and the empty text as a non-toxic
    one. These act as a weak prior that matters only where the sample has no evidence.
    """
    n_examples = len(examples.targets)
    rows = np.concatenate([examples.rows, n_examples + np.arange(len(lexicon_terms))])
    columns = np.concatenate(
        [examples.columns, examples.terms.searchsorted(lexicon_terms)]
    )
    targets = np.concatenate([examples.targets, np.ones(len(lexicon_terms)), [0]])
    weights = np.zeros(len(examples.terms))
    bias = np.zeros(1)
    optimiser = Adam([weights, bias], rate=0.2, steps=TRAINING_STEPS)
    for _ in range(TRAINING_STEPS):
        errors = (
            _sigmoid(bias + np.bincount(rows, weights[columns], len(targets))) - targets
        )
        penalty_gradient = SPARSITY + SHRINKAGE * weights
        optimiser.step(
            [
                np.bincount(columns, errors[rows], len(weights)) + penalty_gradient,
                errors.sum(keepdims=True),
            ]
        )
        weights.clip(0, out=weights)
    return examples.terms[weights > 0], weights[weights > 0], float(bias[0])
