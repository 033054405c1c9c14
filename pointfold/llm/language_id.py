"""Language identification with a byte-level bidirectional GRU."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointfold.bounded import check_model_size, collect_bounded, create_local_df
from pointfold.functions.kernels import sums_by_label
from pointfold.llm.batches import add_text_columns, find_run_starts
from pointfold.llm.documents import uniform, text_or_empty
from pointfold.llm.gru import PADDING, ByteGRU

UNDETERMINED = "und"
# Texts are processed in batches of windows, passing hidden states between neighbours, to bound memory usage.
WINDOW_BYTES = 512
TEXT_BYTES_AT_ONCE = 8 << 20
PROBABILITIES_AT_ONCE = 1 << 22
# Hidden state differences within this tolerance are treated as rounding error.
STATE_TOLERANCE = 1e-6
# States not converged after this many sweeps are long-range, so a window is then deferred until its neighbour is stable.
EAGER_SWEEPS = 4
CUTS_PER_TEXT = 4
TRAINING_BATCH = 128
UPPER_CASE_SHARE = 0.1

_SPANS = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
)


class LanguageModel(NamedTuple):
    """A network and the language of each output class. A model fitted on no data only predicts "und"."""

    languages: tuple[str, ...]
    network: ByteGRU


def fit_language_model(
    documents: DataFrame,
    max_cuts: int = 40_000,
    snippet_bytes: int = 48,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 42,
) -> LanguageModel:
    """Train on `text` and `lang` using backpropagation through time over snippets of `snippet_bytes` bytes.

    The training sample is capped at `max_cuts` snippets regardless of corpus size. Each language gets
    an equal quota, and a snippet can come from anywhere in a text. Rows with a null `lang` or no
    letters are skipped. Training is deterministic for the same rows and seed.
    """
    snippets = _sample_snippets(documents, max_cuts, snippet_bytes, seed)
    languages = tuple(sorted({language for language, _ in snippets})) or (UNDETERMINED,)
    rng = np.random.default_rng(seed)
    network = ByteGRU.random(hidden_size, len(languages), rng)
    if len(languages) > 1:
        labels = np.array([languages.index(language) for language, _ in snippets])
        network.train(
            _training_batches(
                [text for _, text in snippets], labels, snippet_bytes, rng
            ),
            steps,
            rate=0.03,
        )
    return LanguageModel(languages, network)


def identify_languages(
    documents: DataFrame, model: LanguageModel, with_spans: bool = False
) -> DataFrame:
    """Add `lang_pred`, the language with the highest mean per-byte probability, and that mean as `score`.

    The full text is processed in both directions. Ties go to the first language in code point order.
    Texts that are null or have no letters get "und" with score 0. For mixed-language texts,
    `with_spans` also adds `lang_spans`: the per-byte labels as runs with a `start` and an exclusive
    `end`. No shuffle is required.
    """

    def predict_batch(texts: list[bytes]) -> list[list]:
        lengths = np.array([len(text) if _has_letter(text) else 0 for text in texts])
        prob_sums, labels = _predict_texts(
            model.network, [text[:n] for text, n in zip(texts, lengths)], with_spans
        )
        predictions = [
            model.languages[best] if n else UNDETERMINED
            for best, n in zip(prob_sums.argmax(axis=1), lengths)
        ]
        scores = np.where(
            np.equal(predictions, UNDETERMINED),
            0,
            prob_sums.max(axis=1) / np.maximum(lengths, 1),
        ).clip(0, 1)
        if not with_spans:
            return [predictions, scores]
        return [
            predictions,
            scores,
            [
                _labels_to_spans(text_labels, model.languages)
                for text_labels in np.split(labels, lengths.cumsum()[:-1])
            ],
        ]

    columns = {"lang_pred": pa.string(), "score": pa.float64()} | (
        {"lang_spans": _SPANS} if with_spans else {}
    )
    return add_text_columns(
        documents, predict_batch, pa.schema(columns), TEXT_BYTES_AT_ONCE
    )


def _has_letter(text: bytes) -> bool:
    return any(
        unicodedata.category(character)[0] == "L"
        for character in text.decode(errors="replace")
    )


def _to_padded_windows(contents: bytes, lengths: np.ndarray, width: int) -> np.ndarray:
    """Lowercase `contents` and split it by `lengths` into a (time, window) matrix, padding each window to `width`."""
    windows = np.full((len(lengths), width), PADDING, dtype=np.int16)
    windows[np.arange(width) < lengths[:, None]] = np.frombuffer(
        contents.lower(), dtype=np.uint8
    )
    return np.ascontiguousarray(windows.T)


def _predict_texts(
    network: ByteGRU, texts: list[bytes], with_labels: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-class probability sums and, if `with_labels` is set, the label of each byte.

    Every window starts from zero hidden states and is recomputed whenever the state it receives from
    a neighbour changes. The result converges to that of a single pass over the text in each direction.
    """
    windows = [
        text[offset : offset + WINDOW_BYTES]
        for text in texts
        for offset in _window_offsets(text)
    ]
    row_ids = np.arange(len(texts)).repeat(
        [len(_window_offsets(text)) for text in texts]
    )
    prob_sums = np.zeros((len(windows), len(network.bias)))
    labels = [np.zeros(0, dtype=np.int32)] * (len(windows) + 1)
    initial_states = network.blank_states(len(windows))
    final_states = network.blank_states(len(windows))
    boundaries = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    stale = np.arange(len(windows))
    batch_size = max(1, PROBABILITIES_AT_ONCE // (WINDOW_BYTES * len(network.bias)))
    sweeps = 0
    while len(stale):
        for batch in np.array_split(stale, -(-len(stale) // batch_size)):
            lengths = np.array([len(windows[index]) for index in batch])
            symbols = _to_padded_windows(
                b"".join(windows[index] for index in batch), lengths, lengths.max()
            )
            probabilities, final_states[:, batch] = network.read(
                symbols, initial_states[:, batch]
            )
            prob_sums[batch] = np.einsum(
                "tcw,tw->wc", probabilities, (symbols != PADDING).astype(np.float32)
            )
            for index, window_labels, length in zip(
                batch, probabilities.argmax(axis=1).T if with_labels else [], lengths
            ):
                labels[index] = window_labels[:length].astype(np.int32)
        propagated = network.blank_states(len(windows))
        propagated[0, boundaries + 1], propagated[1, boundaries] = (
            final_states[0, boundaries],
            final_states[1, boundaries + 1],
        )
        changed = (np.abs(propagated - initial_states) > STATE_TOLERANCE).any(axis=2)
        sweeps = sweeps + 1
        if sweeps > EAGER_SWEEPS:
            changed[0, boundaries + 1] &= ~changed[0, boundaries]
            changed[1, boundaries] &= ~changed[1, boundaries + 1]
        stale = np.flatnonzero(changed.any(axis=0))
        initial_states[:, stale] = propagated[:, stale]
    return sums_by_label(row_ids, prob_sums, len(texts)), np.concatenate(labels)


def _window_offsets(text: bytes) -> range:
    return range(0, len(text), WINDOW_BYTES)


def _labels_to_spans(
    labels: np.ndarray, languages: Sequence[str]
) -> list[tuple[int, int, str]]:
    starts = find_run_starts(labels).tolist()
    return [
        (start, end, languages[labels[start]])
        for start, end in zip(starts, [*starts[1:], len(labels)])
    ]


def _sample_snippets(
    documents: DataFrame, max_cuts: int, length: int, seed: int
) -> list[tuple[str, str]]:
    """Sample (language, snippet) pairs, with up to `length` characters per snippet.

    Texts are downsampled first so that no single task processes an entire language.
    """
    check_model_size(max_cuts * length // 2, "the training sample")
    text = F.col("text")
    eligible = documents.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    eligible = eligible.filter(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).withColumn("draw", uniform(seed, text))
    counts = collect_bounded(
        eligible.groupBy("lang").agg(F.approx_count_distinct("draw")),
        2,
        "the languages",
    )
    quota = max_cuts // max(len(counts), 1)
    if not quota:
        raise ValueError(f"{max_cuts} cuts are too few for {len(counts)} languages")

    snippets_per_text = F.greatest(F.ceil(quota / F.col("texts")), F.lit(CUTS_PER_TEXT))
    start = F.ceil(
        F.col("cut_draw") * F.greatest(F.length(text) - length + 1, F.lit(1))
    ).cast("int")
    sample = (
        eligible.join(
            F.broadcast(
                create_local_df(
                    documents.sparkSession, counts, "lang string, texts long"
                )
            ),
            "lang",
        )
        .filter(F.col("draw") * F.col("texts") <= quota / CUTS_PER_TEXT + 8)
        .dropDuplicates(["lang", "draw"])
        .withColumn("cut_no", F.explode(F.sequence(F.lit(1), snippets_per_text)))
        .withColumn("cut_draw", uniform(seed, "draw", "cut_no"))
        .select(
            "lang",
            "cut_no",
            "draw",
            F.substring(text, start, F.lit(length)).alias("cut"),
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy("cut_no", "draw")),
        )
        .filter(F.col("place") <= quota)
    )
    return sorted(map(tuple, sample.select("lang", "cut").collect()))


def _training_batches(
    samples: list[str], labels: np.ndarray, width: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches of snippets, augmented by cropping and uppercasing to mimic short and all-caps texts."""
    while True:
        indices = rng.integers(len(samples), size=TRAINING_BATCH)
        lengths = rng.integers(min(4, width), 2 * width, size=TRAINING_BATCH).clip(
            max=width
        )
        snippets = []
        for index, length, (case_draw, offset_draw) in zip(
            indices, lengths, rng.random((TRAINING_BATCH, 2))
        ):
            content = (
                samples[index].upper()
                if case_draw < UPPER_CASE_SHARE
                else samples[index]
            ).encode()
            start = int(offset_draw * max(len(content) - length + 1, 1))
            snippets.append(content[start : start + length])
        yield _to_padded_windows(
            b"".join(snippets), np.array([len(snippet) for snippet in snippets]), width
        ), labels[indices]
